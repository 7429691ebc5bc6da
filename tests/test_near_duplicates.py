"""Test near-duplicate matching against a brute-force pairwise comparison."""

from decimal import Decimal
from itertools import combinations

import pytest

from claimloom.matching.near_duplicates import find_near_duplicate_claims
from claimloom.operators import skew
from claimloom.queries.matching import near_duplicate_matching, rebilled_claim_matching
from claimloom.schemas import AMOUNT, CLAIM_ID
from tests import naive
from tests.support import append_rows, day, make_df, staged_row, read_table_rows, values

SERVICE_FIELDS = {
    "provider_npi": "0012",
    "member_id": "MB1234",
    "date_of_service": day(),
    "procedure_codes": "111|222",
    "diagnosis_codes": "A10",
}


def is_match(a: dict, b: dict) -> bool:
    def normalise(claim, column):
        return (claim[column] or "").strip(" ").upper()

    def parse_codes(claim, column):
        return {code.strip(" ") for code in normalise(claim, column).split("|")} - {""}

    def has_same_codes(column):
        return parse_codes(a, column) == parse_codes(b, column) != set()

    def get_deletion_variants(member_id):
        return {member_id[:i] + member_id[i + 1 :] for i in range(len(member_id) + 1)}

    providers, members = (
        [normalise(a, column), normalise(b, column)]
        for column in ("provider_npi", "member_id")
    )
    dates = [a["date_of_service"], b["date_of_service"]]
    if not all(providers + members + dates) or providers[0].lstrip("0") != providers[
        1
    ].lstrip("0"):
        return False
    if abs((dates[0] - dates[1]).days) > 7:
        return False
    same_amount = bool(a[AMOUNT]) and a[AMOUNT] == b[AMOUNT]
    if members[0] == members[1]:
        return (
            same_amount
            or has_same_codes("procedure_codes")
            or has_same_codes("diagnosis_codes")
        )
    is_typo = bool(
        get_deletion_variants(members[0]) & get_deletion_variants(members[1])
    )
    return is_typo and same_amount and has_same_codes("procedure_codes")


def test_cases_equal_connected_components_of_matches(spark, data_dir):
    records = read_table_rows(data_dir, "staged_claims") + read_table_rows(
        data_dir, "processed_claims"
    )
    current = naive.get_latest_by_id(records)
    ids = sorted(
        claim_id
        for claim_id in current
        if claim_id.strip(" ").upper() not in ("", "PENDING")
    )
    matches = {
        (a, b) for a, b in combinations(ids, 2) if is_match(current[a], current[b])
    }

    result = values(
        near_duplicate_matching(spark, data_dir), CLAIM_ID, "case_id", "closest_id"
    )
    case_by_claim = {claim: claim for pair in matches for claim in pair}
    while unmerged_pairs := [
        (a, b) for a, b in matches if case_by_claim[a] != case_by_claim[b]
    ]:
        for a, b in unmerged_pairs:
            case_by_claim[a] = case_by_claim[b] = min(
                case_by_claim[a], case_by_claim[b]
            )
    assert result
    assert [(claim, case) for claim, case, _ in result] == sorted(case_by_claim.items())
    assert all(
        closest != claim and case_by_claim[closest] == case
        for claim, case, closest in result
    )


def test_scores_closest_pair_when_separated_by_outlier(spark):
    amounts = {"A": "100", "B": "9000", "C": "101"}
    records = [
        staged_row(claim_id, 0, amount, **SERVICE_FIELDS)
        for claim_id, amount in amounts.items()
    ]
    matches_df = find_near_duplicate_claims(make_df(spark, "staged_claims", records))
    closest_score, outlier_score = (
        round(1 - 0.15 * diff, 6) for diff in (1 / 101, 8900 / 9000)
    )
    assert values(
        matches_df, CLAIM_ID, "case_id", "case_score", "closest_id", "score"
    ) == [
        ("A", "A", 1, "C", closest_score),
        ("B", "A", outlier_score, "C", round(1 - 0.15 * 8899 / 9000, 6)),
        ("C", "A", closest_score, "A", closest_score),
    ]


@pytest.mark.parametrize(("max_days_apart", "matched"), [(19, []), (20, ["A", "B"])])
def test_date_window_is_configurable(spark, max_days_apart, matched):
    later_fields = SERVICE_FIELDS | {"date_of_service": day(20)}
    records = [staged_row("A", **SERVICE_FIELDS), staged_row("B", **later_fields)]
    matches_df = find_near_duplicate_claims(
        make_df(spark, "staged_claims", records), max_days_apart
    )
    assert values(matches_df, CLAIM_ID) == matched


def test_lists_every_rebilled_claim_with_its_closest_match(spark, tmp_path):
    members = {"again": "MB1243", "unrelated": "MB9876"}
    append_rows(tmp_path, "staged_claims", [staged_row("A", **SERVICE_FIELDS)])
    append_rows(tmp_path, "processed_claims", [])
    rebilled = [
        staged_row(claim_id, **SERVICE_FIELDS | {"member_id": member})
        for claim_id, member in members.items()
    ]
    append_rows(tmp_path, "rebilled_claims", rebilled * 2)
    result = values(
        rebilled_claim_matching(spark, str(tmp_path)), CLAIM_ID, "closest_id"
    )
    assert result == [("again", "A"), ("unrelated", None)]


def test_each_supported_edit_matches_with_lower_score(spark):
    edits = {
        "copy": {"provider_npi": "12", "procedure_codes": "222| 111"},
        "shifted": {"date_of_service": day(7)},
        "swapped": {"member_id": "MB1324"},
        "recoded": {"procedure_codes": "111|333"},
        "repriced": {AMOUNT: Decimal(20)},
        "next month": {"date_of_service": day(30)},
        "other member": {"member_id": "MB9876"},
    }
    records = []
    for i, (name, edit) in enumerate(edits.items()):
        for claim_id, fields in (
            (f"a{i}", SERVICE_FIELDS),
            (name, SERVICE_FIELDS | edit),
        ):
            provider_override = {"provider_npi": f"{fields['provider_npi']}{i}"}
            records.append(staged_row(claim_id, **fields | provider_override))
    matches_df = find_near_duplicate_claims(make_df(spark, "staged_claims", records))
    scores = {
        name: score
        for name, score in values(matches_df, CLAIM_ID, "score")
        if name in edits
    }
    assert scores.pop("copy") == pytest.approx(1)
    assert set(scores) == {"shifted", "swapped", "recoded", "repriced"}
    assert all(0.7 < score < 1 for score in scores.values())


def test_hot_key_returns_one_row_per_claim_not_per_pair(spark, monkeypatch, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(skew, "CROWDED_KEY_ROWS", 50)
    duplicates = [staged_row(f"C{i:03}", **SERVICE_FIELDS) for i in range(300)]
    matches_df = find_near_duplicate_claims(make_df(spark, "staged_claims", duplicates))
    assert values(matches_df, "case_id") == ["C000"] * 300
