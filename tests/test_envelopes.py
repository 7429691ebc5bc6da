"""Tests for reading raw files. Inputs are synthetic, and many are deliberately malformed."""

import json
from decimal import Decimal

import pytest

from claimloom.operators.envelopes import flatten_claims, get_rejected_claims
from claimloom.operators.normalise import normalise_files
from claimloom.plans.processing import quarantine
from claimloom.queries.normalise_steps import flatten_envelopes
from claimloom.queries.raw_zone import cut_off_file_salvage, quarantine_claims
from claimloom.reports.raw_zone import summarise_schema_drift
from claimloom.schemas import AMOUNT, CLAIM_ID
from claimloom.sources import raw_zone as raw_zone_module
from claimloom.sources.datasets import Dataset
from claimloom.sources.raw_zone import RawZone, read_documents
from claimloom.sources.zones import get_quarantine_zone
from tests import naive
from tests.support import (
    append_rows,
    assert_same_rows,
    day,
    get_executed_plan,
    file_row,
    make_df,
    rows,
    read_table_rows,
    values,
)


def make_files_df(spark, *bodies):
    return make_df(
        spark, "landed_files", [file_row(n, body) for n, body in enumerate(bodies)]
    )


def parse_expected_claims(text: str) -> list | None:
    try:
        claims = json.loads(text).get("claims")
    except (ValueError, AttributeError):
        return None
    return claims if isinstance(claims, list) else []


def test_rejects_non_strict_json(spark):
    claim = '"claims": [{"ClaimID": "X"}]'
    extras = [
        '"a": NaN',
        '"a": 01',
        '"a": 1.',
        "a: 1",
        "1.5: 1",
        '"a": [1,]',
        '"a": "\\x"',
        "",
    ]
    bodies = [f"{{{claim}, {extra}}}" for extra in extras] + [
        f"{{{claim}}}]}}",
        f"/**/{{{claim}}}",
    ]
    suffixes = [
        ",0]} junk",
        ',0],"k":[0',
        ",null]}",
        ",{}",
        f'],"items":[{{{claim}}}',
        ', {"a": "',
    ]
    bodies += [f"{{{claim}}}{suffix}" for suffix in suffixes]
    files_df = make_files_df(spark, *bodies)
    assert normalise_files(files_df).count() == 0
    assert values(get_rejected_claims(files_df), "reason") == ["unreadable_file"] * len(
        bodies
    )


def test_json_numbers_are_read_as_literal_text(spark):
    files_df = make_files_df(
        spark,
        '{"claims": [{"ClaimID": 1e3, "diagnosis_codes": 250.10, "member_id": "a: 1.50"}]}',
        '{"claims": [{"ClaimID": 12345678901234567890123, "BilledAmount": 309.00499999999999}]}',
    )
    assert values(
        normalise_files(files_df), CLAIM_ID, "diagnosis_codes", "member_id", AMOUNT
    ) == [
        ("12345678901234567890123", None, None, Decimal("309.00")),
        ("1e3", "250.10", "a: 1.50", None),
    ]


def test_preserves_numbers_that_do_not_round_trip_through_double(spark):
    numbers = ["-0", "-0.0", "1e400", "-1E-400", "9" * 60]
    keys = ['"member_id":', '"member_id" : ', r'"member\u005fid":']
    bodies = [
        f'{{"claims": [{{"ClaimID": "A", {key}{n}}}]}}' for n in numbers for key in keys
    ]
    bodies += [
        f'{{"claims": [7, {{"ClaimID": 1.0, "member_id": {n}}}]}}' for n in numbers
    ]
    assert values(
        normalise_files(make_files_df(spark, *bodies)), "member_id"
    ) == sorted(numbers * 4)


def test_duplicate_json_key_uses_last_value(spark):
    claim = '{"ClaimID": 1, "ClaimID": "last"}'
    files_df = make_files_df(
        spark, f'{{"claims": [{claim}]}}', f'{{"claims": [{claim}, "odd"]}}'
    )
    assert values(normalise_files(files_df), CLAIM_ID) == ["last", "last"]
    assert values(
        summarise_schema_drift(files_df), "claims", "string_values", "number_values"
    ) == [(2, 2, 0)]


def test_invalid_value_does_not_fall_back_to_legacy_key(spark):
    claim = {
        CLAIM_ID: "",
        "ClaimID": "old",
        "date_of_service": "?",
        "DateOfService": "2025-01-01",
    }
    normalised_df = normalise_files(
        make_files_df(spark, [claim | {"source_system": "SELF"}])
    )
    assert values(normalised_df, CLAIM_ID, "date_of_service", "source_system") == [
        ("", None, "HOUSE")
    ]


def test_flattening_keeps_every_element(spark, data_dir):
    expected = {
        (file["file_id"], position): (
            claim.get("member_id") if isinstance(claim, dict) else None
        )
        for file in read_table_rows(data_dir, "landed_files")
        for position, claim in enumerate(parse_expected_claims(file["body_text"]) or [])
    }
    actual = values(
        flatten_envelopes(spark, data_dir), "file_id", "claim_pos", "member_id"
    )
    assert actual == [(*key, expected[key]) for key in sorted(expected)]


def test_quarantine_contains_only_and_all_rejected_records(spark, data_dir):
    expected = {}
    for file in read_table_rows(data_dir, "landed_files"):
        claims = parse_expected_claims(file["body_text"])
        if claims is None:
            expected[file["file_id"], -1, "unreadable_file"] = file["body_text"]
        for position, claim in enumerate(claims or []):
            if naive.normalise(claim, "", None) is None:
                expected[file["file_id"], position, "missing_id"] = claim
    quarantined_df = quarantine_claims(spark, data_dir)
    actual = values(quarantined_df, "file_id", "claim_pos", "reason", "raw_text")
    assert len(actual) == len(expected)
    assert expected == {
        (file_id, position, reason): text if position < 0 else json.loads(text)
        for file_id, position, reason, text in actual
    }


def test_rerun_does_not_duplicate_quarantined_rows(spark, tmp_path):
    assert quarantine(make_files_df(spark, "{", [{}]), str(tmp_path)) == 2
    assert quarantine(make_files_df(spark, "{"), str(tmp_path)) == 1
    assert values(get_quarantine_zone(spark, str(tmp_path)).read(), "file_id") == [0, 1]


def test_recovers_complete_claims_at_any_truncation_offset(spark, tmp_path):
    claims = [
        '{"ClaimID": "A", "x": [{"claims": "}]\\""}]}',
        "null",
        '{"ClaimID": "B"}',
    ]
    text = f'{{"x": ["claims"], "provider": "HOUSE", "claims": [{", ".join(claims)}], "page": 1}}'
    append_rows(
        tmp_path,
        "landed_files",
        [file_row(offset, text[:offset]) for offset in range(len(text) + 1)],
    )
    recovered_df = cut_off_file_salvage(spark, str(tmp_path))
    assert values(recovered_df, "file_id", "claim_pos", CLAIM_ID, "source_system") == [
        (offset, position, claim_id, "HOUSE")
        for offset in range(len(text))
        for position, claim_id in ((0, "A"), (2, "B"))
        if claims[position] in text[:offset]
    ]


def test_recovery_continues_past_deeply_nested_and_scalar_elements(spark, tmp_path):
    nested_claim = '{"ClaimID": "B", "x": ' + "[" * 200 + "]" * 200 + "}"
    elements = [
        '{"ClaimID": "A"}',
        nested_claim,
        "7",
        '"]"',
        "true",
        '{"ClaimID": 1.10}',
        '{"ClaimID": 4',
    ]
    append_rows(
        tmp_path, "landed_files", [file_row(1, f'{{"claims": [{", ".join(elements)}')]
    )
    recovered_df = cut_off_file_salvage(spark, str(tmp_path))
    assert values(recovered_df, "claim_pos", CLAIM_ID) == [
        (0, "A"),
        (1, "B"),
        (5, "1.10"),
    ]


def test_restored_files_round_trip(spark, data_dir, tmp_path):
    files_df = Dataset(spark, data_dir).files()
    raw_zone = RawZone(spark, str(tmp_path))
    raw_zone.restore(files_df, "archive")
    newlines_to_tabs = str.maketrans("\r\n", "\t\t")
    expected = [
        row | {"body_text": row["body_text"].translate(newlines_to_tabs)}
        for row in rows(files_df)
    ]
    assert_same_rows(raw_zone.read().select(*files_df.columns), expected)
    assert set(values(raw_zone.read([day(), day(900)]), "source_date")) == {day()}
    assert raw_zone.read([day(900)]).count() == 0


def test_rejects_path_traversal_in_run_id(spark, tmp_path):
    with pytest.raises(ValueError, match="Run id"):
        RawZone(spark, str(tmp_path)).has_run("x/../../y")


def test_reads_envelopes_stored_one_per_file(spark, tmp_path):
    documents = {
        "provider/HOUSE/2025/10/03/a.json": {
            "provider": "HOUSE",
            "claims": [{"ClaimID": "A"}],
        },
        "hospital/ST X/2025/10/04/b.json": {
            "hospital": "ST X",
            "claims": [{"ClaimID": "B"}],
        },
    }
    for key, envelope in documents.items():
        (tmp_path / key).parent.mkdir(parents=True)
        (tmp_path / key).write_text(json.dumps(envelope, indent=2))
    claims_df = flatten_claims(read_documents(spark, str(tmp_path)))
    assert values(claims_df, "claimid", "source_date") == [("A", day()), ("B", day(1))]
    assert values(claims_df, "object_key") == sorted(documents)
    assert read_documents(spark, str(tmp_path), [day(1), day(2)]).count() == 1
    assert read_documents(spark, str(tmp_path), [day(2)]).count() == 0


def write_documents(base_dir, documents: dict[str, str]) -> None:
    for key, text in documents.items():
        (base_dir / key).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / key).write_text(text)


def test_small_files_are_packed_into_few_partitions(spark, tmp_path):
    write_documents(
        tmp_path, {f"provider/H/2025/10/03/{n}.json": "{}" for n in range(2_000)}
    )
    original_conf = spark.conf.getAll
    files_df = read_documents(spark, str(tmp_path))
    assert values(files_df, "file_id") == list(range(2_000))
    assert files_df.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    assert spark.conf.getAll == original_conf


def test_source_files_are_not_reread_on_each_action(spark, tmp_path):
    key = "provider/H/2025/10/03/1.json"
    write_documents(tmp_path, {key: '{"page": 1}'})
    files_df = read_documents(spark, str(tmp_path))
    write_documents(tmp_path, {key: '{"page": 2}'})
    assert values(files_df, "body_text") == ['{"page": 1}']


@pytest.mark.parametrize("texts", [["", "{}", "{}", " ", "{"], ["", ""], ["{}"]])
def test_read_uses_single_scan_and_includes_empty_files(spark, tmp_path, texts):
    # Synthetic data: empty, identical and malformed files, with each file ID under two sources.
    documents = {
        f"hospital/{name}/2025/10/03/{file_id}.json": text
        for name in ("A", "B 1%+é")
        for file_id, text in enumerate(texts)
    }
    write_documents(tmp_path, documents)
    files_df = read_documents(spark, str(tmp_path))
    assert values(files_df, "object_key", "body_text") == sorted(documents.items())
    assert values(files_df, "file_id") == sorted([*range(len(texts))] * 2)
    assert values(files_df.filter("stored_at IS NULL"), "body_text") == [
        ""
    ] * 2 * texts.count("")
    plan = get_executed_plan(files_df)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 0)


def test_large_listing_is_batched_without_dropping_files(spark, tmp_path, monkeypatch):
    file_counts = {"A": 2, "A*": 2, "B [1]": 3, "C{x,y}": 1, "D 100%+é": 6, "_E=1": 1}
    documents = {
        f"hospital/{name}/2025/10/03/{n}.json": "{}" * n
        for name, file_count in file_counts.items()
        for n in range(file_count)
    }
    write_documents(
        tmp_path, documents | {"provider/F/2025/10/03/notes.txt": "no envelope"}
    )
    batch_sizes = []
    original_listed_files = raw_zone_module.listed_files

    def spy_listed_files(scan):
        batch_sizes.append(len(scan.inputFiles()))
        return original_listed_files(scan)

    monkeypatch.setattr(raw_zone_module, "FILES_PER_SCAN", 4)
    monkeypatch.setattr(raw_zone_module, "listed_files", spy_listed_files)
    files_df = read_documents(spark, str(tmp_path))
    assert values(files_df, "object_key", "body_text") == sorted(documents.items())
    assert sorted(batch_sizes) == [1, 4, 4, 6]
