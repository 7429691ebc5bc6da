"""Test the reports on small synthetic inputs against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from claimloom.queries import billing, deliveries, matching, staging, timeliness
from claimloom.schemas import AMOUNT, CLAIM_ID
from tests.support import append_rows, at, day, source_row, staged_row, values

SOURCES = [
    source_row("HOUSE", "provider"),
    source_row("WARD", "hospital", "v2"),
    source_row("OLD", "hospital"),
]
SERVICE_FIELDS = {
    "member_id": "M",
    "provider_npi": "P",
    "date_of_service": day(),
    "procedure_codes": "1|2",
}


@pytest.fixture
def report(spark, tmp_path):
    """Run a query on the given rows and return its sorted rows as tuples."""

    def run(query, delivered=(), staged=(), processed=()):
        deliveries_with_ids = [
            {"delivery_id": i, **row} for i, row in enumerate(delivered, 1)
        ]
        append_rows(tmp_path, "feed_sources", SOURCES)
        append_rows(tmp_path, "claim_deliveries", deliveries_with_ids)
        append_rows(tmp_path, "staged_claims", list(staged))
        append_rows(tmp_path, "processed_claims", list(processed))
        result_df = query(spark, str(tmp_path))
        return values(result_df, *result_df.columns)

    return run


def delivery_row(
    claim_id: str | None, hours: float = 0, source: str = "HOUSE", **overrides
) -> dict:
    return {
        CLAIM_ID: claim_id,
        "source_name": source,
        "fetched_at": at(hours),
        **overrides,
    }


def test_validation_counts_failures_per_rule(report):
    valid_fields = {
        "claim_type": "dental",
        "date_of_service": " 2024-2-29 ",
        AMOUNT: "9999999999.994",
    }
    delivered = [
        delivery_row("", **valid_fields),
        delivery_row(
            None, claimid="A", claimtype="VISION", network_status="in_network"
        ),
        delivery_row(
            None,
            **valid_fields
            | {"date_of_service": "2025-02-29", AMOUNT: "9999999999.995"},
        ),
        delivery_row("B", claim_type=" DENTAL", network_status="", billedamount=""),
    ]
    assert report(deliveries.validate_claims, delivered) == [
        ("HOUSE", 4, 1, 1, 2, 1, 1, 2)
    ]


def test_legacy_key_audit_counts_fallbacks_and_conflicts(report):
    delivered = [
        delivery_row(None, claimid="A"),
        delivery_row("B", claimid="B"),
        delivery_row("C", claimid="D"),
    ]
    result = report(deliveries.legacy_key_audit, [*delivered, delivery_row(None)])
    assert [row for row in result if row[1] == CLAIM_ID] == [
        ("HOUSE", CLAIM_ID, 4, 1, 1)
    ]


def test_duplicate_is_attributed_to_later_delivery_on_timestamp_tie(report):
    delivered = [
        delivery_row("A"),
        delivery_row("A", source="WARD"),
        delivery_row(None, 24, claimid="A"),
    ]
    delivered += [
        delivery_row(None, 24),
        delivery_row("a", 24),
        delivery_row("a", 24, member_id=""),
    ]
    assert report(deliveries.duplicate_profile, delivered) == [
        ("HOUSE", 5, 1, 0, 0, 0),
        ("HOUSE", 6, 3, 2, 0, 2 / 3),
        ("WARD", 5, 1, 1, 1, 1),
    ]


def test_redelivery_is_compared_with_previous_delivery(report):
    delivered = [
        delivery_row("A", 0, claim_type="dental", billedamount="1"),
        delivery_row("A", 0, "WARD", claimtype="DENTAL", **{AMOUNT: "1"}),
        delivery_row(
            "A", 1, "WARD", claim_type="DENTAL", billedamount="1.0", diagnosis_codes=""
        ),
    ]
    assert report(deliveries.resubmission_changes, delivered) == [
        ("WARD", 2, 0, 0, 1, 1, 0, 1, 1)
    ]


def test_overlap_counts_ties_for_neither_source(report):
    delivered = [delivery_row(claim_id, 1) for claim_id in "ABCC"] + [
        delivery_row(None),
        delivery_row("Z", source="OLD"),
    ]
    delivered += [
        delivery_row(*row, "WARD") for row in (("A", 1), ("B", 0), ("B", 5), ("D", 0))
    ]
    assert report(deliveries.cross_source_id_overlap, delivered) == [
        ("HOUSE", "WARD", 2, 0, 1, 0.5)
    ]


def test_migration_report_computes_shares_per_utc_day(report):
    delivered = [
        delivery_row("A", 0, "OLD"),
        delivery_row(None, 23.9, "OLD"),
        delivery_row("A", 24, "WARD"),
    ]
    delivered += [
        delivery_row("A", 1, "OLD", place_of_service_code=""),
        delivery_row("B", 2, "old"),
    ]
    assert report(deliveries.xml_migration_report, delivered) == [
        (day(), "hospital_xml", 3, 1, 1, 2, 0.75),
        (day(), "unregistered", 1, 1, 1, 1, 0.25),
        (day(1), "hospital_json", 1, 1, 1, 1, 1),
    ]


def test_half_and_double_baseline_volume_are_not_anomalies(report):
    volumes = [10, 0, 4, 5, 10, 20, 21]
    delivered = [
        delivery_row("A", 24 * days)
        for days, count in enumerate(volumes)
        for _ in range(count)
    ]
    result = report(deliveries.feed_volume_anomalies, delivered)
    expected_statuses = "normal silent low normal normal normal high".split()
    assert [row[2:] for row in result[::6]] == list(
        zip(volumes, [10] * 7, expected_statuses)
    )
    assert (len(result), result[1]) == (37, ("HOUSE", at(4), 0, 0, "sparse"))


def test_lag_equal_to_sla_threshold_is_not_a_breach(report):
    submission_times = [None, at(0, 1), at(-2, -999_999), at(-6), at(-6, -1_000_000)]
    delivered = [delivery_row("A", submitted_at=time) for time in submission_times] + [
        delivery_row("B", source="WARD")
    ]
    assert report(timeliness.sla_lag_report, delivered) == [
        ("HOUSE", 5, 1, 1, 2, 1, 21601, (7200 + 21600 + 21601) / 3),
        ("WARD", 1, 1, 0, 0, 0, None, None),
    ]


def test_lookback_is_exclusive_but_uses_day_granularity_for_xml(report):
    delivered = [
        delivery_row("A", 12, source, submitted_at=at(6))
        for source in ("HOUSE", "OLD", "UNKNOWN")
    ]
    result = report(
        timeliness.lookback_miss_report, [*delivered, delivery_row("B", 12)]
    )
    assert [row for row in result if row[1] <= 8] == [
        ("HOUSE", 4, 1, 1, 0),
        ("HOUSE", 6, 1, 1, 0),
        ("HOUSE", 8, 1, 0, 1),
        *(("OLD", hours, 1, 0, 1) for hours in (4, 6, 8)),
    ]


def test_freshness_is_measured_from_first_submission_to_first_staging(report):
    delivered = [delivery_row(claim_id, submitted_at=at()) for claim_id in "ABCDE"]
    delivered += [
        delivery_row("A", source="WARD", submitted_at=at()),
        delivery_row("F"),
    ]
    staged = [
        staged_row(*row) for row in (("A", 2), ("A", 9), ("B", -1), ("C", 6), ("e", 0))
    ]
    staged += [staged_row("D", _ingested_at=at(6, 1))]
    result = report(timeliness.staging_freshness_sla, delivered, staged)
    assert result == [("HOUSE", day(), 5, 2, 1, 1, 1, 0.4)]


def test_claim_is_reported_lost_without_exact_id_match(report):
    delivery_args = [("A", 0), ("B", 0), ("a", 0), ("a", 4), ("a", 4, "WARD")]
    delivered = [
        delivery_row(*args, submission_status="SUBMITTED") for args in delivery_args
    ]
    delivered += [
        delivery_row("a", 8, submission_status="submitted"),
        delivery_row("C"),
    ]
    result = report(
        timeliness.lost_claims, delivered, [staged_row("A")], [staged_row("B")]
    )
    assert result == [("a", "WARD", 3, at(), at(4), 5)]


def test_column_profile_counts_bytes_and_blanks(report):
    staged = [
        staged_row("A", member_id=member) for member in (None, "", " ", "éé", "éé")
    ]
    profiles = {
        row[1]: row[2:] for row in report(staging.staging_column_profile, (), staged)
    }
    assert len(profiles) == 14
    assert profiles["member_id"] == (5, 1, 3, 2, 4)
    assert profiles["policy_number"] == (5, 5, 0, 0, None)
    assert profiles[AMOUNT] == (5, 0, 1, None, None)


def test_id_collision_requires_distinct_members(report):
    staged = [staged_row("A", member_id=member) for member in ("m1", " M1", " ", None)]
    members = enumerate(["1", "2", None])
    staged += [
        staged_row("", hours, member_id=member, provider_npi=member)
        for hours, member in members
    ]
    assert report(staging.id_collision_audit, (), staged) == [
        ("", 3, 2, 2, 0, at(), at(2))
    ]


def test_reverting_to_earlier_values_creates_new_version(report):
    updates = [(0, "1"), (1, "1"), (2, None), (2, "2"), (3, "1")]
    result = report(
        staging.claim_version_history,
        (),
        [staged_row("A", *update) for update in updates],
    )
    assert [(*row[1:5], row[10]) for row in result] == [
        (1, at(0), at(2), False, 1),
        (2, at(2), at(3), False, 2),
        (3, at(3), None, True, 1),
    ]


def test_snapshots_forward_fill_days_without_rows(report):
    staged = [staged_row("A", 23.9), staged_row("A", 48, None, claim_type="VISION")]
    assert report(staging.daily_claim_snapshots, (), staged) == [
        (day(0), "MEDICAL", 1, 10),
        (day(1), "MEDICAL", 1, 10),
        (day(2), "VISION", 1, 0),
    ]


def test_billing_exposure_attributes_superseded_row_to_its_source(report):
    staged = [
        staged_row("A", 0, "7"),
        *[staged_row("A", 1, "-2", source_system="WARD")] * 2,
    ]
    result = report(
        billing.duplicate_billing_exposure, (), [*staged, staged_row("B", 0, None)]
    )
    assert result == [(None, 2, 7, 1, 0, 7), ("WARD", 2, -4, 1, -2, -2)]


def test_rollup_distinguishes_null_month_from_grand_total(report):
    staged = [staged_row("A", 0, "99"), staged_row("A", 1, None, member_id="M")]
    staged += [staged_row("B", 0, "-1", member_id="M", date_of_service=day(28))]
    october = date(2025, 10, 1)
    assert report(billing.billed_rollup, (), staged) == [
        (0, None, None, None, 2, 1, -1),
        (1, None, None, None, 1, 1, 0),
        (1, october, None, None, 1, 1, -1),
        (2, None, "MEDICAL", None, 1, 1, 0),
        (2, october, "MEDICAL", None, 1, 1, -1),
        (3, None, "MEDICAL", "UNKNOWN", 1, 1, 0),
        (3, october, "MEDICAL", "UNKNOWN", 1, 1, -1),
    ]


def test_resubmission_is_attributed_to_latest_provider(report):
    staged = [staged_row("A", 0, provider_npi="1"), staged_row("A", 1, None)]
    staged += [staged_row("B", **SERVICE_FIELDS, network_status="OUT_OF_NETWORK")]
    assert report(billing.provider_billing_summary, (), staged) == [
        (None, 1, 0, 0, 0, 1, None, None),
        ("P", 1, 1, 10, 1, 0, day(), day()),
    ]


def test_outlier_is_strictly_above_twenty_times_lower_median(report):
    amounts_by_provider = {
        "P": "0 -5 1 2 2 3 40 40.01",
        "few": "1 1 1 99",
        None: "1 1 1 1 99",
    }
    staged = [
        staged_row(f"{provider}{i}", 0, amount, provider_npi=provider)
        for provider, amounts in amounts_by_provider.items()
        for i, amount in enumerate(amounts.split())
    ]
    result = report(billing.provider_amount_outliers, (), staged)
    assert result == [("P7", "P", "MEDICAL", Decimal("40.01"), 2, 6)]


def test_top_codes_deduplicates_per_claim_and_breaks_ties_by_code(report):
    tied_codes = "|".join(f"A{i:02}" for i in range(25))
    staged = [staged_row("A", diagnosis_codes=f"z99| Z99|{tied_codes}")]
    staged += [staged_row("B", 0, None, diagnosis_codes="Z99|AB ", procedure_codes="")]
    result = report(billing.top_codes_by_claim_type, (), staged)
    tied_rows = [
        ("MEDICAL", "diagnosis", rank, f"A{rank - 2:02}", 1, 10)
        for rank in range(2, 21)
    ]
    assert result == [("MEDICAL", "diagnosis", 1, "Z99", 2, 10), *tied_rows]


def test_same_service_duplicates_match_on_code_set_of_latest_version(report):
    equivalent_fields = SERVICE_FIELDS | {
        "member_id": " m",
        "procedure_codes": "2| 1||2",
    }
    staged = [
        staged_row("a", **SERVICE_FIELDS),
        staged_row("B", 0, None, **equivalent_fields),
    ]
    staged += [
        staged_row("C", **SERVICE_FIELDS),
        staged_row("C", 1),
        staged_row("D", 1),
    ]
    result = report(matching.same_service_duplicates, (), staged)
    assert result == [("B", "B", 2, None), ("a", "B", 2, 10)]


def test_clusters_link_through_old_versions_but_not_placeholder_ids(report):
    codes = [
        ("C", "1"),
        ("B", "1"),
        ("B", "2"),
        ("A", "2"),
        (" pending", "2"),
        (" pending", "3"),
    ]
    codes += [("D", "3"), ("D", ""), ("E", "")]
    staged = [
        staged_row(claim_id, **SERVICE_FIELDS | {"procedure_codes": code})
        for claim_id, code in codes
    ]
    result = report(matching.duplicate_claim_clusters, (), staged)
    assert result == [
        ("A", "A", 3),
        ("B", "A", 3),
        ("C", "A", 3),
        ("D", "D", 1),
        ("E", "E", 1),
    ]


def test_member_groups_do_not_confuse_member_ids_with_policy_numbers(report):
    edges = [
        ("m1", "P1"),
        ("M2 ", "p1"),
        ("M2", "M4"),
        ("M3", "M4"),
        ("M4", " "),
        (None, "P9"),
    ]
    staged = [
        staged_row("A", member_id=member, policy_number=policy)
        for member, policy in edges
    ]
    result = report(matching.member_policy_groups, (), staged)
    assert result == [
        ("M1", "M1", 3, 2),
        ("M2", "M1", 3, 2),
        ("M3", "M1", 3, 2),
        ("M4", "M4", 1, 0),
    ]
