"""Tests that approximate aggregates stay within their documented error bounds."""

from collections import Counter
from datetime import timedelta

import pytest

from claimloom.plans.summaries import store_daily_sketches
from claimloom.queries import estimates
from claimloom.reports.estimates import estimate_rolling_distinct_claims
from claimloom.schemas import AMOUNT, CLAIM_ID
from tests import naive
from tests.awkward import write_edge_case_dataset
from tests.support import at, day, make_df, group_by, rows, read_table_rows, values


@pytest.fixture(scope="module")
def larger_data(sample_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("larger")
    write_edge_case_dataset(sample_data / "sf0.1", output_dir)
    return str(output_dir)


@pytest.fixture(scope="module")
def deliveries(larger_data):
    records = read_table_rows(larger_data, "claim_deliveries")
    for row in records:
        row["id"] = naive.first_non_null(row[CLAIM_ID], row["claimid"])
        row["day"] = row["fetched_at"].date()
    return records


def assert_approx_distinct_count(estimate: int, items) -> None:
    exact = len(set(items) - {None})
    assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def assert_percentiles(row: dict, suffix: str, percentiles, samples: list) -> None:
    for percentile in percentiles:
        estimate = row[f"p{percentile}_{suffix}"]
        assert estimate in samples
        assert sum(sample < estimate for sample in samples) <= (
            percentile + 0.5
        ) / 100 * len(samples)
        assert sum(sample <= estimate for sample in samples) >= (
            percentile - 0.5
        ) / 100 * len(samples)


def test_distinct_counts(spark, larger_data, deliveries):
    groups = group_by(deliveries, lambda row: (row["source_name"], row["day"]))
    for row in rows(estimates.distinct_counts_approx(spark, larger_data)):
        group = groups.pop((row["source_name"], row["fetch_date"]))
        assert row["deliveries"] == len(group)
        assert_approx_distinct_count(
            row["approx_claims"], (record["id"] for record in group)
        )
        assert_approx_distinct_count(
            row["approx_members"], (record["member_id"] for record in group)
        )
        assert_approx_distinct_count(
            row["approx_providers"], (record["provider_npi"] for record in group)
        )
    assert not groups


def test_rolling_distinct_claims(spark, larger_data, deliveries):
    dated_ids = [(row["day"], row["id"]) for row in deliveries if row["id"] is not None]
    result = rows(estimates.rolling_distinct_claims_approx(spark, larger_data))
    assert len(result) == (max(dated_ids)[0] - min(dated_ids)[0]).days + 1
    for row in result:
        ages = [
            ((row["fetch_date"] - fetch_date).days, claim_id)
            for fetch_date, claim_id in dated_ids
        ]
        ids_7d = [claim_id for age, claim_id in ages if 0 <= age < 7]
        assert row["deliveries_7d"] == len(ids_7d)
        assert_approx_distinct_count(row["approx_claims_7d"], ids_7d)
        ids_to_date = [claim_id for age, claim_id in ages if age >= 0]
        assert_approx_distinct_count(row["approx_claims_to_date"], ids_to_date)


def test_incremental_daily_sketches_handle_empty_windows(spark, tmp_path):
    for offset in (0, 9, 9):
        delivery = {CLAIM_ID: "", "fetched_at": at(24 * offset)}
        sketches_df = store_daily_sketches(
            make_df(spark, "claim_deliveries", [delivery]), str(tmp_path)
        )
    rolling_df = estimate_rolling_distinct_claims(sketches_df)
    counts_7d = [1] * 7 + [0, 0, 1]
    assert values(rolling_df, *rolling_df.columns) == [
        (day(n), k, k, 1) for n, k in enumerate(counts_7d)
    ]


def test_lag_percentiles(spark, larger_data, deliveries):
    valid_deliveries = [
        r
        for r in deliveries
        if r["submitted_at"] and r["submitted_at"] <= r["fetched_at"]
    ]
    groups = group_by(valid_deliveries, lambda row: (row["source_name"], row["day"]))
    for row in rows(estimates.lag_percentiles_approx(spark, larger_data)):
        group = groups.pop((row["source_name"], row["fetch_date"]))
        lags = [
            (record["fetched_at"] - record["submitted_at"]) // timedelta(seconds=1)
            for record in group
        ]
        assert row["measured"] == len(lags)
        assert_percentiles(row, "seconds", (50, 95, 99), lags)
    assert not groups


def test_amount_percentiles(spark, larger_data):
    current_claims = naive.get_latest_by_id(
        read_table_rows(larger_data, "staged_claims")
    ).values()
    claims_with_amount = (
        claim for claim in current_claims if claim[AMOUNT] is not None
    )
    groups = group_by(
        claims_with_amount, lambda claim: (claim["claim_type"], claim["network_status"])
    )
    for row in rows(estimates.billed_quantiles_approx(spark, larger_data)):
        group = groups.pop((row["claim_type"], row["network_status"]))
        amounts = [claim[AMOUNT] for claim in group]
        assert row["claims"] == len(amounts)
        assert_percentiles(row, "amount", (25, 50, 75, 99), amounts)
    assert not groups


def test_heavy_hitter_keys(spark, larger_data, deliveries):
    key_columns = {"claim": "id", "provider": "provider_npi", "member": "member_id"}
    counts = Counter(
        (kind, row[column])
        for kind, column in key_columns.items()
        for row in deliveries
    )
    heavy_hitters_df = estimates.heavy_keys_approx(spark, larger_data)
    assert values(heavy_hitters_df, *heavy_hitters_df.columns) == sorted(
        (kind, value, count)
        for (kind, value), count in counts.items()
        if value is not None and count * 100 >= len(deliveries)
    )
