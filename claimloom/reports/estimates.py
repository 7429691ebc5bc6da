"""Approximate aggregations that shuffle fixed-size sketches instead of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.fields import coalesce_with_legacy
from claimloom.functions.times import fetch_lag, utc_date
from claimloom.operators.normalise import filter_claims_with_id
from claimloom.schemas import AMOUNT, CLAIM_ID

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error under 1%.
SKETCH_BITS = 14

# The rank error of a quantile is at most 1 / 2000 of the group's row count.
QUANTILE_ACCURACY = 2000


def estimate_daily_distinct_counts(deliveries: DataFrame) -> DataFrame:
    """Estimate distinct claim, member and provider counts per source and day."""
    return deliveries.groupBy(
        "source_name", utc_date("fetched_at").alias("fetch_date")
    ).agg(
        F.count("*").alias("deliveries"),
        F.hll_sketch_estimate(_build_hll_sketch(coalesce_with_legacy(CLAIM_ID))).alias(
            "approx_claims"
        ),
        F.hll_sketch_estimate(_build_hll_sketch(F.col("member_id"))).alias(
            "approx_members"
        ),
        F.hll_sketch_estimate(_build_hll_sketch(F.col("provider_npi"))).alias(
            "approx_providers"
        ),
    )


def build_daily_claim_sketches(deliveries: DataFrame) -> DataFrame:
    """Aggregate deliveries with a claim id into a daily count and a mergeable HLL sketch of ids."""
    return (
        filter_claims_with_id(deliveries)
        .groupBy(utc_date("fetched_at").alias("fetch_date"))
        .agg(
            F.count("*").alias("deliveries"),
            _build_hll_sketch(F.col(CLAIM_ID)).alias("sketch"),
        )
    )


def estimate_rolling_distinct_claims(sketches: DataFrame) -> DataFrame:
    """Estimate rolling seven-day and cumulative distinct claim counts from daily sketches.

    The windows are unpartitioned, but run over only one row per calendar day.
    """
    date_range = sketches.agg(
        F.sequence(F.min("fetch_date"), F.max("fetch_date")).alias("days")
    )
    date_window = Window.orderBy("fetch_date")
    rolling_window = date_window.rowsBetween(-6, Window.currentRow)
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    merged_sketch = F.hll_union_agg("sketch")
    return (
        date_range.select(F.explode("days").alias("fetch_date"))
        .join(sketches, "fetch_date", "left")
        .select(
            "fetch_date",
            F.zeroifnull(F.sum("deliveries").over(rolling_window)).alias(
                "deliveries_7d"
            ),
            F.hll_sketch_estimate(merged_sketch.over(rolling_window)).alias(
                "approx_claims_7d"
            ),
            F.hll_sketch_estimate(merged_sketch.over(cumulative_window)).alias(
                "approx_claims_to_date"
            ),
        )
    )


def estimate_lag_percentiles(deliveries: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 submission-to-fetch lag per source and day."""
    return (
        deliveries.withColumn("lag", fetch_lag())
        .filter(F.col("lag").isNotNull())
        .groupBy("source_name", utc_date("fetched_at").alias("fetch_date"))
        .agg(
            F.count("*").alias("measured"),
            *_approx_percentiles("lag", (50, 95, 99), "seconds"),
        )
    )


def estimate_amount_percentiles(current_claims: DataFrame) -> DataFrame:
    """Estimate the quartiles and p99 of billed amounts per claim type and network status."""
    return (
        current_claims.filter(F.col(AMOUNT).isNotNull())
        .groupBy("claim_type", "network_status")
        .agg(
            F.count("*").alias("claims"),
            *_approx_percentiles(AMOUNT, (25, 50, 75, 99), "amount"),
        )
    )


def find_heavy_hitters(deliveries: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return claim ids, providers and members present in at least ``min_percent`` of deliveries.

    A frequent-items sketch yields at most 200 / ``min_percent`` candidates per key column, with no
    false negatives. That bounded list is broadcast for a second pass that counts only the
    candidates, so the long tail of rare keys is never shuffled.
    """
    keys = deliveries.select(
        coalesce_with_legacy(CLAIM_ID).alias("claim"),
        F.col("provider_npi").alias("provider"),
        F.col("member_id").alias("member"),
    )
    key_cols = keys.columns
    candidates = (
        keys.freqItems(key_cols, support=min_percent / 200)
        .toDF(*key_cols)
        .unpivot([], key_cols, "key_kind", "values")
        .select("key_kind", F.explode("values").alias("key_value"))
    )
    total_deliveries = deliveries.agg(F.count("*")).scalar()
    return (
        keys.unpivot([], key_cols, "key_kind", "key_value")
        .join(F.broadcast(candidates), ["key_kind", "key_value"], "left_semi")
        .groupBy("key_kind", "key_value")
        .agg(F.count("*").alias("approx_deliveries"))
        .filter(F.col("approx_deliveries") * 100 >= total_deliveries * min_percent)
    )


def _build_hll_sketch(value: Column) -> Column:
    """Aggregate non-null values into an HLL sketch, hashing first as it would skip empty strings."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS)


def _approx_percentiles(
    column: str, percentiles: Sequence[int], suffix: str
) -> list[Column]:
    """Return one aggregate expression per percentile, all computed from a single sketch."""
    estimates = F.percentile_approx(
        column, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{percentile}_{suffix}")
        for index, percentile in enumerate(percentiles)
    ]
