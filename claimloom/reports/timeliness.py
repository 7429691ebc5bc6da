"""Reports on fetch lag, staging freshness, and missed or lost claims."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.times import fetch_lag, utc_date
from claimloom.operators.lookback import is_in_lookback, is_in_lookback_days
from claimloom.operators.normalise import filter_claims_with_id
from claimloom.operators.registry import HOSPITAL, HOSPITAL_XML, join_source_registry
from claimloom.schemas import CLAIM_ID, SUBMITTED, TARGET_LAG_SECONDS, MAX_LAG_SECONDS

CANDIDATE_LOOKBACK_HOURS = (4, 6, 8, 12, 24, 48)


def summarise_lag(deliveries_df: DataFrame) -> DataFrame:
    """Summarise submission-to-fetch lag per source against the target and maximum lag."""
    lag = F.col("lag")
    return (
        deliveries_df.withColumn("lag", fetch_lag())
        .groupBy("source_name")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(F.col("submitted_at").isNull()).alias("no_time"),
            F.count_if(F.col("submitted_at") > F.col("fetched_at")).alias(
                "clock_ahead"
            ),
            F.count_if(lag > TARGET_LAG_SECONDS).alias("over_2h"),
            F.count_if(lag > MAX_LAG_SECONDS).alias("over_6h"),
            F.max(lag).alias("max_lag_seconds"),
            F.avg(lag).alias("mean_lag_seconds"),
        )
    )


def compute_staging_freshness(
    deliveries_df: DataFrame, staged_df: DataFrame
) -> DataFrame:
    """Bucket claims by their lag from first submission to staging, per source and day."""
    first_submissions_df = (
        filter_claims_with_id(deliveries_df)
        .filter(F.col("submitted_at").isNotNull())
        .groupBy(CLAIM_ID)
        .agg(
            F.min(F.struct("submitted_at", "delivery_id", "source_name")).alias("first")
        )
        .select(CLAIM_ID, "first.*")
    )
    first_staged_df = staged_df.groupBy(CLAIM_ID).agg(
        F.min("_ingested_at").alias("staged_at")
    )
    lag_seconds = (
        F.unix_micros("staged_at") - F.unix_micros("submitted_at")
    ) / 1_000_000
    is_on_time = lag_seconds <= TARGET_LAG_SECONDS
    is_overdue = lag_seconds > MAX_LAG_SECONDS
    return (
        first_submissions_df.join(first_staged_df, CLAIM_ID, "left")
        .groupBy("source_name", utc_date("submitted_at").alias("submitted_date"))
        .agg(
            F.count("*").alias("claims"),
            F.count_if(is_on_time).alias("within_2h"),
            F.count_if(~is_on_time & ~is_overdue).alias("within_6h"),
            F.count_if(is_overdue).alias("over_6h"),
            F.count_if(F.col("staged_at").isNull()).alias("not_staged"),
        )
        .withColumn("on_time_rate", F.col("within_2h") / F.col("claims"))
    )


def count_lookback_misses(
    deliveries_df: DataFrame,
    sources_df: DataFrame,
    lookback_hours: Sequence[int] = CANDIDATE_LOOKBACK_HOURS,
) -> DataFrame:
    """Count the claims each lookback window would miss and the deliveries it would capture, per source.

    All lookback windows are evaluated in the same aggregation, so each id is shuffled once.
    """
    uses_day_granularity = (F.col("source_kind") == HOSPITAL) & (
        F.col("feed_format") == HOSPITAL_XML
    )

    def count_in_window(hours: int) -> Column:
        is_in_window = F.when(
            uses_day_granularity, is_in_lookback_days(hours)
        ).otherwise(is_in_lookback(hours))
        return F.count_if(is_in_window).alias(f"caught_{hours}")

    def build_summary(hours: int) -> Column:
        return F.struct(
            F.lit(hours).alias("lookback_hours"),
            F.count("*").alias("claims"),
            F.count_if(F.col(f"caught_{hours}") == 0).alias("missed_claims"),
            F.sum(f"caught_{hours}").alias("caught_deliveries"),
        )

    return (
        join_source_registry(
            filter_claims_with_id(deliveries_df).filter(
                F.col("submitted_at").isNotNull()
            ),
            sources_df,
        )
        .groupBy("source_name", CLAIM_ID)
        .agg(*map(count_in_window, lookback_hours))
        .groupBy("source_name")
        .agg(F.array(*map(build_summary, lookback_hours)).alias("summaries"))
        .select("source_name", F.inline("summaries"))
    )


def find_lost_claims(
    deliveries_df: DataFrame, staged_df: DataFrame, processed_df: DataFrame
) -> DataFrame:
    """Find submitted claims that were delivered but are in neither staging nor the processed zone."""
    ingested_ids_df = (
        staged_df.select(CLAIM_ID).unionByName(processed_df.select(CLAIM_ID)).distinct()
    )
    latest_delivery = F.max(F.struct("fetched_at", "delivery_id", "source_name"))
    return (
        filter_claims_with_id(
            deliveries_df.filter(F.col("submission_status") == SUBMITTED)
        )
        .groupBy(CLAIM_ID)
        .agg(
            latest_delivery["source_name"].alias("source_name"),
            F.count("*").alias("deliveries"),
            F.min("fetched_at").alias("first_fetched_at"),
            latest_delivery["fetched_at"].alias("last_fetched_at"),
            latest_delivery["delivery_id"].alias("last_delivery_id"),
        )
        .join(ingested_ids_df, CLAIM_ID, "left_anti")
    )
