"""Streaming monitors for the feeds and the raw zone. Each maintains a small table for alerting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.times import (
    add_hours,
    fetch_lag,
    floor_hours,
    scheduled_run,
    seconds_between,
)
from claimloom.operators.envelopes import missing_id_count, with_claim_ids
from claimloom.operators.lookback import is_in_lookback
from claimloom.schemas import TARGET_LAG_SECONDS, MAX_LAG_SECONDS
from claimloom.streaming.runner import (
    DEFAULT_STATE_PARTITIONS,
    StreamJob,
    create_aggregate_upsert_job,
)

SILENCE_THRESHOLD_HOURS = MAX_LAG_SECONDS // 3600
MAX_MISSING_ID_PERCENT = 2


def track_submissions(
    deliveries: DataFrame,
    folder: str,
    checkpoint: str,
    state_partitions: int = DEFAULT_STATE_PARTITIONS,
) -> StreamJob:
    """Count total and late (outside the lookback) deliveries per source and submission hour."""
    counts_df = (
        deliveries.filter(F.col("submitted_at").isNotNull())
        .groupBy("source_name", floor_hours("submitted_at", 1).alias("hour_start"))
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(~is_in_lookback()).alias("late_deliveries"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    key_columns = ["source_name", "hour_start"]
    return create_aggregate_upsert_job(
        counts_df, key_columns, folder, checkpoint, state_partitions
    )


def track_breaches(
    deliveries: DataFrame,
    folder: str,
    checkpoint: str,
    state_partitions: int = DEFAULT_STATE_PARTITIONS,
) -> StreamJob:
    """Maintain one alert per source and run in which a claim's fetch lag exceeded the target."""
    lag = F.col("lag")
    worst_delivery = F.min(F.struct((-lag).alias("order"), "delivery_id"))
    alerts_df = (
        deliveries.withColumn("lag", fetch_lag())
        .filter(lag > TARGET_LAG_SECONDS)
        .groupBy("source_name", scheduled_run("fetched_at").alias("run_at"))
        .agg(
            F.count("*").alias("breaches"),
            F.count_if(lag > MAX_LAG_SECONDS).alias("over_6h"),
            F.max(lag).alias("worst_lag_seconds"),
            worst_delivery["delivery_id"].alias("worst_delivery_id"),
        )
    )
    key_columns = ["source_name", "run_at"]
    return create_aggregate_upsert_job(
        alerts_df, key_columns, folder, checkpoint, state_partitions
    )


def track_rejects(
    files: DataFrame,
    folder: str,
    checkpoint: str,
    state_partitions: int = DEFAULT_STATE_PARTITIONS,
) -> StreamJob:
    """Count unreadable files and claims with a missing id per run, and flag runs to alert on."""
    exceeds_missing_id_limit = (
        F.col("missing_id") * 100 > F.col("raw_claims") * MAX_MISSING_ID_PERCENT
    )
    counts_df = (
        with_claim_ids(files)
        .groupBy(scheduled_run("stored_at").alias("run_at"))
        .agg(
            F.count("*").alias("files"),
            F.count_if("unreadable").alias("unreadable_files"),
            F.sum(F.array_size("ids")).alias("raw_claims"),
            F.sum(missing_id_count()).alias("missing_id"),
        )
        .withColumn("alert", (F.col("unreadable_files") > 0) | exceeds_missing_id_limit)
    )
    key_columns = ["run_at"]
    return create_aggregate_upsert_job(
        counts_df, key_columns, folder, checkpoint, state_partitions
    )


def track_activity(
    deliveries: DataFrame,
    folder: str,
    checkpoint: str,
    state_partitions: int = DEFAULT_STATE_PARTITIONS,
) -> StreamJob:
    """Track each source's first and last fetch time per period, for ``find_activity_gaps``.

    The period length equals the gap threshold, so a reportable gap cannot fall within one period.
    """
    activity_df = deliveries.groupBy(
        "source_name",
        floor_hours("fetched_at", SILENCE_THRESHOLD_HOURS).alias("period_start"),
    ).agg(F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"))
    key_columns = ["source_name", "period_start"]
    return create_aggregate_upsert_job(
        activity_df, key_columns, folder, checkpoint, state_partitions
    )


def find_activity_gaps(activity_df: DataFrame) -> DataFrame:
    """Return the gaps longer than the threshold in the table written by ``track_activity``.

    Gaps are computed at read time, so a late-arriving delivery can shorten, split or remove one.
    """
    source_window = Window.partitionBy("source_name").orderBy("period_start")
    return (
        activity_df.select(
            "source_name",
            F.lag("last_at").over(source_window).alias("silent_from"),
            F.col("first_at").alias("silent_to"),
        )
        .filter(F.col("silent_to") > add_hours("silent_from", SILENCE_THRESHOLD_HOURS))
        .withColumn("silent_seconds", seconds_between("silent_from", "silent_to"))
    )
