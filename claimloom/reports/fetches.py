"""Polling health reports. Each takes fetch *outcomes* from ``Paging.outcomes`` or an ingest run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.times import add_hours, floor_hours, scheduled_run
from claimloom.operators.paging import FAILED, SUCCESS
from claimloom.operators.registry import LOOKBACK_HOURS


def summarise_source_outcomes(outcomes: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each registered source's status, with its claim count or its latest error."""
    failure = F.when(
        F.col("status") == FAILED, F.struct("started_at", "fetch_id", "error_text")
    )
    source_totals = outcomes.groupBy("source_name").agg(
        F.sum("claim_count").alias("claims"),
        F.max(failure)["error_text"].alias("error_text"),
    )
    succeeded = F.col("error_text").isNull()
    return sources.join(source_totals, "source_name", "left").select(
        "source_name",
        F.when(succeeded, SUCCESS).otherwise(FAILED).alias("status"),
        F.when(succeeded, F.zeroifnull("claims")).alias("claim_count"),
        F.when(succeeded, F.col("api_version")).alias("api_version"),
        "error_text",
    )


def summarise_run_health(
    outcomes: DataFrame, sources: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Return a status for every registered source in every run that polled at least one source."""
    # There are only six runs a day, so the collected set stays small.
    run_times = fetches.agg(F.collect_set(scheduled_run("started_at"))).scalar()
    expected_runs = sources.withColumn("runs", run_times).select(
        "source_name", F.explode("runs").alias("run_at")
    )
    run_totals = outcomes.groupBy(
        "source_name", scheduled_run("started_at").alias("run_at")
    ).agg(
        F.count("*").alias("fetches"),
        F.count_if(F.col("status") == FAILED).alias("failed_fetches"),
        F.sum("claim_count").alias("claim_count"),
    )
    run_status = (
        F.when(F.col("fetches") == 0, "not_polled")
        .when(F.col("failed_fetches") == 0, SUCCESS)
        .when(F.col("failed_fetches") == F.col("fetches"), FAILED)
        .otherwise("partial")
    )
    return (
        expected_runs.join(run_totals, ["source_name", "run_at"], "left")
        .fillna(0, ["fetches", "failed_fetches", "claim_count"])
        .withColumn("run_status", run_status)
    )


def find_coverage_gaps(outcomes: DataFrame) -> DataFrame:
    """Return the submission time intervals covered only by failed fetches, per source.

    Fetches that start within one lookback of each other cover a contiguous interval, so each time
    bucket of that length is first merged into one interval per status. The sweep-line pass over
    the endpoints then processes a few rows per source and bucket, regardless of polling frequency.
    """
    intervals = outcomes.groupBy(
        "source_name", "status", floor_hours("started_at", LOOKBACK_HOURS)
    ).agg(
        add_hours(F.min("started_at"), -LOOKBACK_HOURS).alias("opens"),
        F.max("started_at").alias("closes"),
    )
    endpoints = F.stack(F.lit(2), "opens", F.lit(1), "closes", F.lit(-1)).alias(
        "at", "step"
    )
    status_deltas = [
        F.sum(F.when(F.col("status") == status, F.col("step")).otherwise(0)).alias(
            status
        )
        for status in (FAILED, SUCCESS)
    ]
    time_window = Window.partitionBy("source_name").orderBy("at")
    is_gap = (F.sum(FAILED).over(time_window) > 0) & (
        F.sum(SUCCESS).over(time_window) == 0
    )
    return (
        intervals.select("source_name", "status", endpoints)
        .groupBy("source_name", "at")
        .agg(*status_deltas)
        .withColumn("lost", is_gap)
        .withColumn("was_lost", F.lag("lost", default=False).over(time_window))
        .filter(F.col("lost") != F.col("was_lost"))
        .withColumn("lost_to", F.lead("at").over(time_window))
        .filter("lost")
        .select("source_name", F.col("at").alias("lost_from"), "lost_to")
    )
