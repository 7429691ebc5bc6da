"""Delivery counts per source and scheduled run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.times import scheduled_run, scheduled_runs
from claimloom.scratch import materialise


def count_deliveries_per_run(
    deliveries_df: DataFrame, last_run: Column | None = None
) -> DataFrame:
    """Count deliveries per source and scheduled run, filling gaps with zero.

    The range starts at the first run with deliveries and ends at ``last_run``, which defaults to
    the last run with deliveries. The output size depends only on the number of sources and days.
    """
    counts_df = materialise(
        deliveries_df.groupBy(
            "source_name", scheduled_run("fetched_at").alias("run_at")
        ).count()
    )
    first_run_at = counts_df.agg(F.min("run_at")).scalar()
    last_run_at = (
        counts_df.agg(F.max("run_at")).scalar() if last_run is None else last_run
    )
    return (
        counts_df.select("source_name")
        .distinct()
        .withColumns({"first": F.least(first_run_at, last_run_at), "last": last_run_at})
        .select(
            "source_name", F.explode(scheduled_runs("first", "last")).alias("run_at")
        )
        .join(counts_df, ["source_name", "run_at"], "left")
        .select("source_name", "run_at", F.zeroifnull("count").alias("deliveries"))
    )
