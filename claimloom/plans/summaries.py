"""Pre-aggregated daily summaries that rolling reports read instead of rescanning deliveries."""

from pyspark.sql import DataFrame

from claimloom.reports.estimates import build_daily_claim_sketches
from claimloom.sources.table import Table


def store_daily_sketches(deliveries_df: DataFrame, folder: str) -> DataFrame:
    """Upsert one sketch per day in ``deliveries_df`` and return all stored sketches.

    The input must contain complete days, because a day's new sketch replaces its existing one.
    """
    sketch_table = Table(deliveries_df.sparkSession, folder, key=["fetch_date"])
    sketch_table.upsert(build_daily_claim_sketches(deliveries_df))
    return sketch_table.read()
