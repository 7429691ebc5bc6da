"""Streaming deduplication of claims that feeds deliver more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimloom.functions.times import utc_date
from claimloom.schemas import RAW_COLUMNS
from claimloom.sources.parquet import DatePartitionedTable
from claimloom.sources.table import LoadId
from claimloom.streaming.runner import StreamJob


def passed_claims(spark: SparkSession, folder: str) -> DatePartitionedTable:
    """Return the output table of ``suppress_repeats``: plain Parquet partitioned by fetch date."""
    raw_columns_ddl = ", ".join(f"{name} string" for name in RAW_COLUMNS)
    schema = StructType.fromDDL(
        f"source_name string, fetch_date date, {raw_columns_ddl}"
    )
    return DatePartitionedTable(
        spark, folder, schema, ["fetch_date"], ["source_name", *RAW_COLUMNS]
    )


def suppress_repeats(deliveries: DataFrame, folder: str, checkpoint: str) -> StreamJob:
    """Append each distinct claim once per source and day, comparing all raw columns.

    The output table also serves as the deduplication state. Unlike a state store it can grow
    unbounded, because a batch only reads the date partitions it has deliveries for. Duplicates
    are collapsed map-side rather than all being shuffled to a single task.
    """

    def append_new_claims(batch_df: DataFrame, _: LoadId) -> None:
        passed_claims(batch_df.sparkSession, folder).append_missing(batch_df.distinct())

    fetch_date = utc_date("fetched_at").alias("fetch_date")
    claims_df = deliveries.select("source_name", fetch_date, *RAW_COLUMNS)
    return StreamJob(claims_df, checkpoint, append_new_claims)
