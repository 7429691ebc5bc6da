"""Storage layers downstream of the raw zone: processed zone, staging and current claims."""

from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from claimloom.operators.versions import cast_to_staging_schema
from claimloom.schemas import (
    ARRIVAL_ORDER,
    ARRIVAL_ORDER_TYPE,
    CLAIM_ID,
    CURRENT_SCHEMA,
    PROCESSED_SCHEMA,
    QUARANTINE_SCHEMA,
    RUN_ID,
    STAGED_SCHEMA,
)
from claimloom.sources.locations import Location
from claimloom.sources.parquet import DatePartitionedTable
from claimloom.sources.table import Table


def processed_zone(spark: SparkSession, folder: str) -> DatePartitionedTable:
    """Return the Parquet table of normalised claims, partitioned by source date and claim type."""
    schema = (
        StructType([*PROCESSED_SCHEMA])
        .add(ARRIVAL_ORDER, ARRIVAL_ORDER_TYPE)
        .add(RUN_ID, StringType())
    )
    return DatePartitionedTable(
        spark, folder, schema, ["source_date", "claim_type"], [RUN_ID, ARRIVAL_ORDER]
    )


def get_staging_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of all loaded rows. Duplicate ids from a batch or an append are kept."""
    return Table(spark, folder, key=[CLAIM_ID], schema=STAGED_SCHEMA)


def get_current_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of the latest record per claim id, which adjudication reads."""
    return Table(spark, folder, key=[CLAIM_ID], schema=CURRENT_SCHEMA)


def get_quarantine_zone(spark: SparkSession, folder: str) -> DatePartitionedTable:
    """Return the Parquet table of files and claims that failed normalisation, by source date."""
    key = ["object_key", "file_id", "claim_pos"]
    return DatePartitionedTable(spark, folder, QUARANTINE_SCHEMA, ["source_date"], key)


def write_batch(df: DataFrame, folder: str) -> None:
    """Write a batch as plain Parquet partitioned by claim type. ``folder`` must not exist yet."""
    cast_to_staging_schema(df).write.partitionBy("claim_type").parquet(folder)


def read_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Read a Parquet batch partitioned by claim type and cast it to the staging schema.

    The claim type is only stored in the folder names, and is restored by partition discovery.
    """
    is_empty = not Location(spark, folder).names("[!_.]*")
    reader = spark.read.schema(STAGED_SCHEMA) if is_empty else spark.read
    return cast_to_staging_schema(reader.parquet(folder))


@dataclass(frozen=True)
class Zones:
    """The storage path of each stage of the intake pipeline."""

    responses: str
    fetch_reports: str
    raw: str
    quarantine: str
    processed: str
    staging: str
    current: str

    @classmethod
    def under(cls, root: str) -> Self:
        """Build the default layout, with one subfolder of ``root`` per stage."""
        return cls(**{stage.name: f"{root}/{stage.name}" for stage in fields(cls)})
