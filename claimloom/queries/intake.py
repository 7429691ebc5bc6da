"""End-to-end runs of the intake pipeline on the recorded feeds and files."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.operators.versions import drop_lineage_columns
from claimloom.plans.intake import (
    normalise_run,
    reprocess_raw_zone,
    run_scheduled,
    stage_run,
)
from claimloom.queries import sql_parts as sql
from claimloom.queries.workspace import create_scratch_zones
from claimloom.schemas import CLAIM_COLUMNS
from claimloom.sources.datasets import Dataset
from claimloom.sources.raw_zone import RawZone
from claimloom.sources.zones import get_current_table, get_staging_table

SECOND_RUN_START = datetime(2025, 9, 29, tzinfo=UTC)


def intake_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw zone through the processed zone and staging, and return the current claims."""
    zones = create_scratch_zones(spark, files=Dataset(spark, data_dir).files())
    reprocess_raw_zone(spark, zones)
    return drop_lineage_columns(get_current_table(spark, zones.current).read())


INTAKE_BATCH_SQL = f"""
SELECT {sql.normalised_columns("sender", "stored_at")}, 1 AS rn FROM {sql.LATEST_FILE_CLAIMS}
"""


def intake_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current claims after the scheduled job loads all feeds into existing staging."""
    dataset = Dataset(spark, data_dir)
    zones = create_scratch_zones(spark, staged=dataset.staged())
    run_scheduled(dataset.feeds(), zones, "recorded")
    return drop_lineage_columns(get_current_table(spark, zones.current).read())


def intake_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging after two runs, where the second stops before its load and is retried."""
    files = Dataset(spark, data_dir).files()
    zones = create_scratch_zones(spark)
    raw_zone = RawZone(spark, zones.raw)
    in_first_run = F.col("stored_at") < SECOND_RUN_START

    raw_zone.restore(files.filter(in_first_run), "first")
    stage_run(spark, zones, "first")

    raw_zone.restore(files.filter(~in_first_run), "second")
    # Simulate an attempt that stops after normalisation; the retry starts from the beginning.
    normalise_run(spark, zones, "second")
    stage_run(spark, zones, "second")
    return get_staging_table(spark, zones.staging).read().select(*CLAIM_COLUMNS)


INTAKE_RESTART_SQL = f"""
SELECT {sql.normalised_columns("sender", "stored_at")}
FROM (SELECT *, stored_at >= TIMESTAMPTZ '{SECOND_RUN_START}' AS in_second FROM {sql.FILE_CLAIMS})
WHERE id IS NOT NULL
QUALIFY in_second = max(in_second) OVER (PARTITION BY id)
"""
