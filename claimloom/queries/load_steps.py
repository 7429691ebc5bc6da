"""Individual load steps, for validating a load before or after it runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.operators import versions
from claimloom.plans.staging import upsert_dates
from claimloom.queries import sql_parts as sql
from claimloom.queries.loads import UNTOUCHED_ROWS_SQL
from claimloom.queries.workspace import create_scratch_zones
from claimloom.schemas import CLAIM_COLUMNS
from claimloom.scratch import create_scratch_folder
from claimloom.sources.datasets import Dataset
from claimloom.sources.zones import read_batch, get_staging_table, write_batch


def parquet_batch_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed rows as Parquet partitioned by claim type and read them back."""
    batch_dir = f"{create_scratch_folder(spark, 'batch')}/claims"
    write_batch(Dataset(spark, data_dir).processed(), batch_dir)
    return read_batch(spark, batch_dir)


PARQUET_BATCH_SCAN_SQL = f"SELECT {sql.CLAIM}, _fetched_at FROM processed_claims"


def loaded_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the processed zone and return the loaded and resulting staging row counts."""
    dataset = Dataset(spark, data_dir)
    zones = create_scratch_zones(
        spark, processed=dataset.processed(), staged=dataset.staged()
    )
    rows_loaded = F.lit(upsert_dates(spark, zones.processed, zones.staging)).cast(
        "long"
    )
    staged_df = get_staging_table(spark, zones.staging).read()
    return staged_df.agg(
        rows_loaded.alias("rows_loaded"), F.count("*").alias("rows_in_staging")
    )


LOADED_ROW_COUNT_SQL = f"""
SELECT count(*) AS rows_loaded,
    count(*) + (SELECT count(*) FROM ({UNTOUCHED_ROWS_SQL})) AS rows_in_staging
FROM processed_claims
"""


def delete_matched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that an upsert of the processed rows leaves unchanged."""
    dataset = Dataset(spark, data_dir)
    return versions.exclude_batch_ids(dataset.staged(), dataset.processed()).select(
        *CLAIM_COLUMNS
    )


DELETE_MATCHED_KEYS_SQL = UNTOUCHED_ROWS_SQL


def insert_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview staging after an upsert, with the batch's rows flagged as ``inserted``."""
    dataset = Dataset(spark, data_dir)
    batch_df = versions.cast_to_staging_schema(dataset.processed())
    unmatched_df = versions.exclude_batch_ids(dataset.staged(), batch_df).withColumn(
        "inserted", F.lit(False)
    )
    merged_df = unmatched_df.unionByName(batch_df.withColumn("inserted", F.lit(True)))
    return merged_df.select(*CLAIM_COLUMNS, "inserted")


INSERT_BATCH_SQL = f"""
SELECT *, false AS inserted FROM ({UNTOUCHED_ROWS_SQL})
UNION ALL SELECT {sql.CLAIM}, true FROM processed_claims
"""


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ingestion time in staging, the watermark for the next refresh."""
    return versions.high_water_mark(Dataset(spark, data_dir).staged())


HIGH_WATER_MARK_SQL = "SELECT max(_ingested_at) AS high_water_mark FROM staged_claims"


def high_water_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed rows above the high-water mark, which the next refresh loads."""
    dataset = Dataset(spark, data_dir)
    return versions.filter_after_watermark(
        dataset.processed(), dataset.staged()
    ).select(*CLAIM_COLUMNS)


HIGH_WATER_FILTER_SQL = f"SELECT {sql.CLAIM} FROM {sql.ROWS_ABOVE_HIGH_WATER_MARK}"


def latest_per_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest staged row per claim id, with its lineage and superseded row count."""
    superseded_count = (F.count("*") - 1).alias("superseded_rows")
    return versions.get_latest_claims(
        Dataset(spark, data_dir).staged(), also=[superseded_count]
    )


LATEST_PER_CLAIM_SQL = f"""
FROM {sql.CURRENT_CLAIMS}
JOIN (SELECT claim_submission_id, count(*) - 1 AS superseded_rows FROM staged_claims GROUP BY 1)
    USING (claim_submission_id)
"""
