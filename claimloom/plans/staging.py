"""Jobs that load the staging table. Every load is atomic."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.operators.versions import (
    cast_to_staging_schema,
    deduplicate_versions,
    get_latest_batch_rows,
)
from claimloom.scratch import materialise
from claimloom.sources.table import LoadId
from claimloom.sources.zones import processed_zone, read_batch, get_staging_table


def upsert_batch(spark: SparkSession, batch_folder: str, staging_folder: str) -> int:
    """Upsert a batch folder into staging by claim id and return the batch's row count.

    Batch rows replace staged rows even if they are older. Duplicates within the batch are kept.
    """
    return get_staging_table(spark, staging_folder).upsert(
        read_batch(spark, batch_folder)
    )


def upsert_dates(
    spark: SparkSession,
    processed_folder: str,
    staging_folder: str,
    source_dates: Sequence[date] | None = None,
) -> int:
    """Upsert the given processed dates (all by default) as one batch and return its row count."""
    batch_df = processed_zone(spark, processed_folder).read(source_dates)
    return get_staging_table(spark, staging_folder).upsert(
        cast_to_staging_schema(batch_df)
    )


def append_processed(
    spark: SparkSession,
    processed_folder: str,
    staging_folder: str,
    run_id: str | None = None,
) -> int:
    """Append the entire processed zone to staging and return the number of rows added.

    Rows are not matched on claim id. If ``run_id`` is given, retrying the same run is a no-op.
    """
    processed_df = cast_to_staging_schema(
        processed_zone(spark, processed_folder).read()
    )
    return get_staging_table(spark, staging_folder).append(
        processed_df, LoadId(run_id) if run_id else None
    )


def backfill(
    spark: SparkSession,
    processed_folder: str,
    staging_folder: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> dict[date, int]:
    """Backfill staging for an inclusive range of source dates and return the row count per date.

    The result is equivalent to upserting each date in chronological order. A single upsert covers
    the whole range, so an interrupted backfill leaves staging unchanged.
    """
    backfill_df = processed_zone(spark, processed_folder).read()
    if first_date:
        backfill_df = backfill_df.filter(F.col("source_date") >= first_date)
    if last_date:
        backfill_df = backfill_df.filter(F.col("source_date") <= last_date)
    get_staging_table(spark, staging_folder).upsert(
        cast_to_staging_schema(get_latest_batch_rows(backfill_df))
    )
    return dict(sorted(backfill_df.groupBy("source_date").count().collect()))


def compact(spark: SparkSession, staging_folder: str) -> DataFrame:
    """Remove exact duplicates from staging and return its rows with prior counts in ``copies``."""
    staging_table = get_staging_table(spark, staging_folder)
    deduplicated_df = materialise(deduplicate_versions(staging_table.read()))
    staging_table.overwrite(deduplicated_df.drop("copies"))
    return deduplicated_df
