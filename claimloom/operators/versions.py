"""Deduplication and latest-version selection for claims."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.operators.skew import join_per_key
from claimloom.schemas import (
    ARRIVAL_ORDER,
    CLAIM_COLUMNS,
    CLAIM_ID,
    STAGED_SCHEMA,
    STAGED_COLUMNS,
)


def get_staging_columns(df: DataFrame) -> list[str]:
    """Return the staging column names, plus the arrival order column if ``df`` has it."""
    return [*STAGED_COLUMNS, *([ARRIVAL_ORDER] if ARRIVAL_ORDER in df.columns else [])]


def cast_to_staging_schema(df: DataFrame) -> DataFrame:
    """Select and cast columns to match the staging schema. A missing column raises an error.

    The staging schema is flat, so arrays, structs, maps and variants are serialised to JSON.
    """
    input_types = dict(df.dtypes)

    def serialise_if_nested(name: str) -> Column:
        is_nested = input_types.get(name, "").startswith(
            ("array", "struct", "map", "variant")
        )
        return (
            F.to_json(name, {"ignoreNullFields": "false"}) if is_nested else F.col(name)
        )

    casts = {
        field.name: serialise_if_nested(field.name).cast(field.dataType)
        for field in STAGED_SCHEMA
        if input_types.get(field.name) != field.dataType.simpleString()
    }
    # claim_type is never null, but an empty string partition value is read back as null.
    casts["claim_type"] = F.coalesce(F.col("claim_type").cast("string"), F.lit(""))
    return df.select(*get_staging_columns(df)).withColumns(casts)


def get_latest_claims(
    staged_df: DataFrame, per: Sequence[str] = (CLAIM_ID,), also: Sequence[Column] = ()
) -> DataFrame:
    """Return the latest row per key ``per`` (claim id by default), plus the aggregates in ``also``.

    Rows are compared by ``_ingested_at``, then arrival order, then ``_fetched_at``, then the
    remaining columns in table order with nulls lowest, so the result is independent of input
    order. An aggregate is used instead of a window to handle skew: partial aggregation emits one
    row per id from each task, even when many rows share a placeholder id.
    """
    columns = get_staging_columns(staged_df)
    recency_columns = [
        name
        for name in ("_ingested_at", ARRIVAL_ORDER, "_fetched_at")
        if name in columns
    ]
    sort_columns = [
        name for name in dict.fromkeys([*recency_columns, *columns]) if name not in per
    ]
    grouped_df = staged_df.groupBy(*per).agg(
        F.max(F.struct(*sort_columns)).alias("_latest"), *also
    )
    extra_columns = [
        name for name in grouped_df.columns if name not in (*columns, "_latest")
    ]
    return grouped_df.select(
        *(name if name in per else f"_latest.{name}" for name in columns),
        *extra_columns,
    )


def current_rows(staged_df: DataFrame) -> DataFrame:
    """Return the latest row per claim id for the current-claims table, with ``rn`` set to 1."""
    return get_latest_claims(staged_df).withColumn("rn", F.lit(1))


def drop_lineage_columns(current_df: DataFrame) -> DataFrame:
    """Select only the current-claims columns that adjudication reads."""
    return current_df.select(*CLAIM_COLUMNS, "rn")


def high_water_mark(df: DataFrame) -> DataFrame:
    """Return one row with the maximum ``_ingested_at`` across sources, null if ``df`` is empty."""
    return df.agg(F.max("_ingested_at").alias("high_water_mark"))


def filter_after_watermark(df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` ingested strictly after the high-water mark of ``target_df``.

    All rows are returned if ``target_df`` is empty. The mark is collected first and applied as a
    literal, so Parquet predicate pushdown skips older files.
    """
    watermark_micros = (
        high_water_mark(target_df).select(F.unix_micros("high_water_mark")).first()[0]
    )
    if watermark_micros is None:
        return df
    return df.filter(
        F.col("_ingested_at") > F.timestamp_micros(F.lit(watermark_micros))
    )


def exclude_batch_ids(target_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the rows of ``target_df`` whose claim id is not in ``batch_df``."""
    return join_per_key(
        target_df, batch_df.select(CLAIM_ID).distinct(), [CLAIM_ID], "left_anti"
    )


def get_latest_batch_rows(processed_df: DataFrame) -> DataFrame:
    """Return each claim's rows from its latest ``source_date``, as upserting date by date would."""
    latest_dates_df = processed_df.groupBy(CLAIM_ID).agg(
        F.max("source_date").alias("source_date")
    )
    return join_per_key(
        processed_df, latest_dates_df, [CLAIM_ID, "source_date"], "left_semi"
    )


def deduplicate_versions(staged_df: DataFrame) -> DataFrame:
    """Deduplicate identical staged rows and record each row's occurrence count in ``copies``.

    Duplicates keep their maximum arrival order, so deduplication does not change which version
    is the latest.
    """
    arrival_aggs = (
        [F.max(ARRIVAL_ORDER).alias(ARRIVAL_ORDER)]
        if ARRIVAL_ORDER in staged_df.columns
        else []
    )
    return staged_df.groupBy(*STAGED_COLUMNS).agg(
        *arrival_aggs, F.count("*").alias("copies")
    )
