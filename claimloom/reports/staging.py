"""Data profiling and history reports for the staging table, including superseded rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampType

from claimloom.functions.fields import billed_total, normalise_identifier
from claimloom.functions.times import utc_date
from claimloom.operators.skew import AddNeighbours, join_per_key, apply_with_neighbours
from claimloom.operators.versions import high_water_mark, get_latest_claims
from claimloom.schemas import (
    AMOUNT,
    CLAIM_SCHEMA,
    CLAIM_ID,
    CONTENT_COLUMNS,
    MONEY_TOTAL_TYPE,
)


def profile_columns(staged_df: DataFrame) -> DataFrame:
    """Compute null, exact distinct and blank counts and max byte length per source and column.

    Values are pre-aggregated, so all columns share one scan and one shuffle of distinct values.
    """

    def cast_to_string(field: StructField) -> Column:
        is_timestamp = field.dataType == TimestampType()
        return (F.unix_micros(field.name) if is_timestamp else F.col(field.name)).cast(
            "string"
        )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    value, index = F.col("value"), F.col("index")
    is_string = F.lit([field.dataType == StringType() for field in CLAIM_SCHEMA])[index]
    unpivoted_values = F.posexplode(F.array(*map(cast_to_string, CLAIM_SCHEMA))).alias(
        "index", "value"
    )
    return (
        staged_df.select("source_system", unpivoted_values)
        .groupBy("source_system", index, value)
        .count()
        .groupBy("source_system", index)
        .agg(
            F.lit(CLAIM_SCHEMA.names)[index].alias("column_name"),
            F.sum("count").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.when(is_string, count_rows_where(F.trim(value) == "")).alias(
                "blank_count"
            ),
            F.when(is_string, F.max(F.octet_length(value))).alias("max_bytes"),
        )
        .drop("index")
    )


def find_id_collisions(staged_df: DataFrame) -> DataFrame:
    """Find claim ids shared by different members, where deduplication hides unrelated claims.

    A cheap first pass finds these ids, so the costly distinct counts run only on their rows.
    """
    claims_df = staged_df.withColumn("member", normalise_identifier("member_id"))
    colliding_ids_df = (
        claims_df.groupBy(CLAIM_ID)
        .agg((F.min("member") != F.max("member")).alias("collides"))
        .filter("collides")
    )
    return (
        join_per_key(claims_df, colliding_ids_df, [CLAIM_ID], "left_semi")
        .groupBy(CLAIM_ID)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("member").alias("members"),
            F.count_distinct("provider_npi").alias("providers"),
            F.count_distinct("source_system").alias("sources"),
            F.min("_ingested_at").alias("first_ingested_at"),
            F.max("_ingested_at").alias("last_ingested_at"),
        )
    )


def build_version_history(staged_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each claim. Unchanged resends do not create a version."""

    def build_versions(df: DataFrame, add_neighbours: AddNeighbours) -> DataFrame:
        content = F.struct(*CONTENT_COLUMNS)
        order_by = ["_ingested_at"]
        deduplicated_df = get_latest_claims(df, per=[CLAIM_ID, "_ingested_at"])
        changes_df = (
            add_neighbours(deduplicated_df, order_by, content)
            .filter(~content.eqNullSafe(F.col("previous")))
            .select(CLAIM_ID, *order_by, *CONTENT_COLUMNS)
        )
        return add_neighbours(changes_df, order_by, F.col("_ingested_at")).select(
            CLAIM_ID,
            F.col("position").cast("int").alias("version_no"),
            F.col("_ingested_at").alias("valid_from"),
            F.col("following").alias("valid_to"),
            F.col("following").isNull().alias("is_current"),
            *CONTENT_COLUMNS,
        )

    return apply_with_neighbours(staged_df, CLAIM_ID, build_versions)


def build_daily_snapshots(staged_df: DataFrame) -> DataFrame:
    """Return the end-of-day count and billed total of current claims per day and claim type.

    To avoid exploding claims across days, each version emits a positive delta on the day it
    becomes current and a negative delta on the day it is superseded. Snapshots are running totals
    of the daily deltas. Both windows have at most one row per day in each partition.
    """
    day, amount = F.col("day"), F.col(AMOUNT)
    deltas = F.stack(F.lit(2), day, F.lit(1), amount, "replaced_on", F.lit(-1), -amount)
    daily_deltas_df = (
        get_latest_claims(
            staged_df.withColumn("day", utc_date("_ingested_at")), [CLAIM_ID, "day"]
        )
        .withColumn(
            "replaced_on", F.lead(day).over(Window.partitionBy(CLAIM_ID).orderBy(day))
        )
        .select("claim_type", deltas.alias("day", "claims", "billed"))
        .filter(day.isNotNull())
        .groupBy("claim_type", day)
        .agg(F.sum("claims").alias("claims"), billed_total("billed").alias("billed"))
    )
    claim_type_window = Window.partitionBy("claim_type").orderBy(day)
    last_day = utc_date(high_water_mark(staged_df).scalar())
    return (
        daily_deltas_df.select(
            "claim_type",
            day,
            F.date_sub(F.lead(day).over(claim_type_window), 1).alias("until"),
            F.sum("claims").over(claim_type_window).alias("claims"),
            F.sum("billed")
            .over(claim_type_window)
            .cast(MONEY_TOTAL_TYPE)
            .alias("billed_total"),
        )
        .filter(F.col("claims") > 0)
        .withColumn("until", F.coalesce("until", last_day))
        .withColumn("snapshot_date", F.explode(F.sequence(day, "until")))
        .select("snapshot_date", "claim_type", "claims", "billed_total")
    )
