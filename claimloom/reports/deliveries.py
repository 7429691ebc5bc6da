"""Data quality, duplicate and volume reports for feed deliveries.

*Deliveries* are rows of raw strings, one for each time a source made a claim available to a run.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.fields import coalesce_with_legacy
from claimloom.functions.times import to_utc_ntz, utc_date
from claimloom.operators.normalise import filter_claims_with_id, parse_field
from claimloom.operators.registry import join_source_registry
from claimloom.operators.skew import AddNeighbours, apply_with_neighbours
from claimloom.operators.volumes import count_deliveries_per_run
from claimloom.schemas import (
    AMOUNT,
    CLAIM_ID,
    LEGACY_KEYS,
    NETWORK_STATUSES,
    RAW_COLUMNS,
    UNKNOWN,
)
from claimloom.scratch import materialise

# Below this many deliveries per run, random variation alone can halve or double a source's volume.
MIN_BASELINE_VOLUME = 5


def count_quality_issues(deliveries: DataFrame) -> DataFrame:
    """Count deliveries per source that fail each data quality check, and those that pass all."""

    def is_unparseable(field: str) -> Column:
        return coalesce_with_legacy(field).isNotNull() & parse_field(field).isNull()

    issue_flags = {
        "missing_id": coalesce_with_legacy(CLAIM_ID).isNull(),
        "bad_date": is_unparseable("date_of_service"),
        "bad_amount": is_unparseable(AMOUNT),
        "bad_type": parse_field("claim_type") == UNKNOWN,
        "bad_network": ~parse_field("network_status").isin(*NETWORK_STATUSES),
    }
    return (
        deliveries.withColumns(issue_flags)
        .groupBy("source_name")
        .agg(
            F.count("*").alias("deliveries"),
            *_count_flags(list(issue_flags), none_of_them="clean"),
        )
    )


def summarise_legacy_key_usage(deliveries: DataFrame) -> DataFrame:
    """Count legacy key fallbacks and conflicts with the modern key, per source and field.

    Normalisation silently prefers the modern key, so it does not surface ``conflicts``.
    """

    def summarise_field(field: str) -> Column:
        modern_col = F.col(field)
        legacy_col = F.col(LEGACY_KEYS[field].lower())
        return F.struct(
            F.lit(field).alias("field_name"),
            F.count("*").alias("deliveries"),
            F.count_if(modern_col.isNull() & legacy_col.isNotNull()).alias(
                "legacy_only"
            ),
            F.count_if(modern_col != legacy_col).alias("conflicts"),
        )

    return (
        deliveries.groupBy("source_name")
        .agg(F.array(*map(summarise_field, LEGACY_KEYS)).alias("summaries"))
        .select("source_name", F.inline("summaries"))
    )


def count_duplicates_by_weekday(deliveries: DataFrame) -> DataFrame:
    """Count duplicate ids and exact duplicate claims per source and weekday (1 is Monday).

    Duplicates are total deliveries minus first occurrences. First occurrences are found by
    aggregation, which avoids sorting each id's deliveries, and all three grouping sets share a scan.
    """
    weekday = (F.weekday(utc_date("fetched_at")) + 1).alias("weekday")
    content_hash = F.struct(*_hash_columns(RAW_COLUMNS)).alias("content")
    keyed_deliveries = deliveries.select(
        coalesce_with_legacy(CLAIM_ID).alias("id"),
        content_hash,
        "source_name",
        weekday,
        "fetched_at",
        "delivery_id",
    ).filter(F.col("id").isNotNull())
    group_keys = ["source_name", "weekday"]
    group_stats = (
        keyed_deliveries.withColumn(
            "arrival", F.struct("fetched_at", "delivery_id", *group_keys)
        )
        .groupingSets([group_keys, ["id"], ["content"]], *group_keys, "id", "content")
        .agg(F.min("arrival").alias("first"), F.count("*").alias("rows"))
    )
    total_deliveries = F.sum(F.when(F.col("weekday").isNotNull(), F.col("rows")))
    return (
        group_stats.groupBy("first.source_name", "first.weekday")
        .agg(
            total_deliveries.alias("deliveries"),
            (total_deliveries - F.count("id")).alias("repeats"),
            (total_deliveries - F.count("content")).alias("exact_repeats"),
        )
        .withColumn("repeat_rate", F.col("repeats") / F.col("deliveries"))
    )


def summarise_redelivery_changes(deliveries: DataFrame) -> DataFrame:
    """Count field changes between consecutive deliveries of the same claim id, per source."""
    tracked_fields = {
        "type_changed": F.upper(coalesce_with_legacy("claim_type")),
        "date_changed": coalesce_with_legacy("date_of_service"),
        "amount_changed": coalesce_with_legacy(AMOUNT),
        "codes_changed": F.struct("diagnosis_codes", "procedure_codes"),
        "network_changed": F.upper("network_status"),
    }
    compared_fields = {**tracked_fields, "other_source": F.col("source_name")}
    versions = filter_claims_with_id(deliveries).select(
        CLAIM_ID,
        "fetched_at",
        "delivery_id",
        "source_name",
        F.struct(*(value.alias(name) for name, value in compared_fields.items())).alias(
            "values"
        ),
    )

    def flag_changes(df: DataFrame, add_neighbours: AddNeighbours) -> DataFrame:
        current = F.col("values")
        previous = F.col("previous")
        change_flags = [
            (~current[name].eqNullSafe(previous[name])).alias(name)
            for name in compared_fields
        ]
        with_previous = add_neighbours(df, ["fetched_at", "delivery_id"], current)
        return with_previous.filter(previous.isNotNull()).select(
            "source_name", *change_flags
        )

    return (
        apply_with_neighbours(versions, CLAIM_ID, flag_changes)
        .groupBy("source_name")
        .agg(
            F.count("*").alias("redeliveries"),
            *_count_flags(list(tracked_fields), none_of_them="unchanged"),
            F.count_if("other_source").alias("other_source"),
        )
    )


def compute_source_overlap(deliveries: DataFrame) -> DataFrame:
    """Count the claim ids shared by each pair of sources, and how often each delivered first.

    Each id is reduced to its arrival pattern: an array with one entry per source, ranked by first
    delivery. Ids with the same pattern are counted together, so source pairs are generated only
    for the few distinct patterns rather than for every id or delivery.
    """
    arrival_window = Window.partitionBy(CLAIM_ID).orderBy("first_at")
    arrival_patterns = materialise(
        filter_claims_with_id(deliveries)
        .groupBy(CLAIM_ID, "source_name")
        .agg(F.min("fetched_at").alias("first_at"))
        .withColumn("rank", F.dense_rank().over(arrival_window))
        .groupBy(CLAIM_ID)
        .agg(
            F.sort_array(F.collect_list(F.struct("source_name", "rank"))).alias(
                "senders"
            )
        )
        .groupBy("senders")
        .agg(F.count("*").alias("ids"))
    )
    exploded_patterns = arrival_patterns.select(
        "senders", "ids", F.posexplode("senders").alias("index", "a")
    )
    ids_per_source = exploded_patterns.groupBy("a.source_name").agg(F.sum("ids"))
    remaining_sources = F.slice("senders", F.col("index") + 2, F.array_size("senders"))

    def count_ids_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("ids")).otherwise(0))

    shared_ids = F.col("shared_ids")
    return (
        exploded_patterns.withColumn("b", F.explode(remaining_sources))
        .groupBy(
            F.col("a.source_name").alias("source_a"),
            F.col("b.source_name").alias("source_b"),
        )
        .agg(
            F.sum("ids").alias("shared_ids"),
            count_ids_if(F.col("a.rank") < F.col("b.rank")).alias("a_first"),
            count_ids_if(F.col("b.rank") < F.col("a.rank")).alias("b_first"),
        )
        .join(ids_per_source.toDF("source_a", "ids_a"), "source_a")
        .join(ids_per_source.toDF("source_b", "ids_b"), "source_b")
        .withColumn(
            "overlap", shared_ids / (F.col("ids_a") + F.col("ids_b") - shared_ids)
        )
        .select("source_a", "source_b", "shared_ids", "a_first", "b_first", "overlap")
    )


def compute_format_shares(deliveries: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each feed format's share of daily deliveries, to track the migration from XML."""
    daily_total = F.sum("deliveries").over(Window.partitionBy("fetch_date"))
    return (
        join_source_registry(deliveries, sources, "left")
        .fillna("unregistered", ["feed_format"])
        .groupBy(utc_date("fetched_at").alias("fetch_date"), "feed_format")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("source_name").alias("sources"),
            F.count_distinct(coalesce_with_legacy(CLAIM_ID)).alias("claims"),
            F.count_if(F.col("place_of_service_code").isNull()).alias("missing_place"),
        )
        .withColumn("day_share", F.col("deliveries") / daily_total)
    )


def detect_volume_anomalies(deliveries: DataFrame) -> DataFrame:
    """Classify each source's volume per run against its median for that hour of the day."""
    volume = F.col("deliveries")
    baseline = F.col("usual")
    hour_window = Window.partitionBy("source_name", F.hour(to_utc_ntz("run_at")))
    volume_status = (
        F.when(baseline < MIN_BASELINE_VOLUME, "sparse")
        .when(volume == 0, "silent")
        .when(volume < baseline / 2, "low")
        .when(volume > baseline * 2, "high")
        .otherwise("normal")
    )
    return (
        count_deliveries_per_run(deliveries)
        .withColumn("usual", F.median(volume).over(hour_window))
        .withColumn("verdict", volume_status)
    )


def _hash_columns(columns: Sequence[str]) -> list[Column]:
    """Hash the columns to 128 bits to shrink a shuffle, adding null flags as xxhash64 skips nulls."""
    null_flags = [F.col(name).isNull() for name in columns]
    return [F.xxhash64(F.lit(seed), *columns, *null_flags) for seed in (1, 2)]


def _count_flags(flags: list[str], none_of_them: str) -> list[Column]:
    """Return aggregate expressions counting rows with each flag set, and rows with none set."""
    any_flag = reduce(operator.or_, map(F.col, flags))
    counts = [F.count_if(flag).alias(flag) for flag in flags]
    return [*counts, F.count_if(~any_flag).alias(none_of_them)]
