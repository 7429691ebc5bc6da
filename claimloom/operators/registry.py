"""Resolve each source's feed format and request parameters from the source registry."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.times import RUN_INTERVAL_HOURS, add_hours, utc_date, utc_text
from claimloom.operators.skew import join_per_key
from claimloom.schemas import SUBMITTED

# Values of ``source_kind``. Clearinghouses are registered as providers.
PROVIDER = "provider"
HOSPITAL = "hospital"
SOURCE_KINDS = (PROVIDER, HOSPITAL)

# Values of ``feed_format``.
CLEARINGHOUSE = "clearinghouse"
HOSPITAL_JSON = "hospital_json"
HOSPITAL_XML = "hospital_xml"

PAGE_SIZE = 500
LOOKBACK_HOURS = RUN_INTERVAL_HOURS


def feed_format() -> Column:
    """Derive a registry row's feed format. Hospitals send XML unless the API version is ``v2``."""
    return (
        F.when(F.col("source_kind") == PROVIDER, CLEARINGHOUSE)
        .when(F.col("api_version") == "v2", HOSPITAL_JSON)
        .otherwise(HOSPITAL_XML)
    )


def switch_on_feed_format(
    clearinghouse: Column | str | int | None,
    hospital_json: Column | str | int | None,
    hospital_xml: Column | str | int | None,
) -> Column:
    """Return the value for the row's ``feed_format``, or null for an unregistered source."""
    format_col = F.col("feed_format")
    return (
        F.when(format_col == CLEARINGHOUSE, clearinghouse)
        .when(format_col == HOSPITAL_JSON, hospital_json)
        .when(format_col == HOSPITAL_XML, hospital_xml)
    )


def join_source_registry(
    df: DataFrame, sources: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the registry columns and ``feed_format`` by joining on ``source_name``."""
    registry = sources.withColumn("feed_format", feed_format())
    return join_per_key(df, registry, ["source_name"], how)


def route_fetches(
    fetches: DataFrame, sources: DataFrame, source_kinds: Sequence[str] = SOURCE_KINDS
) -> DataFrame:
    """Join fetches to the registry, keeping only sources of the given ``source_kinds``."""
    return join_source_registry(
        fetches, sources.filter(F.col("source_kind").isin(*source_kinds))
    )


def plan_fetches(sources: DataFrame, started_at: Column) -> DataFrame:
    """Create one fetch per registered source. Ids are deterministic for a given start time."""
    return sources.select(
        F.xxhash64("source_name", started_at).alias("fetch_id"),
        "source_name",
        started_at.alias("started_at"),
    )


def build_request_windows(fetches: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each registered fetch with its lookback start, formatted for the source's API.

    The lookback is four hours from the fetch's start, unless the fetch specifies its own
    ``since``, as a backfill does.
    """
    since = add_hours("started_at", -LOOKBACK_HOURS)
    if "since" in fetches.columns:
        since = F.coalesce("since", since)
    since_timestamp = utc_text("since")
    since_date = utc_date("since").cast("string")
    return join_source_registry(fetches.withColumn("since", since), sources).select(
        "fetch_id",
        "source_name",
        "feed_format",
        "base_url",
        "since",
        switch_on_feed_format("submittedAfter", "submittedAfter", "from_date").alias(
            "since_param"
        ),
        switch_on_feed_format(
            F.concat(since_timestamp, F.lit("Z")), since_timestamp, since_date
        ).alias("since_value"),
        switch_on_feed_format("pageSize", "size", None).alias("size_param"),
        switch_on_feed_format(PAGE_SIZE, PAGE_SIZE, None).alias("page_size"),
        switch_on_feed_format(SUBMITTED, None, None).alias("status_value"),
    )
