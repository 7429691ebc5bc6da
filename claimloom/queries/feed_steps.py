"""Queries that expose individual ingestion steps, for tracing a fetch or a page."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.json_text import split_array_elements
from claimloom.functions.xml_claims import XML_ELEMENTS, claim_record, get_element_text
from claimloom.operators.envelopes import parse_envelopes
from claimloom.operators.landing import (
    build_envelopes,
    build_manifest,
    explode_xml_claims,
)
from claimloom.operators.paging import PAGE_KEY, Feeds, paginate_feeds
from claimloom.operators.registry import (
    CLEARINGHOUSE,
    HOSPITAL_JSON,
    HOSPITAL_XML,
    feed_format,
    build_request_windows,
    join_source_registry,
)
from claimloom.plans.ingest import ingest
from claimloom.queries import sql_parts as sql
from claimloom.queries.feeds import FETCH_REQUEST_WINDOWS_SQL
from claimloom.queries.workspace import create_scratch_zones
from claimloom.schemas import AMOUNT, CLAIM_ID
from claimloom.sources.datasets import Dataset
from claimloom.sources.raw_zone import RawZone

_PAGE_COLUMNS = (*PAGE_KEY, "source_name", "fetched_at", "record_count", "ending")

_PAGES_READ_SQL = f"""
WITH {sql.JSON_PAGING_CTES}
SELECT fetch_id, page_no, source_name, fetched_at, record_count, ending FROM landed
"""


def source_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch's feed format and endpoint; both are null for unregistered sources."""
    dataset = Dataset(spark, data_dir)
    routed_df = join_source_registry(dataset.fetches(), dataset.sources(), "left")
    return routed_df.select("fetch_id", "source_name", "feed_format", "base_url")


SOURCE_ROUTING_SQL = f"""
SELECT fetch_id, source_name, feed_format, base_url
FROM feed_fetches
LEFT JOIN (SELECT *, {sql.FEED_FORMAT} AS feed_format FROM feed_sources) USING (source_name)
"""


def format_fetch_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch's lookback start time and the formatted value sent in the request."""
    dataset = Dataset(spark, data_dir)
    windows_df = build_request_windows(dataset.fetches(), dataset.sources())
    return windows_df.select("fetch_id", "since", "since_value")


FORMAT_FETCH_TIMES_SQL = (
    f"SELECT fetch_id, since, since_value FROM ({FETCH_REQUEST_WINDOWS_SQL})"
)


def provider_paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty clearinghouse pages read, with any pagination stop reason."""
    return (
        paginate_feeds(_read_feeds_by_format(spark, data_dir, CLEARINGHOUSE))
        .landed()
        .select(*_PAGE_COLUMNS)
    )


PROVIDER_PAGED_SCAN_SQL = _PAGES_READ_SQL + "WHERE source_kind = 'provider'"


def hospital_paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty hospital JSON pages read, with any pagination stop reason."""
    return (
        paginate_feeds(_read_feeds_by_format(spark, data_dir, HOSPITAL_JSON))
        .landed()
        .select(*_PAGE_COLUMNS)
    )


HOSPITAL_PAGED_SCAN_SQL = _PAGES_READ_SQL + "WHERE source_kind = 'hospital'"


def hospital_xml_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each XML claim's raw values as one string column per element, null if missing."""
    element_columns = (
        get_element_text(F.col("element"), name).alias(tag)
        for name, tag in XML_ELEMENTS.items()
    )
    return explode_xml_claims(Dataset(spark, data_dir).feeds()).select(
        "fetch_id", "claim_pos", *element_columns
    )


def xml_amount_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw XML amount and its parsed value: 0 if missing, null if invalid."""
    element = F.col("element")
    return explode_xml_claims(Dataset(spark, data_dir).feeds()).select(
        "fetch_id",
        "claim_pos",
        get_element_text(element, AMOUNT).alias("sent"),
        claim_record(element)[AMOUNT].alias(AMOUNT),
    )


def extract_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw claims from the ``claims`` key of landed JSON pages, falling back to ``data``."""
    pagination = paginate_feeds(
        _read_feeds_by_format(spark, data_dir, CLEARINGHOUSE, HOSPITAL_JSON),
        keep_claims=True,
    )
    exploded_claims = F.posexplode(split_array_elements(F.col("claims_text"))).alias(
        "claim_pos", "claim_text"
    )
    landed_df = pagination.contents.join(
        pagination.landed(), "response_no", "left_semi"
    )
    return landed_df.select(*PAGE_KEY, exploded_claims)


def page_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed pages by clearinghouse and number of claims per page."""
    pages_df = paginate_feeds(
        _read_feeds_by_format(spark, data_dir, CLEARINGHOUSE)
    ).landed()
    return pages_df.groupBy("source_name", "record_count").agg(
        F.count("*").alias("pages")
    )


PAGE_RECORD_COUNTS_SQL = f"""
SELECT source_name, record_count, count(*) AS pages FROM ({PROVIDER_PAGED_SCAN_SQL}) GROUP BY ALL
"""


def source_claim_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed claims per source, before validation or deduplication."""
    pages_df = paginate_feeds(Dataset(spark, data_dir).feeds()).landed()
    return pages_df.groupBy("source_name").agg(F.sum("record_count").alias("claims"))


def landing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count envelopes per raw-zone object key."""
    manifest_df = build_manifest(
        paginate_feeds(Dataset(spark, data_dir).feeds()).landed()
    )
    return manifest_df.groupBy("object_key").agg(F.count("*").alias("envelopes"))


def serialise_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serialised JSON envelope for each landed page."""
    pagination = paginate_feeds(Dataset(spark, data_dir).feeds(), keep_claims=True)
    return build_envelopes(pagination.landed(), pagination.contents).select(
        *PAGE_KEY, "body_text"
    )


def land_provider_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land clearinghouse pages and return the envelopes read back from the raw zone."""
    feeds = _read_feeds_by_format(spark, data_dir, CLEARINGHOUSE)
    return _land_and_list_envelopes(feeds, "provider", "page", "record_count")


LAND_PROVIDER_PAGES_SQL = f"""
SELECT fetch_id, page_no, {sql.to_utc_date("fetched_at")} AS source_date, source_name AS provider,
    CAST(page_no AS VARCHAR) AS page, CAST(record_count AS VARCHAR) AS record_count,
    {sql.format_utc_timestamp("fetched_at")} AS fetched_at, CAST(record_count AS INTEGER) AS claims
FROM ({PROVIDER_PAGED_SCAN_SQL})
"""


def land_hospital_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land hospital JSON pages and return the envelopes read back from the raw zone."""
    return _land_and_list_envelopes(
        _read_feeds_by_format(spark, data_dir, HOSPITAL_JSON), "hospital", "api_version"
    )


LAND_HOSPITAL_PAGES_SQL = f"""
SELECT fetch_id, page_no, {sql.to_utc_date("fetched_at")} AS source_date, source_name AS hospital,
    'v2' AS api_version, {sql.format_utc_timestamp("fetched_at")} AS fetched_at,
    CAST(record_count AS INTEGER) AS claims
FROM ({HOSPITAL_PAGED_SCAN_SQL})
"""


def land_xml_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land hospital XML claims as JSON and return the envelopes read back from the raw zone."""
    return _land_and_list_envelopes(
        _read_feeds_by_format(spark, data_dir, HOSPITAL_XML), "hospital", "api_version"
    )


def _read_feeds_by_format(spark: SparkSession, data_dir: str, *formats: str) -> Feeds:
    feeds = Dataset(spark, data_dir).feeds()
    return replace(feeds, sources=feeds.sources.filter(feed_format().isin(*formats)))


def _land_and_list_envelopes(feeds: Feeds, *header_fields: str) -> DataFrame:
    spark = feeds.responses.sparkSession
    raw_folder = create_scratch_zones(spark).raw
    ingest(feeds, raw_folder)
    return parse_envelopes(RawZone(spark, raw_folder).read(), [CLAIM_ID]).select(
        *PAGE_KEY,
        "source_date",
        *(f"envelope.{name}" for name in (*header_fields, "fetched_at")),
        F.array_size("envelope.claims").alias("claims"),
    )
