"""Queries for feed ingestion, raw-zone landing and fetch monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.operators.landing import convert_xml_claims, build_manifest
from claimloom.operators.paging import PAGE_KEY, paginate_feeds
from claimloom.operators.registry import HOSPITAL, PROVIDER, build_request_windows
from claimloom.plans.ingest import ingest
from claimloom.queries import sql_parts as sql
from claimloom.queries.workspace import create_scratch_zones
from claimloom.reports.fetches import (
    find_coverage_gaps,
    summarise_run_health,
    summarise_source_outcomes,
)
from claimloom.sources.datasets import Dataset


def clearinghouse_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pages of every clearinghouse fetch and return each fetch's outcome."""
    outcomes = ingest(
        Dataset(spark, data_dir).feeds(), create_scratch_zones(spark).raw, [PROVIDER]
    )
    return outcomes.drop("started_at", "api_version", "claims_landed")


CLEARINGHOUSE_INGEST_SQL = f"""
WITH {sql.JSON_PAGING_CTES},
totals AS (
    SELECT fetch_id, count(*) AS landed_pages, sum(record_count) AS landed_claims
    FROM landed GROUP BY fetch_id)
SELECT f.fetch_id, f.source_name,
    CASE WHEN p.body IS NULL THEN 'failed' ELSE 'success' END AS status,
    coalesce(landed_pages, 0) AS pages_landed,
    CASE WHEN p.body IS NOT NULL THEN CAST(coalesce(landed_claims, 0) AS BIGINT) END AS claim_count,
    'page ' || stop_page || ': ' || CASE
        WHEN p.body IS NOT NULL THEN NULL
        WHEN p.page_no IS NULL THEN 'no response recorded'
        WHEN p.http_status < 400 THEN 'malformed body'
        WHEN trim(p.error_text, ' ') <> '' THEN p.error_text
        ELSE coalesce('HTTP ' || p.http_status, 'no answer') END AS error_text
FROM fetches f
JOIN stops USING (fetch_id)
LEFT JOIN totals USING (fetch_id)
LEFT JOIN pages p ON p.fetch_id = f.fetch_id AND p.page_no = stop_page
WHERE f.source_kind = 'provider'
"""


def hospital_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON pages or XML document of every hospital fetch and return its outcome."""
    outcomes = ingest(
        Dataset(spark, data_dir).feeds(), create_scratch_zones(spark).raw, [HOSPITAL]
    )
    return outcomes.drop("started_at", "claims_landed")


def xml_claims_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert legacy hospital XML claims to the field names used by the JSON feeds."""
    return convert_xml_claims(Dataset(spark, data_dir).feeds())


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed envelope with its object key, fetch time and claim count."""
    return build_manifest(paginate_feeds(Dataset(spark, data_dir).feeds()).landed())


def fetch_request_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch's lookback start and protocol-specific request parameters."""
    dataset = Dataset(spark, data_dir)
    return build_request_windows(dataset.fetches(), dataset.sources()).drop(
        "feed_format"
    )


FETCH_REQUEST_WINDOWS_SQL = f"""
SELECT fetch_id, source_name, base_url, since,
    CASE format WHEN 'hospital_xml' THEN 'from_date' ELSE 'submittedAfter' END AS since_param,
    CASE format
        WHEN 'clearinghouse' THEN {sql.format_utc_timestamp("since")} || 'Z'
        WHEN 'hospital_json' THEN {sql.format_utc_timestamp("since")}
        ELSE CAST({sql.to_utc_date("since")} AS VARCHAR) END AS since_value,
    CASE format WHEN 'clearinghouse' THEN 'pageSize' WHEN 'hospital_json' THEN 'size' END
        AS size_param,
    CASE WHEN format <> 'hospital_xml' THEN 500 END AS page_size,
    CASE format WHEN 'clearinghouse' THEN 'SUBMITTED' END AS status_value
FROM (
    SELECT *, started_at - INTERVAL 4 HOUR AS since, {sql.FEED_FORMAT} AS format
    FROM feed_fetches JOIN feed_sources USING (source_name))
"""


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise all fetches of each registered source as a claim count or an error."""
    feeds = Dataset(spark, data_dir).feeds()
    return summarise_source_outcomes(paginate_feeds(feeds).outcomes(), feeds.sources)


def source_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one outcome per registered source and scheduled run, including unpolled sources."""
    feeds = Dataset(spark, data_dir).feeds()
    return summarise_run_health(
        paginate_feeds(feeds).outcomes(), feeds.sources, feeds.fetches
    )


def refetch_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time windows to refetch per source because only failed fetches covered them."""
    return find_coverage_gaps(
        paginate_feeds(Dataset(spark, data_dir).feeds()).outcomes()
    )


def unread_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List recorded pages with claims that pagination never reaches, with the stop reason."""
    unread_pages = paginate_feeds(Dataset(spark, data_dir).feeds()).unread()
    return unread_pages.select(
        *PAGE_KEY,
        "source_name",
        F.col("stop_page").cast("int"),
        "stop_reason",
        F.col("record_count").alias("unread_claims"),
    )


UNREAD_PAGE_AUDIT_SQL = f"""
WITH {sql.JSON_PAGING_CTES}
SELECT p.fetch_id, p.page_no, p.source_name, stop_page,
    coalesce(last_read.ending, 'failed') AS stop_reason, p.record_count AS unread_claims
FROM pages p
JOIN stops USING (fetch_id)
LEFT JOIN pages last_read ON last_read.fetch_id = p.fetch_id AND last_read.page_no = stop_page
WHERE p.page_no > stop_page AND p.record_count > 0
"""
