"""SLA queries: fetch lag, staging freshness and lost claims."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.queries import sql_parts as sql
from claimloom.reports import timeliness as reports
from claimloom.sources.datasets import Dataset


def sla_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise submission-to-fetch lag per source against the two- and six-hour SLA thresholds."""
    return reports.summarise_lag(Dataset(spark, data_dir).deliveries())


SLA_LAG_REPORT_SQL = f"""
SELECT source_name, count(*) AS deliveries, count(*) FILTER (submitted_at IS NULL) AS no_time,
    count(*) FILTER (submitted_at > fetched_at) AS clock_ahead,
    count(*) FILTER (waited > 7200) AS over_2h, count(*) FILTER (waited > 21600) AS over_6h,
    max(waited) AS max_lag_seconds, sum(waited) / count(waited) AS mean_lag_seconds
FROM (SELECT *, {sql.LAG_SECONDS} AS waited FROM claim_deliveries) GROUP BY source_name
"""


def staging_freshness_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims staged within two hours of their first submission, per source and day."""
    dataset = Dataset(spark, data_dir)
    return reports.compute_staging_freshness(dataset.deliveries(), dataset.staged())


STAGING_FRESHNESS_SLA_SQL = f"""
WITH submissions AS (
    FROM {sql.DELIVERIES_WITH_ID} WHERE submitted_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY submitted_at, delivery_id) = 1),
arrivals AS (
    SELECT claim_submission_id AS id, min(_ingested_at) AS staged_at FROM staged_claims GROUP BY 1),
waits AS (
    SELECT *, (epoch_us(staged_at) - epoch_us(submitted_at)) / 3600000000 AS waited
    FROM submissions LEFT JOIN arrivals USING (id))
SELECT source_name, {sql.to_utc_date("submitted_at")} AS submitted_date, count(*) AS claims,
    count(*) FILTER (waited <= 2) AS within_2h,
    count(*) FILTER (waited > 2 AND waited <= 6) AS within_6h,
    count(*) FILTER (waited > 6) AS over_6h, count(*) FILTER (waited IS NULL) AS not_staged,
    within_2h / claims AS on_time_rate
FROM waits GROUP BY 1, 2
"""


def lookback_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims missed per source with the current lookback window and with longer ones."""
    dataset = Dataset(spark, data_dir)
    return reports.count_lookback_misses(dataset.deliveries(), dataset.sources())


LOOKBACK_MISS_REPORT_SQL = f"""
WITH trials AS (
    SELECT *, unnest([4, 6, 8, 12, 24, 48]) AS lookback_hours
    FROM {sql.DELIVERIES_WITH_ID} JOIN feed_sources USING (source_name) WHERE submitted_at IS NOT NULL),
judged AS (
    SELECT *, fetched_at - to_hours(lookback_hours) AS since,
        CASE WHEN source_kind = 'hospital' AND api_version IS DISTINCT FROM 'v2'
        THEN {sql.to_utc_date("submitted_at")} >= {sql.to_utc_date("since")}
        ELSE submitted_at > since END AS caught
    FROM trials)
SELECT source_name, lookback_hours, count(DISTINCT id) AS claims,
    claims - count(DISTINCT id) FILTER (caught) AS missed_claims,
    count(*) FILTER (caught) AS caught_deliveries
FROM judged GROUP BY 1, 2
"""


def lost_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered, submitted claims missing from both the processed zone and staging."""
    dataset = Dataset(spark, data_dir)
    return reports.find_lost_claims(
        dataset.deliveries(), dataset.staged(), dataset.processed()
    )


LOST_CLAIMS_SQL = f"""
SELECT id AS claim_submission_id, last(source_name ORDER BY fetched_at, delivery_id) AS source_name,
    count(*) AS deliveries, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
    last(delivery_id ORDER BY fetched_at, delivery_id) AS last_delivery_id
FROM {sql.DELIVERIES_WITH_ID}
WHERE submission_status = 'SUBMITTED'
    AND id NOT IN (SELECT claim_submission_id FROM staged_claims)
    AND id NOT IN (SELECT claim_submission_id FROM processed_claims)
GROUP BY id
"""
