"""Queries that run the streaming jobs over all available data in the recorded tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.paging import PAGE_KEY
from claimloom.operators.versions import drop_lineage_columns
from claimloom.plans.current import rebuild_current
from claimloom.queries import sql_parts as sql
from claimloom.queries.workspace import create_scratch_zones
from claimloom.schemas import ARRIVAL_ORDER, CLAIM_COLUMNS
from claimloom.scratch import create_scratch_folder
from claimloom.sources.datasets import Dataset
from claimloom.sources.parquet import DatePartitionedTable
from claimloom.sources.table import Table
from claimloom.sources.zones import processed_zone
from claimloom.streaming import monitors
from claimloom.streaming.confirmations import confirm_staging
from claimloom.streaming.current import merge_stream, totals_stream
from claimloom.streaming.intake import land_stream, normalise_stream
from claimloom.streaming.repeats import passed_claims, suppress_repeats
from claimloom.streaming.runner import StreamJob


def intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed files into the processed zone and return its contents."""
    job_factory = partial(normalise_stream, _files(spark, data_dir))
    processed_claims = _run_stream_and_read(
        spark, job_factory, stored_as=processed_zone
    )
    return processed_claims.select(
        f"{ARRIVAL_ORDER}.file_id",
        f"{ARRIVAL_ORDER}.claim_pos",
        *CLAIM_COLUMNS,
        "source_date",
    )


INTAKE_STREAM_SQL = f"""
SELECT file_id, claim_pos, {sql.normalised_columns("sender", "stored_at")}, source_date
FROM {sql.FILE_CLAIMS} WHERE id IS NOT NULL
"""


def landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed responses into the raw zone and return the landed clearinghouse pages."""
    dataset = Dataset(spark, data_dir)
    responses = dataset.stream("feed_responses")
    raw_path = create_scratch_zones(spark).raw
    job_factory = partial(
        land_stream, responses, dataset.sources, dataset.fetches, raw_path
    )
    landed_pages = _run_stream_and_read(spark, job_factory).filter("landed")
    return landed_pages.select(*PAGE_KEY, "source_name", "fetched_at", "record_count")


LANDING_STREAM_SQL = f"""
WITH {sql.JSON_PAGING_CTES}
SELECT fetch_id, page_no, source_name, fetched_at, record_count
FROM landed WHERE source_kind = 'provider'
"""


def current_claims_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build current claims from staging, merge in the processed stream and return the result."""
    dataset = Dataset(spark, data_dir)
    table_path = create_scratch_zones(spark).current
    rebuild_current(dataset.staged(), table_path)
    job_factory = partial(merge_stream, dataset.stream("processed_claims"))
    return drop_lineage_columns(_run_stream_and_read(spark, job_factory, table_path))


CURRENT_CLAIMS_STREAM_SQL = f"""
SELECT {sql.CLAIM}, 1 AS rn
FROM {sql.select_latest("(FROM staged_claims UNION ALL BY NAME FROM processed_claims)")}
"""


def current_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts and billed totals of current claims per source and claim type."""
    staged_claims = Dataset(spark, data_dir).stream("staged_claims")
    return _run_stream_and_read(spark, partial(totals_stream, staged_claims))


CURRENT_TOTALS_STREAM_SQL = f"""
SELECT source_system, claim_type, count(*) AS claims, {sql.total()} AS billed_total
FROM {sql.CURRENT_CLAIMS} GROUP BY 1, 2
"""


def repeat_suppression_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical claims per source and day, keeping corrected versions."""
    job_factory = partial(suppress_repeats, _read_deliveries_stream(spark, data_dir))
    return _run_stream_and_read(spark, job_factory, stored_as=passed_claims)


REPEAT_SUPPRESSION_STREAM_SQL = f"""
SELECT DISTINCT source_name, {sql.to_utc_date("fetched_at")} AS fetch_date, {sql.RAW_COLUMNS}
FROM claim_deliveries
"""


def submission_volume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late (past the lookback) deliveries per source and submission hour."""
    return _run_stream_and_read(
        spark,
        partial(monitors.track_submissions, _read_deliveries_stream(spark, data_dir)),
    )


SUBMISSION_VOLUME_STREAM_SQL = f"""
SELECT source_name, {sql.floor_hours("submitted_at", 1)} AS hour_start, count(*) AS deliveries,
    count(*) FILTER (fetched_at >= submitted_at + INTERVAL 4 HOUR) AS late_deliveries,
    max(fetched_at) AS last_fetched_at
FROM claim_deliveries WHERE submitted_at IS NOT NULL GROUP BY 1, 2
"""


def sla_breach_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per source and run with claims fetched over two hours after submission."""
    return _run_stream_and_read(
        spark,
        partial(monitors.track_breaches, _read_deliveries_stream(spark, data_dir)),
    )


SLA_BREACH_STREAM_SQL = f"""
SELECT source_name, {sql.floor_hours("fetched_at")} AS run_at, count(*) AS breaches,
    count(*) FILTER (waited > 21600) AS over_6h, max(waited) AS worst_lag_seconds,
    first(delivery_id ORDER BY waited DESC, delivery_id) AS worst_delivery_id
FROM (SELECT *, {sql.LAG_SECONDS} AS waited FROM claim_deliveries) WHERE waited > 7200 GROUP BY 1, 2
"""


def source_silence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of more than six hours between a source's consecutive deliveries."""
    activity = _run_stream_and_read(
        spark,
        partial(monitors.track_activity, _read_deliveries_stream(spark, data_dir)),
    )
    return monitors.find_activity_gaps(activity)


SOURCE_SILENCE_STREAM_SQL = """
SELECT *, (epoch_us(silent_to) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM (
    SELECT source_name,
        lag(fetched_at) OVER (PARTITION BY source_name ORDER BY fetched_at) AS silent_from,
        fetched_at AS silent_to
    FROM claim_deliveries)
WHERE silent_to > silent_from + INTERVAL 6 HOUR
"""


def reject_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unreadable files and claims without an id per run, and flag runs needing an alert."""
    return _run_stream_and_read(
        spark, partial(monitors.track_rejects, _files(spark, data_dir))
    )


REJECT_MONITOR_STREAM_SQL = f"""
SELECT {sql.floor_hours("stored_at")} AS run_at, count(*) AS files,
    count(*) FILTER (body IS NULL) AS unreadable_files,
    CAST(sum(len(claims)) AS BIGINT) AS raw_claims,
    CAST(coalesce(sum(without_id), 0) AS BIGINT) AS missing_id,
    unreadable_files > 0 OR missing_id * 50 > raw_claims AS alert
FROM {sql.ENVELOPES}
LEFT JOIN (
    SELECT file_id, count(*) AS without_id FROM {sql.FILE_CLAIMS} WHERE id IS NULL GROUP BY 1)
    USING (file_id)
GROUP BY 1
"""


def staging_confirmation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries that were staged within two hours of being fetched."""
    staged_claims = Dataset(spark, data_dir).stream("staged_claims")
    return _run_stream_and_read(
        spark,
        partial(
            confirm_staging, _read_deliveries_stream(spark, data_dir), staged_claims
        ),
    )


STAGING_CONFIRMATION_STREAM_SQL = f"""
SELECT delivery_id, id AS claim_submission_id, source_name, fetched_at,
    min(_ingested_at) AS staged_at
FROM {sql.DELIVERIES_WITH_ID}
JOIN (
    SELECT DISTINCT claim_submission_id AS id, source_system AS source_name, _ingested_at
    FROM staged_claims) USING (id, source_name)
WHERE _ingested_at BETWEEN fetched_at AND fetched_at + INTERVAL 2 HOUR
GROUP BY ALL
"""


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).stream("landed_files")


def _read_deliveries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).stream("claim_deliveries")


def _run_stream_and_read(
    spark: SparkSession,
    job_factory: Callable[[str, str], StreamJob],
    table_path: str | None = None,
    stored_as: Callable[[SparkSession, str], Table | DatePartitionedTable] = Table,
) -> DataFrame:
    """Run ``job_factory(table_path, checkpoint)`` on all available data and read its output."""
    scratch_dir = create_scratch_folder(spark, "stream")
    table_path = table_path or f"{scratch_dir}/table"
    job_factory(table_path, f"{scratch_dir}/checkpoint").run_available()
    return stored_as(spark, table_path).read()
