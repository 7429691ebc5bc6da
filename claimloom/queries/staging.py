"""Profiling and history queries for the staging table."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.queries import sql_parts as sql
from claimloom.reports import staging as reports
from claimloom.sources.datasets import Dataset


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each claim column per source: null, blank and distinct counts and maximum length."""
    return reports.profile_columns(Dataset(spark, data_dir).staged())


STAGING_COLUMN_PROFILE_SQL = "UNION ALL".join(f"""
    SELECT source_system, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
        CASE WHEN typeof(max({name})) = 'VARCHAR'
        THEN count(*) FILTER (trim(CAST({name} AS VARCHAR), ' ') = '') END AS blank_count,
        CASE WHEN typeof(max({name})) = 'VARCHAR'
        THEN CAST(max(strlen(CAST({name} AS VARCHAR))) AS INTEGER) END AS max_bytes
    FROM staged_claims GROUP BY source_system
    """ for name in map(str.strip, sql.CLAIM.split(",")))


def id_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claim ids that are used for more than one member."""
    return reports.find_id_collisions(Dataset(spark, data_dir).staged())


ID_COLLISION_AUDIT_SQL = """
SELECT claim_submission_id, count(*) AS row_count,
    count(DISTINCT nullif(upper(trim(member_id, ' ')), '')) AS members,
    count(DISTINCT provider_npi) AS providers, count(DISTINCT source_system) AS sources,
    min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM staged_claims GROUP BY claim_submission_id HAVING members > 1
"""


def claim_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's versions with their validity intervals (SCD Type 2)."""
    return reports.build_version_history(Dataset(spark, data_dir).staged())


CLAIM_VERSION_HISTORY_SQL = f"""
WITH starts AS (
    FROM {sql.select_latest("staged_claims", per="claim_submission_id, _ingested_at")}
    QUALIFY struct_pack({sql.CONTENT_COLUMNS}) IS DISTINCT FROM lag(struct_pack({sql.CONTENT_COLUMNS}))
        OVER (PARTITION BY claim_submission_id ORDER BY _ingested_at))
SELECT claim_submission_id, CAST(row_number() OVER history AS INTEGER) AS version_no,
    _ingested_at AS valid_from, lead(_ingested_at) OVER history AS valid_to,
    valid_to IS NULL AS is_current, {sql.CONTENT_COLUMNS}
FROM starts WINDOW history AS (PARTITION BY claim_submission_id ORDER BY _ingested_at)
"""


def daily_claim_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current claim count and billed total per type as of the end of each day."""
    return reports.build_daily_snapshots(Dataset(spark, data_dir).staged())


DAILY_CLAIM_SNAPSHOTS_SQL = f"""
WITH known AS (
    SELECT *, CAST(unnest(generate_series(
        {sql.to_utc_date("_ingested_at")},
        (SELECT {sql.to_utc_date("max(_ingested_at)")} FROM staged_claims),
        INTERVAL 1 DAY)) AS DATE) AS snapshot_date
    FROM staged_claims)
SELECT snapshot_date, claim_type, count(*) AS claims, {sql.total()} AS billed_total
FROM {sql.select_latest("known", per="claim_submission_id, snapshot_date")} GROUP BY 1, 2
"""
