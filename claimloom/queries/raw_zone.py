"""Queries that normalise the raw zone and audit its contents."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.fields import billed_total
from claimloom.operators.envelopes import is_late_file
from claimloom.plans.processing import (
    normalise_dates,
    quarantine,
    renormalise_late_dates,
)
from claimloom.queries import sql_parts as sql
from claimloom.queries.workspace import create_scratch_zones
from claimloom.reports import raw_zone as reports
from claimloom.schemas import CLAIM_COLUMNS
from claimloom.scratch import create_scratch_folder
from claimloom.sources.datasets import Dataset
from claimloom.sources.raw_zone import RawZone
from claimloom.sources.zones import processed_zone, get_quarantine_zone

# Fixed timestamps for two consecutive runs, so results do not depend on the wall clock.
RUN_TIME = datetime(2025, 10, 6, 0, 30, tzinfo=UTC)
RERUN_TIME = datetime(2025, 10, 6, 4, 30, tzinfo=UTC)


def normalise_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise every date partition of the raw zone and return the resulting processed zone."""
    zones = create_scratch_zones(spark, files=Dataset(spark, data_dir).files())
    normalise_dates(spark, zones.raw, zones.processed, run_time=RUN_TIME)
    return (
        processed_zone(spark, zones.processed)
        .read()
        .select(*CLAIM_COLUMNS, "source_date")
    )


NORMALISE_RAW_ZONE_SQL = f"""
SELECT {sql.normalised_columns("sender", f"TIMESTAMPTZ '{RUN_TIME}'")}, source_date
FROM {sql.FILE_CLAIMS} WHERE id IS NOT NULL
"""


def normalise_date_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise on-time files, reprocess dates with late files and return per-partition totals."""
    files = Dataset(spark, data_dir).files()
    zones = create_scratch_zones(spark, files=files.filter(~is_late_file()))
    normalise_dates(spark, zones.raw, zones.processed, run_time=RUN_TIME)
    RawZone(spark, zones.raw).restore(files.filter(is_late_file()), "late")
    renormalise_late_dates(spark, zones.raw, zones.processed, RERUN_TIME, run_id="late")
    return (
        processed_zone(spark, zones.processed)
        .read()
        .groupBy("source_date", "claim_type")
        .agg(
            F.count("*").alias("row_count"),
            billed_total().alias("billed_total"),
            F.max("_ingested_at").alias("_ingested_at"),
        )
    )


NORMALISE_DATE_RERUN_SQL = f"""
SELECT source_date, claim_type, count(*) AS row_count, {sql.total()} AS billed_total,
    CASE WHEN source_date IN (
        SELECT source_date FROM landed_files WHERE {sql.to_utc_date("stored_at")} > source_date)
    THEN TIMESTAMPTZ '{RERUN_TIME}' ELSE TIMESTAMPTZ '{RUN_TIME}' END AS _ingested_at
FROM ({NORMALISE_RAW_ZONE_SQL}) GROUP BY source_date, claim_type
"""


def quarantine_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unreadable files and claims without an id, and return the quarantined records."""
    quarantine_dir = create_scratch_folder(spark, "quarantine")
    quarantine(Dataset(spark, data_dir).files(), quarantine_dir)
    return get_quarantine_zone(spark, quarantine_dir).read()


def cut_off_file_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the intact claims from truncated files, which normalisation skips."""
    return reports.recover_truncated_file_claims(Dataset(spark, data_dir).files())


def envelope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per problem found in each landed file's envelope."""
    return reports.find_envelope_problems(Dataset(spark, data_dir).files())


ENVELOPE_AUDIT_SQL = f"""
WITH checked AS (
    SELECT file_id, object_key, source_date, [
        CASE WHEN body IS NULL THEN 'unreadable' END,
        CASE WHEN {sql.to_utc_date("stored_at")} > source_date THEN 'late' END,
        CASE WHEN file_id > min(file_id) OVER (PARTITION BY body_text) THEN 'copy' END,
        CASE WHEN body IS NOT NULL AND sender IS NULL THEN 'no_source' END,
        CASE WHEN (body ->> 'provider') || (body ->> 'hospital') IS NOT NULL THEN 'two_sources' END,
        CASE WHEN body IS NOT NULL AND (body ->> 'fetched_at') IS NULL THEN 'no_fetch_time' END,
        CASE WHEN body IS NOT NULL AND len(claims) = 0 THEN 'no_claims' END,
        CASE WHEN (body ->> 'record_count') <> CAST(len(claims) AS VARCHAR)
        THEN 'count_mismatch' END] AS problems
    FROM {sql.ENVELOPES})
FROM (SELECT file_id, unnest(problems) AS problem, object_key, source_date FROM checked)
WHERE problem IS NOT NULL
"""


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source's claim fields with their JSON types and first- and last-seen dates."""
    return reports.summarise_schema_drift(Dataset(spark, data_dir).files())


RAW_SCHEMA_DRIFT_SQL = f"""
WITH fields AS (
    SELECT sender, source_date, field_name, json_type(claim, '/' || field_name) AS kind
    FROM (SELECT *, unnest(list_distinct(json_keys(claim))) AS field_name FROM {sql.FILE_CLAIMS}))
SELECT sender AS source_system, field_name, count(*) AS claims,
    count(*) FILTER (kind = 'VARCHAR') AS string_values,
    count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_values,
    count(*) FILTER (kind = 'NULL') AS null_values,
    count(*) FILTER (kind IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS other_values,
    min(source_date) AS first_date, max(source_date) AS last_date,
    min(source_date) > min(min(source_date)) OVER (PARTITION BY sender) AS is_new
FROM fields GROUP BY sender, field_name
"""


def intake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed claims per source date into dropped, superseded and current counts."""
    return reports.reconcile_claim_counts(Dataset(spark, data_dir).files())


INTAKE_RECONCILIATION_SQL = f"""
WITH file_counts AS (
    SELECT source_date, count(*) AS files, count(*) FILTER (body IS NULL) AS unreadable_files
    FROM {sql.ENVELOPES} GROUP BY source_date),
ranked AS (
    SELECT source_date, id, row_number() OVER (
        PARTITION BY id ORDER BY stored_at DESC, file_id DESC, claim_pos DESC) AS age
    FROM {sql.FILE_CLAIMS})
SELECT source_date, files, unreadable_files, count(age) AS raw_claims,
    count(age) - count(id) AS dropped_claims,
    count(id) FILTER (age > 1) AS superseded_claims, count(id) FILTER (age = 1) AS current_claims
FROM file_counts LEFT JOIN ranked USING (source_date) GROUP BY ALL
"""


def overwritten_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List overwritten raw-zone keys and count the claims found only in overwritten versions."""
    return reports.find_overwritten_files(Dataset(spark, data_dir).files())


OVERWRITTEN_FILE_AUDIT_SQL = f"""
WITH names AS (
    SELECT object_key, count(*) AS versions,
        first(file_id ORDER BY stored_at DESC, file_id DESC) AS visible_file_id
    FROM landed_files GROUP BY object_key),
held AS (
    SELECT object_key, id, file_id = visible_file_id AS visible
    FROM {sql.FILE_CLAIMS} JOIN names USING (object_key) WHERE id IS NOT NULL),
hidden AS (
    SELECT *, id NOT IN (SELECT id FROM held WHERE visible) AS lost FROM held WHERE NOT visible)
SELECT object_key, versions, visible_file_id, count(id) AS hidden_claims,
    count(DISTINCT id) FILTER (lost) AS lost_ids
FROM names LEFT JOIN hidden USING (object_key) WHERE versions > 1 GROUP BY ALL
"""


def claim_lineage_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each claim id to the first and last raw files that contain it."""
    return reports.build_lineage_index(Dataset(spark, data_dir).files())


CLAIM_LINEAGE_INDEX_SQL = f"""
SELECT id AS claim_submission_id, count(*) AS occurrences, count(DISTINCT file_id) AS files,
    first(file_id ORDER BY stored_at, file_id) AS first_file_id, min(stored_at) AS first_stored_at,
    last(file_id ORDER BY stored_at, file_id) AS last_file_id,
    last(object_key ORDER BY stored_at, file_id) AS last_object_key,
    max(stored_at) AS last_stored_at,
    last(claim_pos ORDER BY stored_at, file_id, claim_pos) AS last_claim_pos
FROM {sql.FILE_CLAIMS} WHERE id IS NOT NULL GROUP BY id
"""
