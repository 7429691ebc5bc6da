"""Queries that filter, normalise and profile claims from the flat deliveries table."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.fields import coalesce_with_legacy
from claimloom.operators import lookback
from claimloom.operators.normalise import normalise_deliveries, with_code_lists
from claimloom.operators.registry import join_source_registry
from claimloom.queries import sql_parts as sql
from claimloom.reports import deliveries as reports
from claimloom.schemas import CLAIM_ID
from claimloom.sources.datasets import Dataset


def lookback_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries in each run's lookback window, with submitted status where required."""
    dataset = Dataset(spark, data_dir)
    return lookback.select_requested(dataset.deliveries(), dataset.sources()).select(
        "delivery_id",
        "source_name",
        coalesce_with_legacy(CLAIM_ID).alias(CLAIM_ID),
        "submitted_at",
        "since",
    )


LOOKBACK_SELECTION_SQL = f"""
SELECT delivery_id, source_name, {sql.ID} AS claim_submission_id, submitted_at,
    fetched_at - INTERVAL 4 HOUR AS since
FROM claim_deliveries JOIN feed_sources USING (source_name)
WHERE CASE
    WHEN source_kind = 'provider' THEN submitted_at > since AND submission_status = 'SUBMITTED'
    WHEN api_version = 'v2' THEN submitted_at > since
    ELSE {sql.to_utc_date("submitted_at")} >= {sql.to_utc_date("since")} END
"""


def lookback_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries submitted less than four hours before they were fetched."""
    deliveries_df = Dataset(spark, data_dir).deliveries()
    return deliveries_df.filter(lookback.is_in_lookback()).select(
        "delivery_id", "submitted_at"
    )


LOOKBACK_FILTER_SQL = """
SELECT delivery_id, submitted_at FROM claim_deliveries
WHERE submitted_at > fetched_at - INTERVAL 4 HOUR
"""


def lookback_day_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries submitted on or after the start date of their lookback window."""
    deliveries_df = Dataset(spark, data_dir).deliveries()
    return deliveries_df.filter(lookback.is_in_lookback_days()).select(
        "delivery_id", "submitted_at"
    )


LOOKBACK_DAY_FILTER_SQL = f"""
SELECT delivery_id, submitted_at FROM claim_deliveries
WHERE {sql.to_utc_date("submitted_at")} >= {sql.to_utc_date("fetched_at - INTERVAL 4 HOUR")}
"""


def submitted_status_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all deliveries from registered hospitals and submitted ones from clearinghouses."""
    dataset = Dataset(spark, data_dir)
    filtered_df = join_source_registry(dataset.deliveries(), dataset.sources()).filter(
        lookback.has_requested_status()
    )
    return filtered_df.select("delivery_id", "source_name", "submission_status")


SUBMITTED_STATUS_FILTER_SQL = """
SELECT delivery_id, source_name, submission_status
FROM claim_deliveries JOIN feed_sources USING (source_name)
WHERE source_kind <> 'provider' OR submission_status = 'SUBMITTED'
"""


def normalise_table_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise every delivery that has a claim id into typed claim columns."""
    return normalise_deliveries(Dataset(spark, data_dir).deliveries())


NORMALISE_TABLE_FEED_SQL = f"""
SELECT delivery_id, {sql.normalised_columns("source_name", "fetched_at")} FROM {sql.DELIVERIES_WITH_ID}
"""


def split_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split diagnosis and procedure codes into arrays and flag deliveries with a too-short code."""
    return with_code_lists(Dataset(spark, data_dir).deliveries()).select(
        "delivery_id",
        "diagnosis_list",
        "procedure_list",
        "diagnosis_count",
        "procedure_count",
        "has_short_code",
    )


SPLIT_CODE_LISTS_SQL = r"""
SELECT delivery_id,
    regexp_extract_all(diagnosis_codes, '[^|]+') AS diagnosis_list,
    regexp_extract_all(procedure_codes, '[^|]+') AS procedure_list,
    CAST(coalesce(len(diagnosis_list), 0) AS INTEGER) AS diagnosis_count,
    CAST(coalesce(len(procedure_list), 0) AS INTEGER) AS procedure_count,
    regexp_matches(concat('|', diagnosis_codes, '|', procedure_codes, '|'), '\|[^|]{1,2}\|')
        AS has_short_code
FROM claim_deliveries
"""


def validate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries per source that fail each data quality check, and those that pass all."""
    return reports.count_quality_issues(Dataset(spark, data_dir).deliveries())


VALIDATE_CLAIMS_SQL = f"""
SELECT source_name, count(*) AS deliveries, count(*) FILTER (no_id) AS missing_id,
    count(*) FILTER (no_date) AS bad_date, count(*) FILTER (no_amount) AS bad_amount,
    count(*) FILTER (no_type) AS bad_type, count(*) FILTER (no_network) AS bad_network,
    count(*) FILTER (NOT (no_id OR no_date OR no_amount OR no_type OR no_network)) AS clean
FROM (
    SELECT source_name, {sql.ID} IS NULL AS no_id,
        {sql.DATE_TEXT} IS NOT NULL AND {sql.SERVICE_DATE} IS NULL AS no_date,
        {sql.AMOUNT_TEXT} IS NOT NULL AND {sql.AMOUNT} IS NULL AS no_amount,
        {sql.CLAIM_TYPE} = 'UNKNOWN' AS no_type,
        {sql.NETWORK_STATUS} NOT IN ('IN_NETWORK', 'OUT_OF_NETWORK', 'UNKNOWN') AS no_network
    FROM claim_deliveries)
GROUP BY source_name
"""


def legacy_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries per source and field that fall back to a legacy key or conflict with it."""
    return reports.summarise_legacy_key_usage(Dataset(spark, data_dir).deliveries())


LEGACY_KEY_AUDIT_SQL = """
SELECT source_name, field_name, count(*) AS deliveries,
    count(legacy) FILTER (modern IS NULL) AS legacy_only,
    count(*) FILTER (modern <> legacy) AS conflicts
FROM (
    SELECT source_name,
        unnest(['claim_submission_id', 'claim_type', 'date_of_service', 'total_billed_amount_usd'])
            AS field_name,
        unnest([claim_submission_id, claim_type, date_of_service, total_billed_amount_usd])
            AS modern,
        unnest([claimid, claimtype, dateofservice, billedamount]) AS legacy
    FROM claim_deliveries)
GROUP BY 1, 2
"""


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate submissions by source and weekday."""
    return reports.count_duplicates_by_weekday(Dataset(spark, data_dir).deliveries())


DUPLICATE_PROFILE_SQL = f"""
SELECT source_name, CAST(isodow({sql.to_utc_date("fetched_at")}) AS INTEGER) AS weekday,
    count(*) AS deliveries, count(*) FILTER (of_id > 1) AS repeats,
    count(*) FILTER (of_content > 1) AS exact_repeats, repeats / deliveries AS repeat_rate
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, delivery_id) AS of_id,
        row_number() OVER (PARTITION BY {sql.RAW_COLUMNS} ORDER BY fetched_at, delivery_id) AS of_content
    FROM {sql.DELIVERIES_WITH_ID})
GROUP BY 1, 2
"""


def resubmission_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count field changes between consecutive deliveries of the same claim, per source."""
    return reports.summarise_redelivery_changes(Dataset(spark, data_dir).deliveries())


RESUBMISSION_CHANGES_SQL = f"""
WITH versions AS (
    SELECT id, source_name, upper(coalesce(claim_type, claimtype)) AS kind,
        coalesce(date_of_service, dateofservice) AS served,
        coalesce(total_billed_amount_usd, billedamount) AS amount,
        [diagnosis_codes, procedure_codes] AS codes, upper(network_status) AS network,
        row_number() OVER (PARTITION BY id ORDER BY fetched_at, delivery_id) AS n
    FROM {sql.DELIVERIES_WITH_ID}),
changes AS (
    SELECT b.source_name, a.kind IS DISTINCT FROM b.kind AS kind,
        a.served IS DISTINCT FROM b.served AS served, a.amount IS DISTINCT FROM b.amount AS amount,
        a.codes IS DISTINCT FROM b.codes AS codes, a.network IS DISTINCT FROM b.network AS network,
        a.source_name <> b.source_name AS moved
    FROM versions a JOIN versions b ON a.id = b.id AND a.n + 1 = b.n)
SELECT source_name, count(*) AS redeliveries, count(*) FILTER (kind) AS type_changed,
    count(*) FILTER (served) AS date_changed, count(*) FILTER (amount) AS amount_changed,
    count(*) FILTER (codes) AS codes_changed, count(*) FILTER (network) AS network_changed,
    count(*) FILTER (NOT (kind OR served OR amount OR codes OR network)) AS unchanged,
    count(*) FILTER (moved) AS other_source
FROM changes GROUP BY source_name
"""


def cross_source_id_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the claim ids shared by each pair of sources, and how many each delivered first."""
    return reports.compute_source_overlap(Dataset(spark, data_dir).deliveries())


CROSS_SOURCE_ID_OVERLAP_SQL = f"""
WITH firsts AS (
    SELECT id, source_name, min(fetched_at) AS first_at,
        count(*) OVER (PARTITION BY source_name) AS ids
    FROM {sql.DELIVERIES_WITH_ID} GROUP BY id, source_name)
SELECT a.source_name AS source_a, b.source_name AS source_b, count(*) AS shared_ids,
    count(*) FILTER (a.first_at < b.first_at) AS a_first,
    count(*) FILTER (b.first_at < a.first_at) AS b_first,
    count(*) / (max(a.ids) + max(b.ids) - count(*)) AS overlap
FROM firsts a JOIN firsts b ON a.id = b.id AND a.source_name < b.source_name
GROUP BY 1, 2
"""


def xml_migration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily traffic share and completeness per feed format to track legacy XML usage."""
    dataset = Dataset(spark, data_dir)
    return reports.compute_format_shares(dataset.deliveries(), dataset.sources())


XML_MIGRATION_REPORT_SQL = f"""
SELECT *, deliveries / sum(deliveries) OVER (PARTITION BY fetch_date) AS day_share
FROM (
    SELECT {sql.to_utc_date("fetched_at")} AS fetch_date,
        CASE WHEN source_kind IS NULL THEN 'unregistered' ELSE {sql.FEED_FORMAT} END AS feed_format,
        count(*) AS deliveries, count(DISTINCT source_name) AS sources,
        count(DISTINCT {sql.ID}) AS claims,
        count(*) FILTER (place_of_service_code IS NULL) AS missing_place
    FROM claim_deliveries LEFT JOIN feed_sources USING (source_name) GROUP BY 1, 2)
"""


def feed_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's volume per run with its baseline; flag empty runs, drops and spikes."""
    return reports.detect_volume_anomalies(Dataset(spark, data_dir).deliveries())


FEED_VOLUME_ANOMALIES_SQL = f"""
WITH counts AS (
    SELECT source_name, {sql.floor_hours("fetched_at")} AS run_at, count(*) AS n
    FROM claim_deliveries GROUP BY ALL),
runs AS (
    SELECT source_name, unnest(
        (SELECT generate_series(min(run_at), max(run_at), INTERVAL 4 HOUR) FROM counts)) AS run_at
    FROM (SELECT DISTINCT source_name FROM counts))
SELECT *,
    CASE WHEN usual < 5 THEN 'sparse' WHEN deliveries = 0 THEN 'silent'
    WHEN deliveries < usual / 2 THEN 'low' WHEN deliveries > usual * 2 THEN 'high'
    ELSE 'normal' END AS verdict
FROM (
    SELECT source_name, run_at, coalesce(n, 0) AS deliveries,
        median(coalesce(n, 0)) OVER (PARTITION BY source_name, epoch(run_at) % 86400) AS usual
    FROM runs LEFT JOIN counts USING (source_name, run_at))
"""
