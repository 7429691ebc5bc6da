"""Billing queries over current claims."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.versions import get_latest_claims
from claimloom.queries import sql_parts as sql
from claimloom.reports import billing as reports
from claimloom.sources.datasets import Dataset


def billed_by_claim_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current claim count and billed total per claim type from the raw files."""
    return reports.billed_by_type_from_files(Dataset(spark, data_dir).files())


BILLED_BY_CLAIM_TYPE_SQL = f"""
SELECT {sql.CLAIM_TYPE} AS claim_type, count(*) AS claims, {sql.total(sql.AMOUNT)} AS billed_total
FROM {sql.LATEST_FILE_CLAIMS} GROUP BY 1
"""


def billed_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current claims by service month, claim type and network status."""
    return reports.build_monthly_rollup(
        get_latest_claims(Dataset(spark, data_dir).staged())
    )


BILLED_ROLLUP_SQL = f"""
SELECT CAST(3 - grouping(service_month) - grouping(claim_type) - grouping(network_status)
        AS INTEGER) AS depth,
    service_month, claim_type, network_status, count(*) AS claims,
    count(DISTINCT member_id) AS members, {sql.total()} AS billed_total
FROM (
    SELECT *, CAST(date_trunc('month', date_of_service) AS DATE) AS service_month
    FROM {sql.CURRENT_CLAIMS})
GROUP BY ROLLUP (service_month, claim_type, network_status) HAVING claims > 0
"""


def provider_billing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise current claims per provider: volume, members, total, network and resubmissions."""
    return reports.summarise_providers(Dataset(spark, data_dir).staged())


PROVIDER_BILLING_SUMMARY_SQL = f"""
SELECT provider_npi, count(*) AS claims, count(DISTINCT member_id) AS members,
    {sql.total()} AS billed_total,
    count(*) FILTER (network_status = 'OUT_OF_NETWORK') AS out_of_network,
    count(*) FILTER (n > 1) AS resubmitted,
    min(date_of_service) AS first_service, max(date_of_service) AS last_service
FROM {sql.CURRENT_CLAIMS}
JOIN (SELECT claim_submission_id, count(*) AS n FROM staged_claims GROUP BY 1)
    USING (claim_submission_id)
GROUP BY provider_npi
"""


def duplicate_billing_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's row counts and billed amounts before and after deduplication."""
    return reports.compute_duplicate_exposure(Dataset(spark, data_dir).staged())


DUPLICATE_BILLING_EXPOSURE_SQL = f"""
SELECT source_system, count(*) FILTER (NOT is_current) AS staged_rows,
    {sql.total("CASE WHEN NOT is_current THEN total_billed_amount_usd END")} AS staged_billed,
    count(*) FILTER (is_current) AS current_rows,
    {sql.total("CASE WHEN is_current THEN total_billed_amount_usd END")} AS current_billed,
    CAST(staged_billed - current_billed AS DECIMAL(22, 2)) AS overstated_billed
FROM (SELECT *, false AS is_current FROM staged_claims UNION ALL SELECT *, true FROM {sql.CURRENT_CLAIMS})
GROUP BY source_system
"""


def provider_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current claims billed at over 20 times the median for their provider and claim type."""
    return reports.find_amount_outliers(
        get_latest_claims(Dataset(spark, data_dir).staged())
    )


PROVIDER_AMOUNT_OUTLIERS_SQL = f"""
SELECT claim_submission_id, provider_npi, claim_type, total_billed_amount_usd,
    quantile_disc(total_billed_amount_usd, 0.5) OVER peers AS median_amount,
    count(*) OVER peers AS peer_claims
FROM {sql.CURRENT_CLAIMS} WHERE provider_npi IS NOT NULL AND total_billed_amount_usd > 0
WINDOW peers AS (PARTITION BY provider_npi, claim_type)
QUALIFY peer_claims >= 5 AND total_billed_amount_usd > 20 * median_amount
"""


def service_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current claims with a service date after ingestion or more than a year before it."""
    return reports.find_implausible_service_dates(
        get_latest_claims(Dataset(spark, data_dir).staged())
    )


SERVICE_DATE_AUDIT_SQL = f"""
SELECT claim_submission_id, source_system, date_of_service, total_billed_amount_usd, _ingested_at,
    CAST({sql.to_utc_date("_ingested_at")} - date_of_service AS INTEGER) AS days_since_service,
    CASE WHEN days_since_service < 0 THEN 'in_future'
    WHEN days_since_service > 365 THEN 'past_filing_limit' END AS problem
FROM {sql.CURRENT_CLAIMS} WHERE problem IS NOT NULL
"""


def top_codes_by_claim_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent diagnosis and procedure codes in current claims, per type."""
    return reports.get_top_codes(get_latest_claims(Dataset(spark, data_dir).staged()))


TOP_CODES_BY_CLAIM_TYPE_SQL = f"""
WITH pieces AS (
    SELECT *, 'diagnosis' AS code_kind, unnest(string_split(diagnosis_codes, '|')) AS piece
    FROM {sql.CURRENT_CLAIMS}
    UNION ALL SELECT *, 'procedure', unnest(string_split(procedure_codes, '|')) FROM {sql.CURRENT_CLAIMS}),
uses AS (
    SELECT DISTINCT claim_submission_id, claim_type, total_billed_amount_usd, code_kind,
        upper(trim(piece, ' ')) AS code
    FROM pieces WHERE length(code) >= 3)
SELECT claim_type, code_kind,
    CAST(row_number() OVER (PARTITION BY claim_type, code_kind ORDER BY count(*) DESC, code)
        AS INTEGER) AS code_rank,
    code, count(*) AS claims, {sql.total()} AS billed_total
FROM uses GROUP BY claim_type, code_kind, code QUALIFY code_rank <= 20
"""
