"""Individual normalisation steps, for tracing how a file or value was transformed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.fields import coalesce_with_legacy
from claimloom.operators.envelopes import flatten_claims, parse_envelopes
from claimloom.operators.normalise import (
    filter_claims_with_id,
    normalise_files,
    parse_field,
)
from claimloom.plans.processing import normalise_dates
from claimloom.queries import sql_parts as sql
from claimloom.queries.raw_zone import RUN_TIME
from claimloom.queries.workspace import create_scratch_zones
from claimloom.schemas import AMOUNT, CLAIM_COLUMNS, CLAIM_ID, LEGACY_KEYS, RAW_COLUMNS
from claimloom.sources.datasets import Dataset
from claimloom.sources.raw_zone import RawZone
from claimloom.sources.zones import processed_zone


def raw_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw zone's JSON files and return each envelope's header and claim count."""
    zones = create_scratch_zones(spark, files=Dataset(spark, data_dir).files())
    return parse_envelopes(RawZone(spark, zones.raw).read(), [CLAIM_ID]).select(
        "file_id",
        "source_date",
        F.col("envelope").isNotNull().alias("readable"),
        *(f"envelope.{name}" for name in ("provider", "hospital", "fetched_at")),
        F.zeroifnull(F.array_size("envelope.claims")).alias("claims"),
    )


RAW_JSON_SCAN_SQL = f"""
SELECT file_id, source_date, body IS NOT NULL AS readable, body ->> 'provider' AS provider,
    body ->> 'hospital' AS hospital, body ->> 'fetched_at' AS fetched_at,
    CAST(len(claims) AS INTEGER) AS claims
FROM {sql.ENVELOPES}
"""


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count envelopes and claims per feed, reading clearinghouses and hospitals as one table."""
    return (
        parse_envelopes(Dataset(spark, data_dir).files(), [CLAIM_ID])
        .filter(F.col("envelope").isNotNull())
        .groupBy("envelope.provider", "envelope.hospital", "envelope.api_version")
        .agg(
            F.count("*").alias("envelopes"),
            F.sum(F.zeroifnull(F.array_size("envelope.claims"))).alias("claims"),
        )
    )


UNION_FEEDS_SQL = f"""
SELECT body ->> 'provider' AS provider, body ->> 'hospital' AS hospital,
    body ->> 'api_version' AS api_version, count(*) AS envelopes,
    CAST(sum(len(claims)) AS BIGINT) AS claims
FROM {sql.ENVELOPES} WHERE body IS NOT NULL GROUP BY ALL
"""


def flatten_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of raw string fields per landed claim, with its file id and position."""
    claims = flatten_claims(Dataset(spark, data_dir).files())
    return claims.select(
        "file_id", "claim_pos", "source_system", "_fetched_at", *RAW_COLUMNS
    )


def resolve_source_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each claim's source to its envelope's clearinghouse, falling back to its hospital."""
    claims = flatten_claims(Dataset(spark, data_dir).files(), [CLAIM_ID])
    return claims.select("file_id", "claim_pos", "source_system")


RESOLVE_SOURCE_SYSTEM_SQL = f"""
SELECT file_id, claim_pos, sender AS source_system FROM {sql.FILE_CLAIMS}
"""


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce the four aliased fields with their legacy keys, keeping the values as strings."""
    resolved_cols = (coalesce_with_legacy(field).alias(field) for field in LEGACY_KEYS)
    return Dataset(spark, data_dir).deliveries().select("delivery_id", *resolved_cols)


RESOLVE_ALIASES_SQL = f"""
SELECT delivery_id, {sql.ID} AS claim_submission_id, coalesce(claim_type, claimtype) AS claim_type,
    coalesce(date_of_service, dateofservice) AS date_of_service,
    coalesce(total_billed_amount_usd, billedamount) AS total_billed_amount_usd
FROM claim_deliveries
"""


def drop_missing_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries that have a claim id and so pass the normalisation filter."""
    return filter_claims_with_id(Dataset(spark, data_dir).deliveries()).select(
        "delivery_id", CLAIM_ID
    )


DROP_MISSING_ID_SQL = (
    f"SELECT delivery_id, id AS claim_submission_id FROM {sql.DELIVERIES_WITH_ID}"
)


def claim_type_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries by raw and normalised claim type."""
    return _count_value_mappings(Dataset(spark, data_dir), "claim_type")


CLAIM_TYPE_DOMAIN_SQL = f"""
SELECT coalesce(claim_type, claimtype) AS sent, {sql.CLAIM_TYPE} AS stored, count(*) AS deliveries
FROM claim_deliveries GROUP BY ALL
"""


def default_network_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries by raw and normalised network status, including null raw values."""
    return _count_value_mappings(Dataset(spark, data_dir), "network_status")


DEFAULT_NETWORK_STATUS_SQL = f"""
SELECT network_status AS sent, {sql.NETWORK_STATUS} AS stored, count(*) AS deliveries
FROM claim_deliveries GROUP BY ALL
"""


def parse_service_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries by raw and parsed service date; invalid dates parse to null."""
    return _count_value_mappings(Dataset(spark, data_dir), "date_of_service")


PARSE_SERVICE_DATE_SQL = f"""
SELECT coalesce(date_of_service, dateofservice) AS sent, {sql.SERVICE_DATE} AS stored,
    count(*) AS deliveries
FROM claim_deliveries GROUP BY ALL
"""


def cast_billed_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries by raw and parsed billed amount; invalid amounts parse to null."""
    return _count_value_mappings(Dataset(spark, data_dir), AMOUNT)


CAST_BILLED_AMOUNT_SQL = f"""
SELECT coalesce(total_billed_amount_usd, billedamount) AS sent, {sql.AMOUNT} AS stored,
    count(*) AS deliveries
FROM claim_deliveries GROUP BY ALL
"""


def upper_case_enums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's claim type and network status, normalised to upper case."""
    deliveries = Dataset(spark, data_dir).deliveries()
    return deliveries.select(
        "delivery_id", parse_field("claim_type"), parse_field("network_status")
    )


UPPER_CASE_ENUMS_SQL = f"""
SELECT delivery_id, {sql.CLAIM_TYPE} AS claim_type, {sql.NETWORK_STATUS} AS network_status FROM claim_deliveries
"""


def stamp_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed claim's id with submission and ingestion times set to the run time."""
    normalised_df = normalise_files(Dataset(spark, data_dir).files(), F.lit(RUN_TIME))
    return normalised_df.select(CLAIM_ID, "date_submitted", "_ingested_at")


STAMP_INGESTION_SQL = f"""
SELECT id AS claim_submission_id, TIMESTAMPTZ '{RUN_TIME}' AS date_submitted,
    TIMESTAMPTZ '{RUN_TIME}' AS _ingested_at
FROM {sql.FILE_CLAIMS} WHERE id IS NOT NULL
"""


def normalise_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise landed claims to typed columns, timestamped with their file's ``stored_at``."""
    return normalise_files(Dataset(spark, data_dir).files()).select(*CLAIM_COLUMNS)


NORMALISE_CLAIMS_SQL = f"""
SELECT {sql.normalised_columns("sender", "stored_at")} FROM {sql.FILE_CLAIMS} WHERE id IS NOT NULL
"""


def normalised_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the raw zone and return the reported and actually written row counts."""
    zones = create_scratch_zones(spark, files=Dataset(spark, data_dir).files())
    rows_normalised = F.lit(normalise_dates(spark, zones.raw, zones.processed)).cast(
        "long"
    )
    processed_df = processed_zone(spark, zones.processed).read()
    return processed_df.agg(
        rows_normalised.alias("rows_normalised"), F.count("*").alias("rows_in_zone")
    )


NORMALISED_ROW_COUNT_SQL = f"""
SELECT count(id) AS rows_normalised, count(id) AS rows_in_zone FROM {sql.FILE_CLAIMS}
"""


def write_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed zone and count the rows in each partition."""
    zones = create_scratch_zones(spark, files=Dataset(spark, data_dir).files())
    normalise_dates(spark, zones.raw, zones.processed)
    processed_df = processed_zone(spark, zones.processed).read()
    return processed_df.groupBy("source_date", "claim_type").agg(
        F.count("*").alias("row_count")
    )


WRITE_NORMALISED_SQL = f"""
SELECT source_date, {sql.CLAIM_TYPE} AS claim_type, count(*) AS row_count
FROM {sql.FILE_CLAIMS} WHERE id IS NOT NULL GROUP BY ALL
"""


def _count_value_mappings(dataset: Dataset, field: str) -> DataFrame:
    raw_col = coalesce_with_legacy(field).alias("sent")
    parsed_col = parse_field(field).alias("stored")
    return (
        dataset.deliveries()
        .groupBy(raw_col, parsed_col)
        .agg(F.count("*").alias("deliveries"))
    )
