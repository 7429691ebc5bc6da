"""Claim schemas, accepted values and SLA thresholds."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

CLAIM_ID = "claim_submission_id"
AMOUNT = "total_billed_amount_usd"

MONEY_TYPE = DecimalType(12, 2)
MONEY_TOTAL_TYPE = DecimalType(22, 2)

# Normalised claim schema, consumed downstream by adjudication.
CLAIM_SCHEMA = (
    StructType()
    .add(CLAIM_ID, StringType())
    .add("claim_type", StringType())
    .add("provider_npi", StringType())
    .add("member_id", StringType())
    .add("policy_number", StringType())
    .add("date_of_service", DateType())
    .add("date_submitted", TimestampType())
    .add(AMOUNT, MONEY_TYPE)
    .add("diagnosis_codes", StringType())
    .add("procedure_codes", StringType())
    .add("place_of_service_code", StringType())
    .add("network_status", StringType())
    .add("source_system", StringType())
    .add("_ingested_at", TimestampType())
)
CLAIM_COLUMNS = tuple(CLAIM_SCHEMA.fieldNames())

# Business columns, excluding the claim id and the timestamps set by the pipeline run.
CONTENT_COLUMNS = tuple(
    name
    for name in CLAIM_COLUMNS
    if name not in (CLAIM_ID, "date_submitted", "_ingested_at")
)

# Staging table schema: the claim plus the time its page was fetched.
STAGED_SCHEMA = StructType(list(CLAIM_SCHEMA.fields)).add(
    "_fetched_at", TimestampType()
)
STAGED_COLUMNS = tuple(STAGED_SCHEMA.fieldNames())

# The processed zone adds the partition date; the current-claims table adds a row number.
PROCESSED_SCHEMA = StructType(list(STAGED_SCHEMA.fields)).add("source_date", DateType())
CURRENT_SCHEMA = StructType(list(STAGED_SCHEMA.fields)).add("rn", IntegerType())

# Rows read from the raw zone also carry this struct of fetch, page, file and position. It is
# the tie-breaker for versions of a claim that got the same timestamp from one run.
ARRIVAL_ORDER = "_arrival"
ARRIVAL_ORDER_TYPE = (
    StructType()
    .add("fetch_id", LongType())
    .add("page_no", IntegerType())
    .add("file_id", LongType())
    .add("claim_pos", IntegerType())
)
# Id of the run that landed a file, stored with the file's rows in the processed zone.
RUN_ID = "_run_id"

# Schema for files and claims that failed normalisation.
QUARANTINE_SCHEMA = (
    StructType()
    .add("file_id", LongType())
    .add("claim_pos", IntegerType())
    .add("object_key", StringType())
    .add("source_date", DateType())
    .add("reason", StringType())
    .add("raw_text", StringType())
)

# Claim fields provided by the source.
RAW_FIELDS = tuple(
    name
    for name in CLAIM_COLUMNS
    if name not in ("date_submitted", "source_system", "_ingested_at")
)

# JSON keys that legacy feeds use for four of the fields. Flat tables use them in lowercase.
LEGACY_KEYS = {
    CLAIM_ID: "ClaimID",
    "claim_type": "ClaimType",
    "date_of_service": "DateOfService",
    AMOUNT: "BilledAmount",
}
RAW_COLUMNS = (*RAW_FIELDS, *(key.lower() for key in LEGACY_KEYS.values()))

# Values accepted by adjudication.
UNKNOWN = "UNKNOWN"
CLAIM_TYPES = ("MEDICAL", "DENTAL", "VISION", "PHARMACY")
NETWORK_STATUSES = ("IN_NETWORK", "OUT_OF_NETWORK", UNKNOWN)
SUBMITTED = "SUBMITTED"

# Submission-to-staging SLA in seconds: the target, and the worst case that the schedule allows.
TARGET_LAG_SECONDS = 2 * 3600
MAX_LAG_SECONDS = 6 * 3600
