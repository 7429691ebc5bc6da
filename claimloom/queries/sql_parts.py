"""DuckDB SQL fragments shared by the reference statements of several queries.

They are written by hand rather than derived from the library's definitions, so that a library bug
cannot go undetected by appearing in both the actual and expected results of a test.
"""


def to_utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST(timezone('UTC', {timestamp}) AS DATE)"


def format_utc_timestamp(timestamp: str) -> str:
    """Return SQL that formats a timestamp as an ISO 8601 string in UTC, without an offset."""
    return f"replace(strftime(timezone('UTC', {timestamp}), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')"


def floor_hours(timestamp: str, hours: int = 4) -> str:
    """Return SQL that floors a timestamp to a multiple of ``hours`` (default: the run interval)."""
    return f"to_timestamp(epoch_us({timestamp}) // {hours * 3600_000_000} * {hours * 3600})"


def total(amount: str = "total_billed_amount_usd") -> str:
    """Return SQL that sums ``amount``, defaulting to 0 when there are no values."""
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(22, 2))"


def select_latest(table: str, per: str = "claim_submission_id") -> str:
    """Return a subquery that selects the latest row of ``table`` for each ``per`` key."""
    columns = f"_ingested_at, _fetched_at, {CLAIM}".split(",")
    order_by = ",".join(f"{name} DESC NULLS LAST" for name in columns)
    return f"(FROM {table} QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY {order_by}) = 1)"


def normalised_columns(source: str, run_time: str) -> str:
    """Return the select list that converts raw claim columns to typed claim columns."""
    return f"""
    {ID} AS claim_submission_id, {CLAIM_TYPE} AS claim_type, provider_npi, member_id, policy_number,
    {SERVICE_DATE} AS date_of_service, {run_time} AS date_submitted,
    {AMOUNT} AS total_billed_amount_usd, diagnosis_codes, procedure_codes, place_of_service_code,
    {NETWORK_STATUS} AS network_status, {source} AS source_system, {run_time} AS _ingested_at"""


CLAIM = """claim_submission_id, claim_type, provider_npi, member_id, policy_number,
    date_of_service, date_submitted, total_billed_amount_usd, diagnosis_codes, procedure_codes,
    place_of_service_code, network_status, source_system, _ingested_at"""

CONTENT_COLUMNS = """claim_type, provider_npi, member_id, policy_number, date_of_service,
    total_billed_amount_usd, diagnosis_codes, procedure_codes, place_of_service_code,
    network_status, source_system"""

RAW_COLUMNS = """claim_submission_id, claim_type, provider_npi, member_id, policy_number, date_of_service,
    total_billed_amount_usd, diagnosis_codes, procedure_codes, place_of_service_code,
    network_status, claimid, claimtype, dateofservice, billedamount"""

ID = "coalesce(claim_submission_id, claimid)"

CLAIM_TYPE = """
    CASE WHEN upper(coalesce(claim_type, claimtype)) IN ('MEDICAL', 'DENTAL', 'VISION', 'PHARMACY')
    THEN upper(coalesce(claim_type, claimtype)) ELSE 'UNKNOWN' END"""

NETWORK_STATUS = "coalesce(upper(network_status), 'UNKNOWN')"

DATE_TEXT = "trim(coalesce(date_of_service, dateofservice), ' ')"
SERVICE_DATE = rf"""
    try_cast(CASE
        WHEN regexp_full_match({DATE_TEXT}, '\d{{4}}') THEN {DATE_TEXT} || '-1-1'
        WHEN regexp_full_match({DATE_TEXT}, '\d{{4}}-\d\d?') THEN {DATE_TEXT} || '-1'
        ELSE regexp_extract({DATE_TEXT}, '^(\d{{4}}-\d\d?-\d\d?)($|[T ])', 1)
    END AS DATE)"""

AMOUNT_TEXT = "trim(coalesce(total_billed_amount_usd, billedamount), ' ')"
AMOUNT = rf"""
    CASE WHEN regexp_full_match({AMOUNT_TEXT}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    THEN try_cast({AMOUNT_TEXT} AS DECIMAL(12, 2)) END"""

LAG_SECONDS = """
    CASE WHEN submitted_at <= fetched_at
    THEN (epoch_us(fetched_at) - epoch_us(submitted_at)) // 1000000 END"""

FEED_FORMAT = """
    CASE WHEN source_kind = 'provider' THEN 'clearinghouse'
    WHEN api_version = 'v2' THEN 'hospital_json' ELSE 'hospital_xml' END"""

# The subqueries below can be used in place of a table name.

DELIVERIES_WITH_ID = (
    f"(SELECT *, {ID} AS id FROM claim_deliveries WHERE {ID} IS NOT NULL)"
)

CURRENT_CLAIMS = select_latest("staged_claims")

ROWS_ABOVE_HIGH_WATER_MARK = """(
    FROM processed_claims
    WHERE coalesce(_ingested_at > (SELECT max(_ingested_at) FROM staged_claims), true))"""

ENVELOPES = """(
    SELECT *,
        CASE WHEN json_type(try_cast(body_text AS JSON)) = 'OBJECT'
        THEN try_cast(body_text AS JSON) END AS body,
        coalesce(json_extract(body, '$.claims[*]'), []) AS claims,
        coalesce(body ->> 'provider', body ->> 'hospital') AS sender
    FROM landed_files)"""

FILE_CLAIMS = f"""(
    SELECT *,
        claim ->> 'claim_submission_id' AS claim_submission_id,
        claim ->> 'claim_type' AS claim_type,
        claim ->> 'provider_npi' AS provider_npi,
        claim ->> 'member_id' AS member_id,
        claim ->> 'policy_number' AS policy_number,
        claim ->> 'date_of_service' AS date_of_service,
        claim ->> 'total_billed_amount_usd' AS total_billed_amount_usd,
        claim ->> 'diagnosis_codes' AS diagnosis_codes,
        claim ->> 'procedure_codes' AS procedure_codes,
        claim ->> 'place_of_service_code' AS place_of_service_code,
        claim ->> 'network_status' AS network_status,
        claim ->> 'ClaimID' AS claimid,
        claim ->> 'ClaimType' AS claimtype,
        claim ->> 'DateOfService' AS dateofservice,
        claim ->> 'BilledAmount' AS billedamount,
        coalesce(claim ->> 'claim_submission_id', claim ->> 'ClaimID') AS id
    FROM (
        SELECT file_id, object_key, source_date, stored_at, sender, unnest(claims) AS claim,
            CAST(generate_subscripts(claims, 1) - 1 AS INTEGER) AS claim_pos
        FROM {ENVELOPES}))"""

LATEST_FILE_CLAIMS = f"""(
    FROM {FILE_CLAIMS} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY stored_at DESC, file_id DESC, claim_pos DESC) = 1)"""

# CTEs for paginating the JSON feeds: ``fetches``, their ``pages``, each fetch's stop page
# (``stops``) and the pages written to the raw zone (``landed``).
JSON_PAGING_CTES = """
fetches AS (
    FROM feed_fetches JOIN feed_sources USING (source_name)
    WHERE source_kind = 'provider' OR (source_kind = 'hospital' AND api_version = 'v2')),
pages AS (
    SELECT fetch_id, page_no, source_name, source_kind, fetched_at, http_status, error_text,
        CASE WHEN http_status < 400 AND json_type(try_cast(body_text AS JSON)) = 'OBJECT'
        THEN try_cast(body_text AS JSON) END AS body,
        CASE WHEN source_kind = 'provider' AND NOT list_contains(json_keys(body), 'claims')
        THEN json_extract(body, '$.data[*]') ELSE json_extract(body, '$.claims[*]') END AS claims,
        len(claims) AS record_count,
        CASE WHEN body IS NULL THEN 'failed'
            WHEN record_count = 0 THEN 'empty'
            WHEN record_count < 500 THEN 'short'
            WHEN source_kind = 'provider' AND list_contains(json_keys(body), 'hasMore')
                AND coalesce(CAST(body -> 'hasMore' AS VARCHAR), 'null') IN ('false', 'null')
            THEN 'no_more' END AS ending
    FROM (SELECT DISTINCT * FROM feed_responses WHERE page_no >= 1) JOIN fetches USING (fetch_id)),
unbroken AS (
    FROM pages WHERE ending IS NULL
    QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY page_no) = page_no),
stops AS (
    SELECT fetch_id, coalesce(max(page_no), 0) + 1 AS stop_page
    FROM fetches LEFT JOIN unbroken USING (fetch_id) GROUP BY fetch_id),
landed AS (FROM pages JOIN stops USING (fetch_id) WHERE page_no <= stop_page AND record_count > 0)
"""
