"""Normalise raw claims to the typed claim schema, without shuffles or Python UDFs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions import fields
from claimloom.functions.codes import is_short, split_codes
from claimloom.operators.envelopes import flatten_claims
from claimloom.schemas import (
    AMOUNT,
    ARRIVAL_ORDER,
    CLAIM_COLUMNS,
    CLAIM_ID,
    RAW_FIELDS,
    RUN_ID,
)

_PARSERS = {
    "claim_type": fields.claim_type,
    "date_of_service": fields.service_date,
    AMOUNT: fields.billed_amount,
    "network_status": fields.network_status,
}


def parse_field(field: str) -> Column:
    """Return the normalised value of a raw field, aliased to the field name."""
    raw_value = fields.coalesce_with_legacy(field)
    return (_PARSERS[field](raw_value) if field in _PARSERS else raw_value).alias(field)


def filter_claims_with_id(raw_claims: DataFrame) -> DataFrame:
    """Coalesce the current and legacy id columns and drop null ids. Empty strings are valid ids."""
    return raw_claims.withColumn(
        CLAIM_ID, fields.coalesce_with_legacy(CLAIM_ID)
    ).filter(F.col(CLAIM_ID).isNotNull())


def normalise_claims(
    raw_claims: DataFrame,
    source: Column,
    run_time: Column,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Select the claim columns, then ``keep``, for each claim with an id. Does not deduplicate."""
    columns = {field: parse_field(field) for field in RAW_FIELDS}
    columns |= {
        "source_system": source,
        "date_submitted": run_time,
        "_ingested_at": run_time,
    }
    return filter_claims_with_id(raw_claims).select(
        *(columns[name].alias(name) for name in CLAIM_COLUMNS), *keep
    )


def normalise_deliveries(deliveries: DataFrame) -> DataFrame:
    """Normalise a flat feed table, timestamping each claim with its fetch time."""
    claims = normalise_claims(
        deliveries, F.col("source_name"), F.col("fetched_at"), keep=["delivery_id"]
    )
    return claims.select("delivery_id", *CLAIM_COLUMNS)


def normalise_files(files: DataFrame, run_time: Column | None = None) -> DataFrame:
    """Normalise raw-zone files into processed-zone rows.

    If ``run_time`` is omitted, each claim is timestamped with its file's ``stored_at``, so
    retries and replays produce identical rows.
    """

    def col_or_null(name: str, data_type: str) -> Column:
        return (
            F.col(name) if name in files.columns else F.lit(None).cast(data_type)
        ).alias(name)

    arrival_order = F.struct(
        col_or_null("fetch_id", "long"),
        col_or_null("page_no", "int"),
        "file_id",
        "claim_pos",
    )
    return normalise_claims(
        flatten_claims(files),
        F.col("source_system"),
        F.col("stored_at") if run_time is None else run_time,
        keep=[
            "_fetched_at",
            arrival_order.alias(ARRIVAL_ORDER),
            "source_date",
            col_or_null(RUN_ID, "string"),
        ],
    )


def with_code_lists(claims: DataFrame) -> DataFrame:
    """Add diagnosis and procedure code arrays, their sizes and a flag for any too-short code."""
    code_lists = {
        code_type: F.col(f"{code_type}_list")
        for code_type in ("diagnosis", "procedure")
    }
    has_short_code = F.exists(code_lists["diagnosis"], is_short) | F.exists(
        code_lists["procedure"], is_short
    )
    counts = {
        f"{code_type}_count": F.zeroifnull(F.array_size(codes))
        for code_type, codes in code_lists.items()
    }
    return claims.withColumns(
        {
            f"{code_type}_list": split_codes(f"{code_type}_codes")
            for code_type in code_lists
        }
    ).withColumns(
        {**counts, "has_short_code": F.coalesce(has_short_code, F.lit(False))}
    )
