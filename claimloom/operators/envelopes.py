"""Extract claims from raw-zone envelopes.

An envelope is the JSON object that holds one fetched page. These functions take ``files``, a
batch or streaming DataFrame with one row per stored envelope and the columns ``file_id``,
``object_key``, ``source_date``, ``stored_at`` and ``body_text``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.json_text import member
from claimloom.functions.times import parse_utc, utc_date
from claimloom.operators.json_objects import (
    get_body_member,
    with_json_body,
    with_typed_object,
)
from claimloom.schemas import AMOUNT, CLAIM_ID, LEGACY_KEYS, RAW_FIELDS


def build_envelope_schema(fields: Sequence[str] = RAW_FIELDS) -> str:
    """Build the shared clearinghouse and hospital envelope schema for the given claim fields.

    All values are read as strings, so a type mismatch never drops a claim, and a field that is
    missing from every file is null.
    """
    claim_ddl = ", ".join(f"{key}: string" for key in _get_json_keys(fields))
    return (
        "provider: string, hospital: string, api_version: string, fetched_at: string, "
        f"page: string, record_count: string, claims: array<struct<{claim_ddl}>>"
    )


def parse_envelopes(files: DataFrame, fields: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """Add the ``envelope`` struct column, which is null for unreadable files.

    Pass only the required claim ``fields`` to let the parser skip the others.
    """
    return with_typed_object(
        files, "envelope", build_envelope_schema(fields), _may_lose_digits(fields)
    )


def flatten_claims(files: DataFrame, fields: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """Explode readable files into one row of raw strings per claim, including null elements.

    Each row keeps its file's columns and adds ``source_system``, ``_fetched_at`` and
    ``claim_pos``, its zero-based position in the file. The source comes from the envelope; any
    claim-level source is ignored.
    """
    return (
        parse_envelopes(files, fields)
        .withColumns(
            {
                "source_system": F.coalesce("envelope.provider", "envelope.hospital"),
                "_fetched_at": parse_utc(F.col("envelope.fetched_at")),
            }
        )
        .select("*", F.posexplode("envelope.claims").alias("claim_pos", "claim"))
        .withColumns(
            {key.lower(): F.col("claim")[key] for key in _get_json_keys(fields)}
        )
        .drop("body_text", "envelope", "claim")
    )


def get_rejected_claims(files: DataFrame) -> DataFrame:
    """Return the unreadable files (position -1) and claims without an id that normalisation skips.

    ``raw_text`` holds the entire file or claim, including unknown fields.
    """
    is_unreadable = F.col("unreadable_text").isNotNull()
    id_cols = (
        member("claim", key, "string") for key in (CLAIM_ID, LEGACY_KEYS[CLAIM_ID])
    )
    is_missing_id = F.col("claim_pos").isNotNull() & F.coalesce(*id_cols).isNull()
    claims = get_body_member("claims", "array<variant>")
    return (
        with_json_body(files)
        .withColumn(
            "unreadable_text", F.when(F.col("body").isNull(), F.col("body_text"))
        )
        .select("*", F.posexplode_outer(claims).alias("claim_pos", "claim"))
        .filter(is_unreadable | is_missing_id)
        .select(
            "file_id",
            F.coalesce("claim_pos", F.lit(-1)).alias("claim_pos"),
            "object_key",
            "source_date",
            F.when(is_unreadable, "unreadable_file")
            .otherwise("missing_id")
            .alias("reason"),
            F.coalesce("unreadable_text", F.to_json("claim")).alias("raw_text"),
        )
    )


def with_claim_ids(files: DataFrame) -> DataFrame:
    """Replace ``body_text`` with an ``unreadable`` flag and an ``ids`` array.

    The array has one element per claim in file order, null for a claim without an id.
    """
    claim_ids = F.transform(
        "envelope.claims",
        lambda claim: F.coalesce(claim[CLAIM_ID], claim[LEGACY_KEYS[CLAIM_ID]]),
    )
    return (
        parse_envelopes(files, [CLAIM_ID])
        .withColumns(
            {
                "unreadable": F.col("envelope").isNull(),
                "ids": F.coalesce(claim_ids, F.array()),
            }
        )
        .drop("body_text", "envelope")
    )


def missing_id_count() -> Column:
    """Count the null elements in ``ids``."""
    return F.array_size("ids") - F.array_size(F.array_compact("ids"))


def is_late_file() -> Column:
    """Check whether a file was stored after its partition date."""
    return utc_date("stored_at") > F.col("source_date")


def _get_json_keys(fields: Sequence[str]) -> list[str]:
    return [*fields, *(LEGACY_KEYS[field] for field in fields if field in LEGACY_KEYS)]


def _may_lose_digits(fields: Sequence[str]) -> Column:
    """Check whether these fields may hold an unquoted number that reserialisation would change.

    For example, the code 250.10 would become 250.1, and the id -0 would become 0. An amount keeps
    its cents unless it is just below a half-cent rounding boundary. A key that is followed by
    whitespace or contains an escaped letter is treated as a possible match for any field.
    """
    body = F.col("body_text")
    keys = [
        "provider",
        "hospital",
        *_get_json_keys([field for field in fields if field != AMOUNT]),
    ]
    key_pattern = "|".join([r"\s:", *(f'"{key}":' for key in keys)])
    may_be_inexact = body.rlike(rf":(?=\s*+(?:-0|-?\d++[.eE]))(?<={key_pattern})")
    may_be_inexact |= body.contains(r"\u00") & body.rlike(r"\\u00[4-7]")
    if AMOUNT in fields:
        may_be_inexact |= body.contains("4999") & body.rlike(r"\.\d*?4999")
    return may_be_inexact
