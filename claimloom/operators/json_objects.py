"""Strictly parse text that should contain exactly one JSON object.

Spark's parsers stop after the first value and ignore trailing content. The text is therefore
parsed as the first element of an array whose second element is a sentinel. Senders cannot know
the random sentinel key, so it only stays in position if the text is a single complete value.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.json_text import member, quote_numbers

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"


def with_json_body(df: DataFrame) -> DataFrame:
    """Parse ``body_text`` into ``body``, which is null unless the text is a single JSON object.

    Unknown members and their types are preserved. Read them with ``get_body_member``.
    """
    text = F.col("body_text")
    parsed = F.col("_parsed")
    df = df.withColumn(
        "_parsed",
        F.when(text.rlike(r"^\s*\{"), F.try_parse_json(_wrap_with_sentinel(text))),
    )
    has_sentinel = member(parsed, f"{_SENTINEL_KEY}[1].{_SENTINEL_KEY}", "boolean")
    return _with_pushdown_barrier(df, "body", F.when(has_sentinel, parsed)).drop(
        "_parsed"
    )


def get_body_member(key: str, as_type: str = "variant") -> Column:
    """Extract a member of ``body`` using ``member``. The body stays wrapped to avoid a copy."""
    return member("body", f"{_SENTINEL_KEY}[0].{key}", as_type)


def with_typed_object(
    df: DataFrame, col_name: str, fields_ddl: str, may_be_inexact: Column
) -> DataFrame:
    """Parse ``body_text`` into the struct ``col_name``, null unless it is a single JSON object.

    ``fields_ddl`` declares the struct's fields. Keys are case-sensitive, and a member that does
    not match the schema becomes null without affecting the other fields.

    ``from_json`` is the fastest parser, but it cannot distinguish a schema mismatch from a syntax
    error, and it reformats numbers. The few rows that it rejects, or that ``may_be_inexact``
    flags, fall back to a second parse that preserves numeric literals exactly.
    """
    text = F.col("body_text")
    fast_result = F.col("_quick")
    values = F.col("_values")
    array_schema = f"array<struct<{fields_ddl}, {_SENTINEL_KEY}: boolean>>"
    wrapper_schema = f"struct<{_SENTINEL_KEY}: {array_schema}, rejected: string>"
    fallback_result = member(
        F.try_parse_json(_wrap_with_sentinel(quote_numbers(text))),
        _SENTINEL_KEY,
        array_schema,
    )
    needs_fallback = fast_result["rejected"].isNotNull() | may_be_inexact
    parsed_df = df.withColumn(
        "_quick",
        F.from_json(_wrap_with_sentinel(text), wrapper_schema, _STRICT_JSON_OPTIONS),
    ).withColumn(
        "_values",
        F.when(needs_fallback, fallback_result).otherwise(fast_result[_SENTINEL_KEY]),
    )
    valid_object = F.when(F.get(values, 1)[_SENTINEL_KEY], values[0])
    return _with_pushdown_barrier(parsed_df, col_name, valid_object).drop(
        "_quick", "_values"
    )


def _wrap_with_sentinel(text: Column) -> Column:
    return F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), text, F.lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )


def _with_pushdown_barrier(df: DataFrame, col_name: str, value: Column) -> DataFrame:
    """Add a column through a generator so that predicate pushdown cannot repeat the parse."""
    return df.withColumn(col_name, F.explode(F.array(value)))
