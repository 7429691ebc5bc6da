"""Tests for field-level parsing and normalisation."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimloom.functions import codes, fields, times
from tests.support import at, rows

DATE_CASES = {
    "2026-03-01": date(2026, 3, 1),
    " 2026-3-1\t": date(2026, 3, 1),
    "2026-03-01T23:30:00-05:00": date(2026, 3, 1),
    "2026-03-01 and so on": date(2026, 3, 1),
    "2026-03": date(2026, 3, 1),
    "2026": date(2026, 1, 1),
    "2024-02-29": date(2024, 2, 29),
    "0001-01-01": date(1, 1, 1),
    **dict.fromkeys(
        ["2026-02-29", "03/01/2026", "20260301", "20260", "+2026", "0000-01-01"]
    ),
    **dict.fromkeys(["2026-03T1", "2026-03-", "2026-03-01x", "", None]),
}

AMOUNT_CASES = {
    "1250": "1250.00",
    "1.005": "1.01",
    "-1.005": "-1.01",
    "1.0049": "1.00",
    " +.5 ": "0.50",
    "5.": "5.00",
    "1.005E1": "10.05",
    "5e-3": "0.01",
    "0e50": "0.00",
    "1e-2147483647": "0.00",
    "9999999999.99": "9999999999.99",
    **dict.fromkeys(
        ["9999999999.995", "1e10", "1e2147483647", "1,250.00", "$5", "1d", "١٢"]
    ),
    **dict.fromkeys(["NaN", "Infinity", ".", "e5", "", None]),
}


def apply_column_function(spark, function, inputs, input_type="string") -> list:
    input_df = spark.createDataFrame(
        [(value,) for value in inputs], f"value {input_type}"
    )
    return [
        row["result"]
        for row in rows(input_df.select(function(F.col("value")).alias("result")))
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_dates_and_amounts(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    assert apply_column_function(spark, fields.service_date, DATE_CASES) == list(
        DATE_CASES.values()
    )
    expected = [text and Decimal(text) for text in AMOUNT_CASES.values()]
    assert apply_column_function(spark, fields.billed_amount, AMOUNT_CASES) == expected


def test_claim_types_are_upper_cased_but_not_trimmed(spark):
    actual = apply_column_function(
        spark, fields.claim_type, ["Dental", " medical", "behavioral_health", "", None]
    )
    assert actual == ["DENTAL", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN"]


def test_network_status_defaults_to_unknown_only_when_null(spark):
    actual = apply_column_function(
        spark, fields.network_status, ["in_network", "hors_réseau", "", None]
    )
    assert actual == ["IN_NETWORK", "HORS_RÉSEAU", "", "UNKNOWN"]


def test_splits_cleans_and_deduplicates_code_lists(spark):
    code_lists = ["b1| a10||b1 | ", "", None]
    assert apply_column_function(spark, codes.split_codes, code_lists) == [
        ["b1", " a10", "b1 ", " "],
        [],
        None,
    ]
    assert apply_column_function(spark, codes.clean_codes, code_lists) == [
        ["B1", "A10", "B1"],
        [],
        [],
    ]
    assert apply_column_function(spark, codes.code_set, code_lists) == [
        ["A10", "B1"],
        [],
        [],
    ]


def test_timestamps_are_truncated_and_formatted_in_utc(spark):
    timestamps = [at(24), at(24, -1), at(-500_000, 10)]
    assert apply_column_function(spark, times.utc_date, timestamps, "timestamp") == [
        t.date() for t in timestamps
    ]
    run_times = apply_column_function(
        spark, times.scheduled_run, timestamps, "timestamp"
    )
    assert run_times == [at(24), at(20), at(-500_000)]
    iso_strings = [
        timestamp.replace(tzinfo=None).isoformat() for timestamp in timestamps
    ]
    assert (
        apply_column_function(spark, times.utc_text, timestamps, "timestamp")
        == iso_strings
    )
    assert apply_column_function(spark, times.parse_utc, [*iso_strings, "soon"]) == [
        *timestamps,
        None,
    ]


def test_parses_timestamps_with_explicit_utc_offset(spark):
    iso_strings = ["2025-10-03T01:00:00Z", "2025-10-03T03:00:00+02:00"]
    assert apply_column_function(spark, times.parse_utc, iso_strings) == [at(1), at(1)]
