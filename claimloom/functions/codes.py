"""Column expressions for pipe-delimited lists of diagnosis and procedure codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum length of a valid ICD-10 or CPT code.
MIN_CODE_LENGTH = 3


def split_codes(codes: Column | str) -> Column:
    """Split a code list into non-empty entries without normalising them. Null input gives null."""
    return F.array_remove(F.split(codes, r"\|"), "")


def clean_codes(codes: Column | str) -> Column:
    """Return trimmed, uppercased codes, keeping duplicates. Null input gives an empty array."""
    tokens = F.split(F.upper(F.coalesce(codes, F.lit(""))), r"\|")
    return F.array_remove(F.transform(tokens, lambda token: F.trim(token)), "")


def code_set(codes: Column | str) -> Column:
    """Return the cleaned codes, deduplicated and sorted so that equal sets compare equal."""
    return F.sort_array(F.array_distinct(clean_codes(codes)))


def is_short(code: Column) -> Column:
    """Check whether a code is shorter than the minimum valid length."""
    return F.length(code) < MIN_CODE_LENGTH
