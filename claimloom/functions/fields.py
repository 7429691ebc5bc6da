"""Parse raw claim fields into typed values.

Invalid input returns null instead of raising an error, whether or not ANSI mode is enabled.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.schemas import (
    AMOUNT,
    CLAIM_TYPES,
    LEGACY_KEYS,
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    UNKNOWN,
)

# Validate before casting: Spark also accepts signed or seven-digit years and non-ASCII digits.
_DATE_PATTERN = r"^\s*(?!0000)\d{4}(?:(?:-\d\d?){0,2}\s*\z|-\d\d?-\d\d?[T ])"
_MANTISSA_PATTERN = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER_PATTERN = _MANTISSA_PATTERN + r"\s*\z"
_SCIENTIFIC_NUMBER_PATTERN = _MANTISSA_PATTERN + r"[eE][+-]?\d++\s*\z"

# Placeholder IDs that sources use for claims that have not been assigned a number yet.
_PLACEHOLDER_IDS = ("", "PENDING")


def coalesce_with_legacy(field: str) -> Column:
    """Return a raw field, falling back to its legacy column when null.

    The coalesce happens before parsing, so an invalid value does not trigger the fallback.
    """
    if field not in LEGACY_KEYS:
        return F.col(field)
    return F.coalesce(field, LEGACY_KEYS[field].lower())


def claim_type(text: Column) -> Column:
    """Return the uppercased claim type, or ``UNKNOWN`` if it is not recognised."""
    upper = F.upper(text)
    return F.when(upper.isin(*CLAIM_TYPES), upper).otherwise(UNKNOWN)


def network_status(text: Column) -> Column:
    """Uppercase the status, defaulting null to ``UNKNOWN``. Invalid values are kept for audits."""
    return F.coalesce(F.upper(text), F.lit(UNKNOWN))


def service_date(text: Column) -> Column:
    """Parse a valid ``yyyy[-m[-d]]`` date, ignoring any time component after the day."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def billed_amount(text: Column) -> Column:
    """Parse a decimal with up to ten integer digits, rounding to cents (half away from zero)."""
    amount = text.try_cast(MONEY_TYPE)
    # Check the magnitude first because an extreme exponent would hang or crash the decimal cast.
    magnitude = F.abs(text.try_cast("double"))
    scientific = F.when(magnitude < 0.001, F.lit(0).cast(MONEY_TYPE)).when(
        magnitude < 1e11, amount
    )
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), amount).when(
        text.rlike(_SCIENTIFIC_NUMBER_PATTERN), scientific
    )


def normalise_identifier(text: Column | str) -> Column:
    """Trim and uppercase an identifier, returning null if it is blank."""
    cleaned = F.upper(F.trim(text))
    return F.when(cleaned != "", cleaned)


def is_placeholder(claim_id: Column | str) -> Column:
    """Check whether an ID is a placeholder shared by unrelated claims."""
    return F.upper(F.trim(claim_id)).isin(*_PLACEHOLDER_IDS)


def billed_total(amount: Column | str = AMOUNT) -> Column:
    """Return an aggregate expression that sums the non-null amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)
