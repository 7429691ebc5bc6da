"""Timestamp arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sources are polled every four hours, starting at midnight UTC.
RUN_INTERVAL_HOURS = 4

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3600 * _MICROS_PER_SECOND


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert ``instant`` to a ``timestamp_ntz`` holding the UTC wall-clock time."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of ``instant``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def utc_text(instant: Column | str) -> Column:
    """Format ``instant`` as ISO 8601 in UTC without an offset, omitting microseconds if zero."""
    text = F.date_format(to_utc_ntz(instant), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.replace(text, F.lit(".000000"), F.lit(""))


def parse_utc(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Invalid input gives null."""
    has_offset = text.rlike(r":[\d.]++[Z+-]")
    return (
        F.when(has_offset, text)
        .otherwise(F.concat(text, F.lit("Z")))
        .try_cast("timestamp")
    )


def add_hours(instant: Column | str, hours: Column | int) -> Column:
    """Add elapsed hours to ``instant``, unaffected by daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(instant) + F.lit(hours) * _MICROS_PER_HOUR)


def floor_hours(instant: Column | str, hours: int) -> Column:
    """Round ``instant`` down to a multiple of ``hours`` in UTC."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(hours * _MICROS_PER_HOUR)))


def scheduled_run(instant: Column | str) -> Column:
    """Return the start time of the scheduled run interval that contains ``instant``."""
    return floor_hours(instant, RUN_INTERVAL_HOURS)


def scheduled_runs(first_run: Column | str, last_run: Column | str) -> Column:
    """Return an array of run start times from ``first_run`` to ``last_run``, inclusive."""
    step = F.lit(RUN_INTERVAL_HOURS * _MICROS_PER_HOUR)
    start_micros = F.sequence(F.unix_micros(first_run), F.unix_micros(last_run), step)
    return F.transform(start_micros, lambda micros: F.timestamp_micros(micros))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end``, truncated to whole seconds."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.call_function("div", micros, F.lit(_MICROS_PER_SECOND))


def fetch_lag() -> Column:
    """Return a delivery's lag from submission to fetch, in seconds.

    Returns null if the submission time is missing or later than the fetch time (clock skew).
    """
    is_ordered = F.col("submitted_at") <= F.col("fetched_at")
    return F.when(is_ordered, seconds_between("submitted_at", "fetched_at"))
