"""Apply the endpoints' lookback and status filters to feeds that arrive as a full table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.times import add_hours, utc_date
from claimloom.operators.registry import (
    CLEARINGHOUSE,
    HOSPITAL_XML,
    LOOKBACK_HOURS,
    join_source_registry,
)
from claimloom.schemas import SUBMITTED


def since(hours: int = LOOKBACK_HOURS) -> Column:
    """Return the start of the lookback window for the run that fetched a delivery."""
    return add_hours("fetched_at", -hours)


def is_in_lookback(hours: int = LOOKBACK_HOURS) -> Column:
    """Check whether a claim was submitted strictly after the lookback start, as JSON feeds do."""
    return F.col("submitted_at") > since(hours)


def is_in_lookback_days(hours: int = LOOKBACK_HOURS) -> Column:
    """Check the lookback by date. XML feeds only accept a date, so they resend its claims."""
    return utc_date("submitted_at") >= utc_date(since(hours))


def has_requested_status() -> Column:
    """Check the status filter: submitted claims for clearinghouses, any status for hospitals."""
    return (F.col("feed_format") != CLEARINGHOUSE) | (
        F.col("submission_status") == SUBMITTED
    )


def select_requested(
    deliveries: DataFrame, sources: DataFrame, hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Keep deliveries from registered sources that match their run's filters, adding ``since``."""
    is_xml_feed = F.col("feed_format") == HOSPITAL_XML
    is_in_window = F.when(is_xml_feed, is_in_lookback_days(hours)).otherwise(
        is_in_lookback(hours)
    )
    requested = join_source_registry(deliveries, sources).filter(
        is_in_window & has_requested_status()
    )
    return requested.withColumn("since", since(hours))
