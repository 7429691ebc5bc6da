"""Normalisation of raw files into the processed zone, with rejected records sent to quarantine."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.operators.envelopes import is_late_file, get_rejected_claims
from claimloom.operators.normalise import normalise_files
from claimloom.sources.raw_zone import RawZone
from claimloom.sources.zones import processed_zone, get_quarantine_zone

_log = logging.getLogger(__name__)


def normalise_dates(
    spark: SparkSession,
    raw_folder: str,
    processed_folder: str,
    source_dates: Sequence[date] | None = None,
    run_time: datetime | None = None,
) -> int:
    """Normalise the given source dates (all by default) and return the number of rows written.

    Each date partition is fully overwritten. Other dates, and requested dates with no raw files,
    are left unchanged. Claims are timestamped with ``run_time``, which defaults to the time
    their file was stored.
    """
    raw_zone = RawZone(spark, raw_folder)
    dates, _ = split_dates_by_presence(raw_zone, source_dates)
    return replace_dates(raw_zone.read(dates), processed_folder, dates, run_time)


def split_dates_by_presence(
    raw_zone: RawZone, source_dates: Sequence[date] | None
) -> tuple[list[date], list[date]]:
    """Split the given dates (all if None) into those with raw files and those without."""
    available_dates = set(raw_zone.source_dates())
    requested_dates = available_dates if source_dates is None else set(source_dates)
    if missing_dates := sorted(requested_dates - available_dates):
        _log.warning(
            "There are no raw files for %s.", ", ".join(map(str, missing_dates))
        )
    return sorted(requested_dates & available_dates), missing_dates


def replace_dates(
    files_df: DataFrame,
    processed_folder: str,
    dates: Sequence[date],
    run_time: datetime | None,
) -> int:
    """Overwrite the processed partitions for ``dates``. ``files_df`` must hold all their files."""
    normalised_df = normalise_files(
        files_df, None if run_time is None else F.lit(run_time)
    )
    return processed_zone(files_df.sparkSession, processed_folder).replace_dates(
        normalised_df, dates
    )


def renormalise_late_dates(
    spark: SparkSession,
    raw_folder: str,
    processed_folder: str,
    run_time: datetime | None = None,
    run_id: str | None = None,
) -> list[date]:
    """Fully reprocess the source dates that have late-arriving files and return those dates.

    A file is late if it arrived after its source date ended. If ``run_id`` is given, only the
    files landed by that run are checked.
    """
    late_files_df = (
        RawZone(spark, raw_folder).read(run_id=run_id).filter(is_late_file())
    )
    dates = sorted(
        row.source_date
        for row in late_files_df.select("source_date").distinct().collect()
    )
    if dates:
        normalise_dates(spark, raw_folder, processed_folder, dates, run_time)
    return dates


def quarantine(files_df: DataFrame, quarantine_folder: str) -> int:
    """Quarantine the records in ``files_df`` that normalisation rejects and return their count.

    Rows are keyed by file and position, so a rerun does not create duplicates.
    """
    quarantine_zone = get_quarantine_zone(files_df.sparkSession, quarantine_folder)
    return quarantine_zone.append_missing(get_rejected_claims(files_df))
