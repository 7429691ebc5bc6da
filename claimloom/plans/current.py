"""Full and incremental loads of the current-claims table from staging."""

from pyspark.sql import DataFrame

from claimloom.operators.versions import current_rows, filter_after_watermark
from claimloom.sources.zones import get_current_table


def rebuild_current(staged: DataFrame, current_folder: str) -> DataFrame:
    """Overwrite the table with the latest staged row per claim id and return its contents."""
    current_table = get_current_table(staged.sparkSession, current_folder)
    current_table.overwrite(current_rows(staged))
    return current_table.read()


def refresh_current(staged: DataFrame, current_folder: str) -> DataFrame:
    """Upsert rows newer than the table's high-water mark and return the updated table.

    If the table is missing or empty, no rows are filtered out. Otherwise rows at or before the
    mark are never loaded; ``claimloom.reports.loads.find_missed_by_high_water_mark`` reports
    what is missed, and ``claimloom.streaming.current`` does not rely on a high-water mark.
    """
    current_table = get_current_table(staged.sparkSession, current_folder)
    current_table.upsert(
        current_rows(filter_after_watermark(staged, current_table.read()))
    )
    return current_table.read()
