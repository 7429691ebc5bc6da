"""End-to-end intake pipelines, from feeds or raw files to the current-claims table."""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.operators.normalise import normalise_files
from claimloom.operators.paging import FAILED, Feeds
from claimloom.operators.versions import cast_to_staging_schema, current_rows
from claimloom.plans.current import rebuild_current
from claimloom.plans.ingest import ingest
from claimloom.plans.processing import (
    quarantine,
    replace_dates,
    split_dates_by_presence,
)
from claimloom.plans.staging import upsert_dates
from claimloom.schemas import RUN_ID
from claimloom.sources.locations import Location
from claimloom.sources.raw_zone import RawZone
from claimloom.sources.table import LoadId, Table
from claimloom.sources.zones import (
    Zones,
    get_current_table,
    processed_zone,
    get_quarantine_zone,
    get_staging_table,
)


@dataclass(frozen=True)
class RunReport:
    """Metrics for a pipeline run. Fetch metrics are None if the run started from the raw zone."""

    rows_normalised: int
    rows_loaded: int
    rows_quarantined: int
    rows_fetched: int | None = None
    failed_fetches: int | None = None
    dates_without_files: tuple[date, ...] = ()


def stage_dates(
    spark: SparkSession,
    zones: Zones,
    source_dates: Sequence[date] | None = None,
    run_time: datetime | None = None,
) -> RunReport:
    """Stage or quarantine every raw claim for the given source dates (all dates by default).

    The date partitions are overwritten in the processed zone and upserted as one batch. Requested
    dates with no raw files are reported and skipped. The operation is idempotent.
    """
    raw_zone = RawZone(spark, zones.raw)
    dates, missing_dates = split_dates_by_presence(raw_zone, source_dates)
    files_df = raw_zone.read(dates)
    rows_normalised = replace_dates(files_df, zones.processed, dates, run_time)
    rows_quarantined = quarantine(files_df, zones.quarantine)
    rows_loaded = upsert_dates(spark, zones.processed, zones.staging, dates)
    return RunReport(
        rows_normalised,
        rows_loaded,
        rows_quarantined,
        dates_without_files=tuple(missing_dates),
    )


def reprocess_raw_zone(spark: SparkSession, zones: Zones) -> RunReport:
    """Stage the entire raw zone as one batch and rebuild the current-claims table."""
    report = stage_dates(spark, zones)
    rebuild_current(get_staging_table(spark, zones.staging).read(), zones.current)
    return report


def run_scheduled(feeds: Feeds, zones: Zones, run_id: str) -> RunReport:
    """Run the four-hourly job: land, normalise, quarantine, upsert staging, update current claims.

    Failed fetches are recorded in ``zones.fetch_reports`` and do not stop the run. Every step
    is idempotent per ``run_id``, so a retry only performs the steps that have not been committed.
    """
    spark = feeds.responses.sparkSession
    reports_table = Table(spark, zones.fetch_reports)
    if not reports_table.has_applied(LoadId(run_id)):
        outcomes_df = ingest(feeds, zones.raw, run_id=run_id)
        reports_table.append(
            outcomes_df.withColumn("run_id", F.lit(run_id)), LoadId(run_id)
        )
    rows_fetched, failed_fetches = (
        reports_table.read_load(run_id)
        .agg(
            F.zeroifnull(F.sum("claims_landed")), F.count_if(F.col("status") == FAILED)
        )
        .first()
    )
    staging_table = get_staging_table(spark, zones.staging)
    current_table = get_current_table(spark, zones.current)
    was_in_sync = current_table.has_applied(_get_staging_sync_marker(staging_table))
    report = stage_run(spark, zones, run_id)
    if was_in_sync:
        # The batch replaced all staged rows for its ids, so no other claim can have changed.
        current_table.upsert(
            current_rows(_read_run_batch(spark, zones, run_id)),
            _get_staging_sync_marker(staging_table),
        )
    else:
        current_table.overwrite(
            current_rows(staging_table.read()), _get_staging_sync_marker(staging_table)
        )
    return replace(report, rows_fetched=rows_fetched, failed_fetches=failed_fetches)


def normalise_run(spark: SparkSession, zones: Zones, run_id: str) -> tuple[int, int]:
    """Idempotently append a landed run to the processed and quarantine zones.

    Returns the normalised and quarantined row counts. A completed attempt writes a success
    marker, so a retry does not need to read the run again.
    """
    raw_zone = RawZone(spark, zones.raw)
    target_zone = processed_zone(spark, zones.processed)
    if not raw_zone.has_run(run_id):
        raise FileNotFoundError(f"Run {run_id} has not been landed in {zones.raw}.")
    if (success_marker := _get_success_marker(spark, zones, run_id)).exists():
        return tuple(json.loads(success_marker.read_text()))
    files_df = raw_zone.read(run_id=run_id)
    # Rows may already exist from an earlier attempt, or if one of the dates has been reprocessed.
    is_new_run = _read_run_batch(spark, zones, run_id).isEmpty()
    append_rows = (
        target_zone.append_clustered if is_new_run else target_zone.append_missing
    )
    row_counts = append_rows(normalise_files(files_df)), quarantine(
        files_df, zones.quarantine
    )
    _get_success_marker(spark, zones, run_id).publish_text(json.dumps(row_counts))
    return row_counts


def stage_run(spark: SparkSession, zones: Zones, run_id: str) -> RunReport:
    """Normalise a landed run and upsert it as one batch, resuming any interrupted attempt."""
    rows_normalised, rows_quarantined = normalise_run(spark, zones, run_id)
    batch_df = _read_run_batch(spark, zones, run_id)
    rows_loaded = get_staging_table(spark, zones.staging).upsert(
        batch_df, LoadId(run_id)
    )
    return RunReport(rows_normalised, rows_loaded, rows_quarantined)


def _read_run_batch(spark: SparkSession, zones: Zones, run_id: str) -> DataFrame:
    """Read a run's processed rows. Parquet statistics prune other runs' files on the same dates."""
    dates = RawZone(spark, zones.raw).source_dates(run_id)
    processed_df = processed_zone(spark, zones.processed).read(dates)
    return cast_to_staging_schema(processed_df.filter(F.col(RUN_ID) == run_id))


def _get_success_marker(spark: SparkSession, zones: Zones, run_id: str) -> Location:
    """Return the location of the run's normalisation success marker for the current zone state.

    The name includes a hash of the run's raw file names and the processed and quarantine file
    names for its dates. Files are immutable, so adding, replacing or losing any of them
    invalidates earlier markers.
    """
    raw_zone = RawZone(spark, zones.raw)
    dates = raw_zone.source_dates(run_id)
    file_names = (
        raw_zone.file_names(run_id),
        processed_zone(spark, zones.processed).file_names(dates),
        get_quarantine_zone(spark, zones.quarantine).file_names(dates),
    )
    digest = hashlib.sha256(json.dumps(file_names).encode()).hexdigest()
    return Location(spark, zones.processed) / f"_receipts/{run_id}-{digest}.json"


def _get_staging_sync_marker(staging_table: Table) -> LoadId:
    """Return the load id that marks current claims as in sync with the latest staging version."""
    return LoadId("staging version", staging_table.version)
