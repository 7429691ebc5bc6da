"""Streaming jobs that land responses and normalise files as they arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.landing import build_envelopes
from claimloom.operators.normalise import normalise_files
from claimloom.operators.paging import (
    PAGE_KEY,
    is_landed,
    classify_pages,
    is_pending,
    parse_response_bodies,
    with_stop_page,
)
from claimloom.operators.registry import PROVIDER, join_source_registry
from claimloom.operators.skew import join_per_key
from claimloom.scratch import materialise_lookup, materialise
from claimloom.sources.locations import Location
from claimloom.sources.raw_zone import RawZone
from claimloom.sources.table import LoadId, Table
from claimloom.sources.zones import processed_zone
from claimloom.streaming.runner import StreamJob


def normalise_stream(
    files: DataFrame, processed_folder: str, checkpoint: str
) -> StreamJob:
    """Append the claims from incoming raw-zone files to the processed zone, exactly once."""

    def append_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        processed_table = processed_zone(batch_df.sparkSession, processed_folder)
        attempt_marker = Location(
            batch_df.sparkSession, f"{checkpoint}/attempts/{load_id.step}"
        )
        if attempt_marker.exists():
            processed_table.append_missing(batch_df)
        else:
            attempt_marker.publish_text("")
            processed_table.append_clustered(batch_df)

    return StreamJob(normalise_files(files), checkpoint, append_batch)


def land_stream(
    responses: DataFrame,
    read_sources: Callable[[], DataFrame],
    read_fetches: Callable[[], DataFrame],
    raw_folder: str,
    pages_folder: str,
    checkpoint: str,
) -> StreamJob:
    """Land clearinghouse pages from responses that may be duplicated or out of order.

    A page is landed once all earlier pages have arrived and none of them ends pagination. The
    table in ``pages_folder`` lists every page seen and whether it is ``landed``. The registry and
    the fetches are reloaded for each batch. A response is buffered only while it waits for an
    earlier page or for its fetch to be logged, and is reread only when its fetch has new data.
    """

    def land_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        spark = batch_df.sparkSession
        parsed_df = parse_response_bodies(
            batch_df, read_xml=False, keep_claims=True
        ).drop("response_no")
        pending_schema = parsed_df.withColumn(
            "is_early", F.lit(True)
        ).schema.toNullable()
        pending_table = Table(
            spark, f"{checkpoint}/waiting", ["fetch_id"], pending_schema
        )
        if pending_table.has_applied(load_id):
            return
        # Snapshot the fetches so that a replay lands the same pages as the first attempt.
        fetch_snapshot_table = Table(spark, f"{checkpoint}/touched_fetches")
        early_ids_df = pending_table.read().filter("is_early").select("fetch_id")
        candidate_ids_df = batch_df.select("fetch_id").union(early_ids_df)
        logged_fetches_df = join_per_key(
            read_fetches(), candidate_ids_df.distinct(), ["fetch_id"], "left_semi"
        )
        fetch_snapshot_table.overwrite(
            join_source_registry(logged_fetches_df, read_sources(), "left"), load_id
        )
        fetches_df = fetch_snapshot_table.read()

        responses_df = parsed_df.unionByName(
            pending_table.read_matching(fetches_df).drop("is_early")
        )
        responses_df = materialise(
            responses_df.withColumn("response_no", F.monotonically_increasing_id())
        )
        classified_df = classify_pages(
            fetches_df.filter(F.col("source_kind") == PROVIDER), responses_df
        )
        classified_df = classified_df.withColumn("landed", F.lit(None).cast("boolean"))
        pages_table = Table(
            spark, pages_folder, ["fetch_id"], classified_df.drop("response_no").schema
        )
        pages_df = _resolve_page_status(
            classified_df, pages_table.read_matching(fetches_df)
        )

        pages_to_land_df = pages_df.filter(F.col("landed") & ~F.col("was_landed"))
        RawZone(spark, raw_folder).land(
            build_envelopes(pages_to_land_df, responses_df),
            f"{load_id.name}-{load_id.step}",
        )
        pages_table.upsert(pages_df.drop("response_no", "was_landed", "waits"), load_id)
        # Commit last: until then, a replay sees the same responses and skips the completed writes.
        pending_table.upsert(
            _get_pending_responses(responses_df, pages_df, fetches_df),
            load_id,
            replacing=fetches_df,
        )

    return StreamJob(responses, checkpoint, land_batch)


def _resolve_page_status(classified_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Merge new and existing pages, and set their ``was_landed``, ``landed`` and ``waits`` flags."""
    group_columns = classified_df.drop("landed", "response_no").columns
    pages_df = materialise(
        classified_df.unionByName(existing_df, allowMissingColumns=True)
        .groupBy(*group_columns)
        .agg(
            F.min("response_no").alias("response_no"),
            (F.count_if("landed") > 0).alias("was_landed"),
        )
    )
    status_columns = is_landed().alias("landed"), is_pending().alias("waits")
    return materialise(
        with_stop_page(pages_df).select(*pages_df.columns, *status_columns)
    )


def _get_pending_responses(
    responses_df: DataFrame, pages_df: DataFrame, fetches_df: DataFrame
) -> DataFrame:
    early_df = join_per_key(
        responses_df, fetches_df.select("fetch_id"), ["fetch_id"], "left_anti"
    )
    pending_df = early_df.groupBy(*PAGE_KEY).agg(
        F.min("response_no").alias("response_no")
    )
    pending_df = pending_df.select("response_no", F.lit(True).alias("is_early")).union(
        pages_df.filter("waits").select("response_no", F.lit(False))
    )
    return responses_df.join(materialise_lookup(pending_df), "response_no").drop(
        "response_no"
    )
