"""Test streaming jobs on out-of-order batches, with a restart per batch and an injected crash.

Regardless of arrival order, the stored result must match the reference SQL over the full input.
"""

import random

import pytest
from pyspark.errors import StreamingQueryException

from claimloom.plans.current import rebuild_current
from claimloom.queries import streams
from claimloom.schemas import ARRIVAL_ORDER, CLAIM_ID
from claimloom.sources.datasets import Dataset
from claimloom.sources.raw_zone import RawZone
from claimloom.sources.table import Table
from claimloom.sources.zones import processed_zone
from claimloom.streaming import monitors
from claimloom.streaming.confirmations import confirm_staging
from claimloom.streaming.current import merge_stream, totals_stream
from claimloom.streaming.intake import land_stream, normalise_stream
from claimloom.streaming.repeats import passed_claims, suppress_repeats
from claimloom.streaming.runner import StreamJob
from tests.support import (
    append_rows,
    assert_same_rows,
    get_executed_plan,
    fetch_row,
    file_row,
    make_df,
    make_nested_claims_json,
    make_claims,
    response_row,
    run_sql,
    source_row,
    read_table_rows,
    values,
)

NUM_BATCHES = 3


class IncrementalFeed:
    """Appends source tables in batches and runs a streaming job after each batch."""

    def __init__(self, spark, data_dir, work_dir, crash_before_commit):
        self.whole = Dataset(spark, data_dir)
        self.arrived = Dataset(spark, f"{work_dir}/arrived")
        self.output = f"{work_dir}/output"
        self.checkpoint = f"{work_dir}/checkpoint"
        self.crash_before_commit = crash_before_commit

    def run(self, job, *tables, crash_at="output", stored_as=Table):
        def run_stream():
            job(
                *map(self.arrived.stream, tables), self.output, self.checkpoint
            ).run_available()

        for batch_index in range(NUM_BATCHES):
            for table in tables:
                records = read_table_rows(self.whole.folder, table)
                random.Random(table).shuffle(records)
                append_rows(
                    self.arrived.folder, table, records[batch_index::NUM_BATCHES]
                )
            if batch_index == 1:
                self.crash_before_commit(crash_at)
                with pytest.raises(StreamingQueryException, match="lost"):
                    run_stream()
            run_stream()
        return stored_as(self.whole.spark, self.output).read()

    def check(self, result_df, statement):
        expected = run_sql(statement, self.whole.folder)
        assert_same_rows(result_df.select(*expected.column_names), expected)


@pytest.fixture
def feed(spark, data_dir, tmp_path, crash_before_commit):
    return IncrementalFeed(spark, data_dir, tmp_path, crash_before_commit)


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (
            monitors.track_submissions,
            "claim_deliveries",
            streams.SUBMISSION_VOLUME_STREAM_SQL,
        ),
        (monitors.track_breaches, "claim_deliveries", streams.SLA_BREACH_STREAM_SQL),
        (monitors.track_rejects, "landed_files", streams.REJECT_MONITOR_STREAM_SQL),
    ],
    ids=["submissions", "breaches", "rejects"],
)
def test_single_table_jobs_match_reference_sql(feed, job, table, statement):
    feed.check(feed.run(job, table), statement)


def test_deduplicates_across_batches(feed):
    deduplicated_df = feed.run(
        suppress_repeats, "claim_deliveries", stored_as=passed_claims
    )
    feed.check(deduplicated_df, streams.REPEAT_SUPPRESSION_STREAM_SQL)


def test_late_deliveries_close_activity_gaps(feed):
    activity_df = feed.run(monitors.track_activity, "claim_deliveries")
    feed.check(
        monitors.find_activity_gaps(activity_df), streams.SOURCE_SILENCE_STREAM_SQL
    )


def test_files_are_normalised_exactly_once(feed):
    processed_df = feed.run(normalise_stream, "landed_files", stored_as=processed_zone)
    feed.check(
        processed_df.select("*", f"{ARRIVAL_ORDER}.*"), streams.INTAKE_STREAM_SQL
    )


def test_late_rows_are_merged_into_current_claims(feed):
    rebuild_current(feed.whole.staged(), feed.output)
    feed.check(
        feed.run(merge_stream, "processed_claims"), streams.CURRENT_CLAIMS_STREAM_SQL
    )


@pytest.mark.parametrize("crash_at", ["output"])
def test_totals_retract_superseded_versions_exactly_once(feed, crash_at):
    totals_df = feed.run(totals_stream, "staged_claims", crash_at=crash_at)
    feed.check(totals_df, streams.CURRENT_TOTALS_STREAM_SQL)


def test_staging_confirmation_is_independent_of_arrival_order(feed):
    confirmed_df = feed.run(
        confirm_staging, "claim_deliveries", "staged_claims", crash_at="events"
    )
    feed.check(confirmed_df, streams.STAGING_CONFIRMATION_STREAM_SQL)


def test_out_of_order_pages_are_buffered_and_land_exactly_once(spark, feed, tmp_path):
    def build_job(responses_df, *paths):
        lookup_tables = feed.whole.sources, feed.whole.fetches
        return land_stream(responses_df, *lookup_tables, f"{tmp_path}/raw", *paths)

    landed_df = feed.run(build_job, "feed_responses").filter("landed")
    feed.check(landed_df, streams.LANDING_STREAM_SQL)
    landed_pages = values(landed_df, "fetch_id", "page_no")
    assert (
        values(RawZone(spark, f"{tmp_path}/raw").read(), "fetch_id", "page_no")
        == landed_pages
    )
    pending_df = Table(spark, f"{feed.checkpoint}/waiting").read()
    assert not set(values(pending_df, "fetch_id", "page_no")) & set(landed_pages)


def test_responses_are_buffered_only_while_they_can_still_land(
    spark, tmp_path, crash_before_commit
):
    dataset = Dataset(spark, str(tmp_path))
    full_page = {"claims": make_claims(500)}
    nested_body = f'{{"claims": {make_nested_claims_json(200)}}}'
    raw_path, pages_path, checkpoint = (
        f"{tmp_path}/{name}" for name in ("raw", "pages", "checkpoint")
    )

    def run_and_get_pending_pages():
        responses_df = dataset.stream("feed_responses")
        land_stream(
            responses_df,
            dataset.sources,
            dataset.fetches,
            raw_path,
            pages_path,
            checkpoint,
        ).run_available()
        return values(
            Table(spark, f"{checkpoint}/waiting").read(), "fetch_id", "page_no"
        )

    append_rows(tmp_path, "feed_sources", [source_row("HOUSE", "provider")])
    append_rows(
        tmp_path, "feed_fetches", [fetch_row(1, "HOUSE"), fetch_row(2, "HOUSE")]
    )
    orphan_responses = [response_row(3, 1, nested_body)] * 2
    second_pages = [response_row(fetch_id, 2, nested_body) for fetch_id in (1, 2)]
    append_rows(tmp_path, "feed_responses", second_pages + orphan_responses)
    assert run_and_get_pending_pages() == [(1, 2), (2, 2), (3, 1)]

    append_rows(tmp_path, "feed_fetches", [fetch_row(3, "HOUSE")])
    first_pages = [
        response_row(1, 1, full_page),
        response_row(2, 1, None, http_status=500),
    ]
    append_rows(tmp_path, "feed_responses", first_pages)
    crash_before_commit("waiting")
    with pytest.raises(StreamingQueryException, match="lost"):
        run_and_get_pending_pages()
    assert run_and_get_pending_pages() == []
    landed = values(RawZone(spark, raw_path).read(), "fetch_id", "page_no", "body_text")
    assert [
        (*page, make_nested_claims_json(200) in text) for *page, text in landed
    ] == [
        (1, 1, False),
        (1, 2, True),
        (3, 1, True),
    ]


def test_raw_zone_can_be_read_as_stream(spark, tmp_path):
    raw_zone = RawZone(spark, f"{tmp_path}/raw")
    for i, run_id in enumerate(["A", "B", "B"]):
        raw_zone.restore(
            make_df(spark, "landed_files", [file_row(i, [{CLAIM_ID: run_id}])]), run_id
        )
        normalise_stream(
            raw_zone.stream(), f"{tmp_path}/out", f"{tmp_path}/checkpoint"
        ).run_available()
    assert values(processed_zone(spark, f"{tmp_path}/out").read(), CLAIM_ID) == [
        "A",
        "B",
    ]


def test_monitor_sets_state_partitions_without_changing_session_config(
    spark, feed, setting, tmp_path, monkeypatch
):
    setting("spark.sql.shuffle.partitions", "5000")
    deliveries_df = feed.whole.stream("claim_deliveries")
    with monkeypatch.context() as patch:
        patch.setattr(spark.conf, "set", lambda *args: pytest.fail(f"changed {args}"))
        job = monitors.track_activity(
            deliveries_df, feed.output, feed.checkpoint, state_partitions=3
        )
        job.run_available()
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_micro_batches_use_aqe_to_split_hot_keys(feed):
    plans = []

    def capture_plan(batch_df, _):
        plans.append(get_executed_plan(batch_df.distinct()))

    StreamJob(
        feed.whole.stream("staged_claims"), feed.checkpoint, capture_plan
    ).run_available()
    assert plans[0].startswith("AdaptiveSparkPlan")
