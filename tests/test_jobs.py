"""Tests for batch jobs: run reports, zone overwrites and failure recovery."""

import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from claimloom.operators.normalise import normalise_files
from claimloom.operators.paging import Feeds
from claimloom.plans.current import refresh_current
from claimloom.plans.intake import (
    RunReport,
    normalise_run,
    reprocess_raw_zone,
    run_scheduled,
    stage_dates,
    stage_run,
)
from claimloom.plans.processing import normalise_dates, renormalise_late_dates
from claimloom.plans.staging import append_processed, backfill, compact, upsert_batch
from claimloom.schemas import AMOUNT, CLAIM_ID, STAGED_COLUMNS
from claimloom.sources.raw_zone import RawZone
from claimloom.sources.table import Table
from claimloom.sources.zones import (
    Zones,
    get_current_table,
    processed_zone,
    get_quarantine_zone,
    read_batch,
    get_staging_table,
    write_batch,
)
from tests.support import (
    at,
    day,
    fetch_row,
    file_row,
    make_df,
    response_row,
    source_row,
    staged_row,
    values,
)


@pytest.fixture
def zones(tmp_path):
    return Zones.under(str(tmp_path))


def claims(spec: str) -> list[dict]:
    """Build raw claims from tokens like ``A1``: a one-character claim ID, then the amount."""
    return [{CLAIM_ID: token[0], AMOUNT: token[1:]} for token in spec.split()]


def content(table) -> str:
    records = values(table.read(), CLAIM_ID, AMOUNT)
    return " ".join(f"{claim_id}{amount:.0f}" for claim_id, amount in records)


def get_file_mtimes(base_dir: str) -> dict[str, int]:
    paths = Path(base_dir).rglob("*.parquet")
    return {str(path.relative_to(base_dir)): path.stat().st_mtime_ns for path in paths}


def land(spark, zones, run_id, *files):
    RawZone(spark, zones.raw).restore(
        make_df(spark, "landed_files", list(files)), run_id
    )


def test_reprocessing_overwrites_only_the_affected_date_partition(spark, zones):
    stale_rows = [
        staged_row("S", claim_type="DENTAL"),
        staged_row("E", source_date=day(5)),
    ]
    processed = processed_zone(spark, zones.processed)
    processed.append(make_df(spark, "processed_claims", stale_rows))
    on_time_files = file_row(1, claims("A1")), file_row(
        2, claims("B1"), source_date=day(1)
    )
    land(spark, zones, "first", *on_time_files)
    assert (
        normalise_dates(spark, zones.raw, zones.processed, [day(1), day(5)], at(50))
        == 1
    )
    other_date_mtimes = get_file_mtimes(f"{zones.processed}/source_date={day(1)}")

    land(spark, zones, "late", file_row(3, claims("C1"), hours=24))
    assert renormalise_late_dates(spark, zones.raw, zones.processed, at(60)) == [day()]
    expected = [("A", at(60)), ("B", at(50)), ("C", at(60)), ("E", at(0))]
    direct_read_dfs = spark.read.parquet(zones.processed), read_batch(
        spark, zones.processed
    )
    for df in (processed.read(), *direct_read_dfs):
        assert values(df, CLAIM_ID, "_ingested_at") == expected
    assert (
        get_file_mtimes(f"{zones.processed}/source_date={day(1)}") == other_date_mtimes
    )
    assert {str(Path(name).parent) for name in get_file_mtimes(zones.processed)} == {
        f"source_date={day()}/claim_type=UNKNOWN",
        f"source_date={day(1)}/claim_type=UNKNOWN",
        f"source_date={day(5)}/claim_type=MEDICAL",
    }
    [obsolete_path] = processed.obsolete_paths()
    assert values(spark.read.parquet(obsolete_path), CLAIM_ID) == ["S"]


def test_every_claim_in_envelope_directories_is_staged_or_quarantined(spark, zones):
    documents = {
        "provider/H/2025/10/03/1.json": json.dumps(
            {"claims": [*claims("A1 A1"), {}]}, indent=1
        ),
        "hospital/ST X+Y/2025/10/04/2.json": "",
        "hospital/ST X+Y/2025/10/04/3.json": '{"claims":\n[',
    }
    for key, text in documents.items():
        Path(zones.raw, key).parent.mkdir(parents=True, exist_ok=True)
        Path(zones.raw, key).write_text(text)
    Path(zones.raw, "provider/H/2025/10/08").mkdir()
    land(spark, zones, "packed", file_row(4, claims("B1")))
    processed = processed_zone(spark, zones.processed)
    processed.append(
        make_df(spark, "processed_claims", [staged_row("E", source_date=day(5))])
    )

    for _ in range(2):
        report = stage_dates(spark, zones, [day(), day(1), day(5)], at(99))
        assert report == RunReport(
            3, 3, rows_quarantined=3, dates_without_files=(day(5),)
        )
        assert content(get_staging_table(spark, zones.staging)) == "A1 A1 B1"
        assert values(spark.read.parquet(zones.processed), CLAIM_ID) == [
            "A",
            "A",
            "B",
            "E",
        ]
        rejected_rows = values(
            spark.read.parquet(zones.quarantine), "file_id", "claim_pos", "raw_text"
        )
        assert rejected_rows == [(1, 2, "{}"), (2, -1, ""), (3, -1, '{"claims":\n[')]


def test_nested_columns_are_loaded_as_json(spark, zones, tmp_path):
    nested_columns = {
        "diagnosis_codes": F.expr("array('A01.1', ' ü')"),
        "procedure_codes": F.expr(
            "array(named_struct('line', 1, 'code', '007', 'x', int(null)))"
        ),
        "member_id": F.expr("map('old', 'M1')"),
        "policy_number": F.expr("cast(array() AS array<string>)"),
        "provider_npi": F.expr("cast(null AS array<string>)"),
    }
    batch_df = make_df(spark, "staged_claims", [staged_row("A")]).withColumns(
        nested_columns
    )
    batch_df.write.parquet(f"{tmp_path}/batch")
    upsert_batch(spark, f"{tmp_path}/batch", zones.staging)
    assert values(
        get_staging_table(spark, zones.staging).read(), CLAIM_ID, *nested_columns
    ) == [
        (
            "A",
            '["A01.1"," ü"]',
            '[{"line":1,"code":"007","x":null}]',
            '{"old":"M1"}',
            "[]",
            None,
        )
    ]


def test_missing_raw_path_raises_instead_of_clearing_partitions(spark, zones):
    with pytest.raises(FileNotFoundError):
        normalise_dates(spark, f"{zones.raw}-mistyped", zones.processed, [day()])


def test_upsert_overwrites_newer_rows_and_is_idempotent(spark, zones, tmp_path):
    staging = get_staging_table(spark, zones.staging)
    staging.append(
        make_df(
            spark, "staged_claims", [staged_row(claim_id, 9, "1") for claim_id in "AAB"]
        )
    )
    batch_rows = [staged_row("A", 0, "2", claim_type="DENTAL")] * 2 + [
        staged_row("C", 0, "2")
    ]
    write_batch(make_df(spark, "staged_claims", batch_rows), f"{tmp_path}/batch")
    write_batch(make_df(spark, "staged_claims", []), f"{tmp_path}/empty")
    batch_paths = [f"{tmp_path}/{name}" for name in ("batch", "batch", "empty")]
    loaded_counts = [upsert_batch(spark, path, zones.staging) for path in batch_paths]
    assert (loaded_counts, content(staging)) == ([3, 3, 0], "A2 A2 B1 C2")


def test_upsert_rejects_batch_with_missing_column(spark, zones, tmp_path):
    make_df(spark, "staged_claims", [staged_row("A")]).drop(AMOUNT).write.parquet(
        f"{tmp_path}/batch"
    )
    with pytest.raises(AnalysisException):
        upsert_batch(spark, f"{tmp_path}/batch", zones.staging)


def test_append_is_idempotent_per_run_id(spark, zones):
    pending_df = make_df(spark, "processed_claims", [staged_row("A")])
    processed_zone(spark, zones.processed).append(pending_df)
    for run_id in ("first", "first", "second"):
        assert append_processed(spark, zones.processed, zones.staging, run_id) == 1
    assert content(get_staging_table(spark, zones.staging)) == "A10 A10"


def test_interrupted_date_range_backfill_can_be_retried(
    spark, zones, crash_before_commit
):
    pending_rows = [
        staged_row("A", 9 - n, str(n), source_date=day(n)) for n in (0, 1, 2, 2, 3)
    ]
    processed_zone(spark, zones.processed).append(
        make_df(spark, "processed_claims", pending_rows)
    )
    crash_before_commit("staging")
    with pytest.raises(ConnectionError):
        backfill(spark, zones.processed, zones.staging, day(1), day(2))
    assert backfill(spark, zones.processed, zones.staging, day(1), day(2)) == {
        day(1): 1,
        day(2): 2,
    }
    assert content(get_staging_table(spark, zones.staging)) == "A2 A2"


def test_interrupted_compaction_leaves_staging_readable(
    spark, zones, crash_before_commit
):
    staging = get_staging_table(spark, zones.staging)
    staging.append(
        make_df(
            spark, "staged_claims", [staged_row("A", 0, amount) for amount in "112"]
        )
    )
    crash_before_commit("staging")
    with pytest.raises(ConnectionError):
        compact(spark, zones.staging)
    assert content(staging) == "A1 A1 A2"
    compact(spark, zones.staging)
    assert (content(staging), staging.read().columns) == ("A1 A2", list(STAGED_COLUMNS))


def test_refresh_loads_only_rows_above_high_watermark(
    spark, zones, crash_before_commit
):
    def refresh(*records):
        refresh_current(make_df(spark, "staged_claims", list(records)), zones.current)

    current = get_current_table(spark, zones.current)
    refresh()
    refresh(staged_row("A", 5, "1"))
    next_batch = (
        staged_row("B", 4),
        staged_row("C", 5),
        staged_row("A", 6, "2", claim_type="VISION"),
    )
    crash_before_commit("current")
    with pytest.raises(ConnectionError):
        refresh(*next_batch)
    assert content(current) == "A1"
    for _ in range(2):
        refresh(*next_batch)
        assert content(current) == "A2"


def test_reprocessing_is_idempotent(spark, zones):
    files = file_row(2, claims("A9 A1 B1")), file_row(1, claims("B9")), file_row(3, "{")
    land(spark, zones, "all", *files)
    for _ in range(2):
        assert reprocess_raw_zone(spark, zones) == RunReport(4, 4, rows_quarantined=1)
        assert content(get_staging_table(spark, zones.staging)) == "A1 A9 B1 B9"
        assert content(get_current_table(spark, zones.current)) == "A1 B1"


@pytest.mark.parametrize("date_is_redone_meanwhile", [False, True])
def test_run_recovers_from_crash_before_staging_commit(
    spark, zones, crash_before_commit, date_is_redone_meanwhile
):
    staging = get_staging_table(spark, zones.staging)
    land(spark, zones, "first", file_row(1, claims("A1 B1")))
    land(spark, zones, "second", file_row(2, claims("A2 A2")))
    stage_run(spark, zones, "first")
    crash_before_commit("staging")
    with pytest.raises(ConnectionError):
        stage_run(spark, zones, "second")
    assert content(staging) == "A1 B1"
    if date_is_redone_meanwhile:
        normalise_dates(spark, zones.raw, zones.processed)
    for run_id in ("second", "second", "first"):
        assert stage_run(spark, zones, run_id) == RunReport(2, 2, 0)
        assert content(staging) == "A2 A2 B1"
    assert content(processed_zone(spark, zones.processed)) == "A1 A2 A2 B1"


def test_retry_after_partial_write_appends_only_missing_rows(spark, zones):
    land(spark, zones, "run", file_row(1, claims("A1 A1 B1")))
    multi_date_files = file_row(2, claims("C1")), file_row(
        3, claims("D1"), source_date=day(1)
    )
    land(spark, zones, "other", *multi_date_files)
    stage_run(spark, zones, "run")
    partial_df = normalise_files(RawZone(spark, zones.raw).read([day()], "other"))
    processed_zone(spark, zones.processed).append(partial_df)
    assert stage_run(spark, zones, "other") == RunReport(2, 2, 0)
    assert content(processed_zone(spark, zones.processed)) == "A1 A1 B1 C1 D1"


def test_retry_of_fully_normalised_run_triggers_no_spark_jobs(spark, zones):
    # Synthetic data: a duplicate file, claims without IDs and malformed files.
    edge_case_files = [
        *[file_row(1, [*claims("A1 A1"), None, {}])] * 2,
        file_row(2, "{"),
        file_row(3, ""),
    ]
    land(spark, zones, "odd", *edge_case_files, file_row(4, [], source_date=day(1)))
    land(spark, zones, "empty")
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    for run_id, expected_counts in {"odd": (4, 6), "empty": (0, 0)}.items():
        assert normalise_run(spark, zones, run_id) == expected_counts
        listener_bus.waitUntilEmpty()
        previous_job_ids = set(get_job_ids())
        assert normalise_run(spark, zones, run_id) == expected_counts
        listener_bus.waitUntilEmpty()
        assert set(get_job_ids()) <= previous_job_ids
    assert values(spark.read.parquet(zones.processed), CLAIM_ID) == ["A"] * 4
    assert pq.read_table(zones.processed).num_rows == 4


@pytest.mark.parametrize("zone", ["processed", "quarantine"])
def test_retry_repopulates_partially_written_or_cleared_zone(
    spark, zones, crash_before_commit, zone
):
    processed = processed_zone(spark, zones.processed)
    quarantine = get_quarantine_zone(spark, zones.quarantine)
    target_zone = processed if zone == "processed" else quarantine
    land(spark, zones, "run", file_row(1, [*claims("A1 B1"), {}]))
    crash_before_commit(zone)
    with pytest.raises(ConnectionError):
        normalise_run(spark, zones, "run")
    for _ in range(2):
        assert normalise_run(spark, zones, "run") == (2, 1)
        assert (content(processed), values(quarantine.read(), "raw_text")) == (
            "A1 B1",
            ["{}"],
        )
        target_zone.replace_dates(target_zone.read([]), [day()])


def test_same_run_id_from_another_raw_zone_is_not_skipped(spark, zones):
    other_zones = replace(zones, raw=f"{zones.raw}-other")
    land(spark, zones, "run", file_row(1, claims("A1")))
    land(spark, other_zones, "run", file_row(2, claims("B1 C1")))
    assert [
        normalise_run(spark, run_zones, "run") for run_zones in (zones, other_zones)
    ] == [(1, 0), (2, 0)]
    assert content(processed_zone(spark, zones.processed)) == "A1 B1 C1"


def test_staging_missing_run_raises(spark, zones):
    with pytest.raises(FileNotFoundError):
        stage_run(spark, zones, "absent")


def test_scheduled_runs_keep_current_table_in_sync(spark, zones, crash_before_commit):
    def run(run_id: str, spec: str) -> RunReport:
        body = json.dumps({"claims": [*claims(spec), None]})
        feeds = Feeds(
            make_df(spark, "feed_sources", [source_row("HOUSE", "provider")]),
            make_df(
                spark, "feed_fetches", [fetch_row(1, "HOUSE"), fetch_row(2, "HOUSE")]
            ),
            make_df(spark, "feed_responses", [response_row(1, 1, body)]),
        )
        return run_scheduled(feeds, zones, run_id)

    current = get_current_table(spark, zones.current)
    assert run("1", "A1 B1") == RunReport(2, 2, 1, rows_fetched=3, failed_fetches=1)
    assert values(get_quarantine_zone(spark, zones.quarantine).read(), "raw_text") == [
        "null"
    ]
    run("2", "A3 A2")
    assert content(current) == "A2 B1"
    previous_files = set(current.read().inputFiles())
    run("new-claim", "C9")
    assert previous_files < set(current.read().inputFiles())

    crash_before_commit("current")
    with pytest.raises(ConnectionError):
        run("3", "C1")
    assert run("3", "C1") == run("3", "C1") == RunReport(1, 1, 1, 2, 1)
    assert content(current) == "A2 B1 C1"
    assert Table(spark, zones.fetch_reports).read().count() == 4 * 2
