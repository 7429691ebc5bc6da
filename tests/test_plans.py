"""Test the physical plan properties that keep the main jobs efficient at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from claimloom import scratch
from claimloom.operators.paging import with_stop_page
from claimloom.operators.versions import get_latest_claims, filter_after_watermark
from claimloom.plans.ingest import ingest
from claimloom.queries import billing, deliveries, normalise_steps, raw_zone, timeliness
from claimloom.sources.datasets import Dataset
from claimloom.sources.table import Table
from claimloom.sources.zones import get_current_table
from tests.support import get_executed_plan, values


@pytest.mark.parametrize(
    "query",
    [
        normalise_steps.normalise_claims,
        deliveries.normalise_table_feed,
        deliveries.lookback_selection,
        deliveries.split_code_lists,
    ],
)
def test_narrow_transformations_have_no_shuffle_or_python_udf(spark, data_dir, query):
    plan = get_executed_plan(query(spark, data_dir))
    assert "partitioning" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        normalise_steps.normalise_claims,
        billing.billed_by_claim_type,
        raw_zone.intake_reconciliation,
        raw_zone.claim_lineage_index,
    ],
)
def test_files_are_scanned_and_parsed_once(spark, data_dir, query):
    plan = get_executed_plan(query(spark, data_dir))
    assert (plan.count("FileScan"), plan.count("from_json")) == (1, 1)


def test_with_stop_page_scans_input_twice(spark):
    pages_df = spark.createDataFrame(
        [
            *[(1, 1, None, None), (1, 2, "short", None)] * 2,
            (2, 1, None, None),
            (2, 3, "short", None),
            (3, 2, "short", None),
            (4, None, None, None),
            (5, None, "empty", None),
            (None, 1, "failed", "HTTP 500"),
        ],
        "fetch_id long, page_no int, ending string, error string",
    )
    result_df = with_stop_page(pages_df)
    stop_columns = "fetch_id", "stop_page", "stop_reason", "stop_error"
    assert values(result_df.select(*stop_columns).distinct(), *stop_columns) == [
        (None, 1, "failed", "HTTP 500"),
        (1, 2, "short", None),
        (2, 2, "failed", "no response recorded"),
        (3, 1, "failed", "no response recorded"),
        (4, 1, "failed", "no response recorded"),
        (5, None, "empty", None),
    ]
    assert get_executed_plan(result_df).count("Scan ") == 2


def test_latest_claims_are_partially_aggregated_before_single_shuffle(spark, data_dir):
    plan = get_executed_plan(get_latest_claims(Dataset(spark, data_dir).staged()))
    _, before_shuffle = plan.split("Exchange")
    assert "partial_max" in before_shuffle


def test_watermark_filter_is_pushed_down_to_scan(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    assert "GreaterThan(_ingested_at" in get_executed_plan(
        filter_after_watermark(dataset.processed(), dataset.staged())
    )


def test_join_with_empty_table_is_optimised_away(spark, data_dir, tmp_path):
    stored_df = get_current_table(spark, str(tmp_path)).read_matching(
        Dataset(spark, data_dir).staged()
    )
    assert "Join" not in get_executed_plan(stored_df)


def test_report_prunes_unused_columns(spark, data_dir):
    plan = get_executed_plan(timeliness.sla_lag_report(spark, data_dir))
    assert (
        "struct<source_name:string,fetched_at:timestamp,submitted_at:timestamp>" in plan
    )


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written during a test."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def capture_init(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_init)
    return written_dfs


@pytest.mark.parametrize("broadcast_bytes", [0, scratch.MAX_BROADCAST_BYTES])
def test_ingest_parses_and_shuffles_response_bodies_once(
    spark, data_dir, tmp_path, setting, monkeypatch, written, broadcast_bytes
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", broadcast_bytes)
    ingest(Dataset(spark, data_dir).feeds(), str(tmp_path))
    explain = spark._jvm.PythonSQLUtils.explainString
    plans = "".join(explain(df._jdf.queryExecution(), "formatted") for df in written)
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", plans)
    assert (
        sum(bool(re.search("body_text|claims_text", line)) for line in exchange_inputs)
        == 1
    )
    assert len(re.findall(r"ReadSchema.*body_text", plans)) == 1
    assert (plans.count(") ArrowEvalPython"), plans.count("parseJson")) == (1, 1)


def test_upsert_rewrites_files_without_rereading_batch(spark, tmp_path, written):
    table = Table(spark, str(tmp_path), key=["id"])
    table.append(spark.range(0, 10, numPartitions=1))
    original_files = table.read().inputFiles()
    table.upsert(spark.range(8, 1_000))
    rewritten_df = written[-1]
    assert [
        file for file in rewritten_df.inputFiles() if str(tmp_path) in file
    ] == original_files
    assert table.read().count() == 1_000


def test_duplicate_profile_scans_deliveries_once(spark, data_dir):
    assert (
        get_executed_plan(deliveries.duplicate_profile(spark, data_dir)).count(
            "FileScan"
        )
        == 1
    )
