"""Test table storage: atomic commits, idempotent retries and upserts."""

import json
from pathlib import Path

import pytest

from claimloom import scratch
from claimloom.scratch import materialise_lookup, create_scratch_folder, scratch_scope
from claimloom.sources.locations import Location
from claimloom.sources.table import LoadId, Table
from tests.support import get_executed_plan, values


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/table", key=["id"])


@pytest.fixture
def batch(spark):
    """Build a DataFrame from tokens like ``a1``: a key (``_`` for null), then a version."""

    def build(text: str):
        records = [
            (None if token[0] == "_" else token[0], token) for token in text.split()
        ]
        return spark.createDataFrame(records, "id string, word string").coalesce(1)

    return build


def words(df) -> str:
    return " ".join(values(df, "word"))


def test_upsert_replaces_all_matching_rows_and_keeps_batch_duplicates(table, batch):
    table.append(batch("a1 a1 b1 _1"))
    assert table.upsert(batch("a2 a3 c1 _2")) == 4
    assert words(table.read()) == "_2 a2 a3 b1 c1"
    table.append(batch("a4"))
    assert table.upsert(batch("")) == 0
    assert words(table.read()) == "_2 a2 a3 a4 b1 c1"
    assert words(table.read_matching(batch("a0 a0 z0"))) == "a2 a3 a4"


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_null_duplicate_and_unmatched_keys_behave_the_same_with_and_without_broadcast(
    table, batch, setting, threshold
):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    table.append(batch("a1 " * 50 + "b1 b1 _1 _1"))
    table.append(batch("a1 c1"))
    original_files = set(table.read().inputFiles())
    assert [table.upsert(batch(text)) for text in ("", "z1")] == [0, 1]
    assert original_files < set(table.read().inputFiles())
    assert words(table.read_matching(batch("b0 b0 _0 y0"))) == "_1 _1 b1 b1"
    assert words(table.read_matching(batch("y0"))) == ""
    assert table.upsert(batch("a2 a2 _2 y1")) == 4
    assert words(table.read()) == "_2 a2 a2 b1 b1 c1 y1 z1"


def test_uncommitted_write_is_not_visible_to_readers(table, batch, crash_before_commit):
    table.append(batch("a1"))
    crash_before_commit("table")
    with pytest.raises(ConnectionError):
        table.upsert(batch("a2 b2"))
    assert words(table.read()) == "a1"
    assert table.obsolete_paths() == []
    table.upsert(batch("b3"))
    assert words(table.read()) == "a1 b3"
    # The failed upsert left two orphaned paths: its batch and the file it rewrote.
    assert len(table.obsolete_paths()) == 2


def test_write_with_load_id_is_idempotent(table, batch):
    assert table.append(batch("a1 b1"), LoadId("run")) == 2
    assert words(table.read_load("run")) == "a1 b1"
    table.upsert(batch("a2"), LoadId("stream", 1))
    assert table.append(batch("a1 b1"), LoadId("run")) == 2
    table.upsert(batch("a0"), LoadId("stream", 0))
    assert (words(table.read()), table.version) == ("a2 b1", 2)


def test_reader_keeps_snapshot_during_overwrite(table, batch):
    table.append(batch("a1 b1"))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.filter("id = 'b'"))
    assert (words(snapshot_df), words(table.read())) == ("a1 b1", "b1")


def test_read_is_single_scan_after_repeated_upserts(spark, tmp_path, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = Table(spark, str(tmp_path), key=["id"])
    for i in range(31):
        table.upsert(spark.sql(f"SELECT {i % 28} AS id, {i} AS turn"))
        if i in (1, 30):
            plan = get_executed_plan(table.read())
            assert (
                plan.count("FileScan"),
                plan.count("Exchange"),
                plan.count("Join"),
            ) == (1, 0, 0)
    assert values(table.read(), "turn") == list(range(3, 31))


def test_upsert_rewrites_only_files_with_matching_keys(table, batch, setting):
    setting("spark.sql.files.maxRecordsPerFile", "2")
    table.append(batch("a1 b1 c1"))
    original_files = set(table.read().inputFiles())
    table.upsert(batch("a2"))
    [replaced_file] = original_files - set(table.read().inputFiles())
    assert (len(original_files), words(table.read())) == (2, "a2 b1 c1")
    assert [Path(path).name for path in table.obsolete_paths()] == [
        Path(replaced_file).name
    ]
    table.upsert(batch("d1"), replacing=batch("c0"))
    assert words(table.read()) == "a2 b1 d1"


@pytest.mark.parametrize("newest", [1, 2, 3, 1023, 1024, 2000])
def test_finds_latest_commit_without_directory_listing(
    spark, tmp_path, monkeypatch, newest
):
    (tmp_path / "_commits").mkdir()
    empty_commit = {
        "schema": {"type": "struct", "fields": []},
        "key": [],
        "folders": [],
        "loads": {},
    }
    for version in range(1, newest + 1):
        commit = tmp_path / f"_commits/{version:010d}.json"
        commit.write_text(json.dumps(empty_commit | {"version": version}))
    exists_calls = []
    original_exists = Location.exists
    monkeypatch.delattr(Location, "names")
    monkeypatch.setattr(
        Location,
        "exists",
        lambda location: exists_calls.append(location) or original_exists(location),
    )
    assert Table(spark, str(tmp_path)).version == newest
    assert len(exists_calls) <= 2 * newest.bit_length() + 1


def test_append_matches_columns_by_name_and_evolves_schema(spark, table, batch):
    table.append(batch("a1"))
    table.append(spark.createDataFrame([(True, 7)], "extra boolean, id int"))
    assert values(table.read(), "id", "word", "extra") == [
        ("7", None, True),
        ("a", "a1", None),
    ]


def test_table_key_is_persisted(spark, table, batch, tmp_path):
    table.append(batch("a1"))
    Table(spark, f"{tmp_path}/table").upsert(batch("a2"))
    assert words(table.read()) == "a2"


def test_reading_missing_table_or_upserting_without_key_raises(
    spark, table, batch, tmp_path
):
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(ValueError, match="no key"):
        Table(spark, f"{tmp_path}/other").upsert(batch("a1"))


def test_existing_commit_cannot_be_overwritten(spark, tmp_path):
    commit = Location(spark, f"{tmp_path}/1.json")
    commit.publish_text("first")
    with pytest.raises(FileExistsError):
        commit.publish_text("second")
    assert commit.read_text() == "first"


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    outer_path = create_scratch_folder(spark, "test")
    with scratch_scope():
        inner_path = create_scratch_folder(spark, "test")
    assert (
        Location(spark, outer_path).exists(),
        Location(spark, inner_path).exists(),
    ) == (True, False)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(9_000, True), (8_000, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, setting, monkeypatch, limit, is_broadcast
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", limit)
    lookup_df = materialise_lookup(
        spark.sql("SELECT 1L AS id, array(struct(repeat('x', 8000))) AS nested")
    )
    assert (
        "Broadcast" in get_executed_plan(spark.range(9).join(lookup_df, "id"))
    ) == is_broadcast
