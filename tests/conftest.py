"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from claimloom.session import build_session
from claimloom.sources.locations import Location
from claimloom.sources.parquet import DatePartitionedTable
from tests.awkward import write_edge_case_dataset

# Test jobs are too short to benefit from the optimising (C2) JIT compiler.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session in a time zone far from UTC, to catch time-zone-dependent results."""
    derby_log = tmp_path_factory.mktemp("derby") / "derby.log"
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{_JVM_OPTIONS} -Dderby.stream.error.file={derby_log}",
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(sample_data, tmp_path_factory) -> str:
    """A directory containing the smallest sample tables plus edge-case rows."""
    output_dir = tmp_path_factory.mktemp("data")
    write_edge_case_dataset(sample_data / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def setting(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def crash_before_commit(monkeypatch):
    """Inject a failure into the next write to a table or zone, after its rows are written."""
    original_publish = Location.publish_text
    original_append = DatePartitionedTable.append

    def restore_and_raise() -> None:
        monkeypatch.setattr(Location, "publish_text", original_publish)
        monkeypatch.setattr(DatePartitionedTable, "append", original_append)
        raise ConnectionError("lost")

    def inject_failure(name: str) -> None:
        def failing_publish(location: Location, text: str) -> None:
            if f"/{name}/" in location.path:
                restore_and_raise()
            original_publish(location, text)

        def failing_append(table: DatePartitionedTable, df) -> int:
            count = original_append(table, df)
            if table.path.endswith(f"/{name}"):
                restore_and_raise()
            return count

        monkeypatch.setattr(Location, "publish_text", failing_publish)
        monkeypatch.setattr(DatePartitionedTable, "append", failing_append)

    return inject_failure
