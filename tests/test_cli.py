"""End-to-end tests for the CLI. All claims are synthetic."""

import json
import uuid

import pytest

from claimloom import cli
from tests.support import append_rows, fetch_row, response_row, source_row


@pytest.fixture
def call(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(command: str) -> dict:
        zone_args = (
            [] if command.startswith("query") else ["--zones", f"{tmp_path}/zones"]
        )
        cli.main([*command.split(), *zone_args])
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_cli


def test_run_poll_and_query_commands(spark, call, tmp_path):
    append_rows(tmp_path, "feed_sources", [source_row("HOUSE", "provider")])
    append_rows(tmp_path, "feed_fetches", [fetch_row(1, "HOUSE")])
    append_rows(
        tmp_path, "feed_responses", [response_row(1, 1, {"data": [{"ClaimID": "A"}]})]
    )
    assert call(f"run --data {tmp_path} --run-id 1")["rows_loaded"] == 1

    # There is no secret for the source, so the fetch fails before any request is sent.
    registry_args = f"--registry {tmp_path}/feed_sources.parquet --secrets {tmp_path}"
    poll_summary = call(f"poll {registry_args} --run-time 2025-10-03T04:00")
    assert (poll_summary["failed_fetches"], poll_summary["rows_loaded"]) == (1, 0)

    call(f"query landing_manifest --data {tmp_path} --output {tmp_path}/manifest")
    assert spark.read.parquet(f"{tmp_path}/manifest").count() == 1
