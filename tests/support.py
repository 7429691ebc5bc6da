"""Helpers for building test tables and comparing results. All claims are synthetic."""

import json
import uuid
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from claimloom.schemas import RAW_COLUMNS, STAGED_SCHEMA

_INSTANT = pa.timestamp("us", "UTC")
_TEXT = pa.string()

SCHEMAS = {
    "feed_sources": pa.schema(
        dict.fromkeys(["source_name", "source_kind", "api_version", "base_url"], _TEXT)
    ),
    "feed_fetches": pa.schema(
        {"fetch_id": pa.int64(), "source_name": _TEXT, "started_at": _INSTANT}
    ),
    "feed_responses": pa.schema(
        {
            "fetch_id": pa.int64(),
            "page_no": pa.int32(),
            "fetched_at": _INSTANT,
            "http_status": pa.int32(),
            "body_text": _TEXT,
            "error_text": _TEXT,
        }
    ),
    "landed_files": pa.schema(
        {
            "file_id": pa.int64(),
            "object_key": _TEXT,
            "source_date": pa.date32(),
            "stored_at": _INSTANT,
            "body_text": _TEXT,
        }
    ),
    "claim_deliveries": pa.schema(
        {
            "delivery_id": pa.int64(),
            "source_name": _TEXT,
            "fetched_at": _INSTANT,
            "submitted_at": _INSTANT,
            **dict.fromkeys(["submission_status", *RAW_COLUMNS], _TEXT),
        }
    ),
    "staged_claims": to_arrow_schema(STAGED_SCHEMA),
    "rebilled_claims": to_arrow_schema(STAGED_SCHEMA),
    "processed_claims": to_arrow_schema(STAGED_SCHEMA).append(
        pa.field("source_date", pa.date32())
    ),
}


def at(hours: float = 0, micros: int = 0) -> datetime:
    """Return a timestamp offset from 2025-10-03 00:00 UTC. The session time zone has a DST change at hour 40.5."""
    return datetime(2025, 10, 3, tzinfo=UTC) + timedelta(
        hours=hours, microseconds=micros
    )


def day(offset: int = 0) -> date:
    return at(24 * offset).date()


def staged_row(
    claim_id: str, hours: float = 0, amount: str | None = "10", **overrides
) -> dict:
    return {
        "claim_submission_id": claim_id,
        "claim_type": "MEDICAL",
        "date_submitted": at(hours),
        "total_billed_amount_usd": amount and Decimal(amount),
        "network_status": "UNKNOWN",
        "_ingested_at": at(hours),
        "source_date": day(),
        **overrides,
    }


def file_row(file_id: int, body: str | list, hours: float = 0, **overrides) -> dict:
    """Build a landed file row. If `body` is a list of claims, wrap it in a JSON envelope."""
    body_text = (
        body
        if isinstance(body, str)
        else json.dumps({"provider": "HOUSE", "claims": body})
    )
    return {
        "file_id": file_id,
        "object_key": f"provider/HOUSE/2025/10/03/{file_id}.json",
        "source_date": day(),
        "stored_at": at(hours),
        "body_text": body_text,
        **overrides,
    }


def response_row(
    fetch_id: int, page_no: int, body: str | dict | None, **overrides
) -> dict:
    return {
        "fetch_id": fetch_id,
        "page_no": page_no,
        "fetched_at": at(1),
        "http_status": 200,
        "body_text": json.dumps(body) if isinstance(body, dict) else body,
        **overrides,
    }


def source_row(name: str, kind: str, api_version: str | None = None) -> dict:
    url = f"https://{name.lower()}.example/claims"
    return {
        "source_name": name,
        "source_kind": kind,
        "api_version": api_version,
        "base_url": url,
    }


def fetch_row(fetch_id: int, source_name: str, hours: float = 0) -> dict:
    return {"fetch_id": fetch_id, "source_name": source_name, "started_at": at(hours)}


def make_claims(count: int, prefix: str = "C") -> list[dict]:
    return [{"claim_submission_id": f"{prefix}{i}"} for i in range(count)]


def make_nested_claims_json(depth: int) -> str:
    """Return claims JSON with numbers that re-serialising would alter and one deeply nested unknown field."""
    nested_array = "[" * depth + "0.50" + "]" * depth
    return f'[{{"ClaimID":1.10, "diagnosis_codes":250.10,"z":1e400}}, {{"x": {nested_array}}}]'


def make_df(spark, table: str, records: list[dict]) -> DataFrame:
    """Create a DataFrame from records using the table's schema. Missing fields are null."""
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMAS[table]))


def append_rows(data_dir: Path | str, table: str, records: list[dict]) -> None:
    """Append records to a table as a new Parquet file, simulating newly arrived data."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(records, SCHEMAS[table])
    pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")


def read_table_rows(data_dir: Path | str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for several, with nulls first."""
    collected = [tuple(row.values()) for row in rows(df.select(*columns))]
    collected.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in collected] if len(columns) == 1 else collected


def group_by(records, key) -> dict:
    groups = defaultdict(list)
    for record in records:
        groups[key(record)].append(record)
    return groups


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_glob)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual_df: DataFrame, expected: list[dict] | pa.Table) -> None:
    """Assert that rows match by column name, ignoring row order but counting duplicates."""
    if isinstance(expected, pa.Table):
        assert actual_df.columns == expected.column_names
        expected = expected.to_pylist()
    actual_counts, expected_counts = (
        Counter(map(_to_comparable, records)) for records in (rows(actual_df), expected)
    )
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], [])


def _to_comparable(row: dict) -> tuple:
    def normalise_value(value):
        if isinstance(value, float):
            return round(value, 9)
        return tuple(value) if isinstance(value, list) else value

    return tuple((name, normalise_value(value)) for name, value in sorted(row.items()))
