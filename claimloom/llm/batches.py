"""Helpers for vectorised text processing in Spark tasks, using chunks of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from claimloom.session import configure_session

# Intermediate arrays are many times larger than the text; this chunk size keeps them in CPU cache.
PIECE_BYTES = 1 << 19
_BYTES_PER_ROW = 256


def map_text_batches(
    rows: DataFrame,
    batch_fn: Callable[[pa.Array], Sequence],
    result_ddl: str,
    text: str = "text",
) -> DataFrame:
    """Replace the ``text`` column with the columns that ``batch_fn`` computes from it.

    ``batch_fn`` receives complete texts, with nulls replaced by empty strings, and returns one
    array or list per column in the DDL string ``result_ddl``. Does not trigger a shuffle.
    """
    configure_session(rows.sparkSession)
    new_fields = StructType.fromDDL(result_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in new_fields]
    schema = StructType([*rows.drop(text).schema, *new_fields])
    column_names = schema.names

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, text):
            results = batch_fn(chunk[text].fill_null(""))
            new_columns = [
                pa.array(column, dtype)
                for column, dtype in zip(results, arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*chunk.drop_columns(text).columns, *new_columns], names=column_names
            )

    return rows.mapInArrow(process_batches, schema.toNullable())


def split_batches(
    batches: Iterable[pa.RecordBatch], text: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``PIECE_BYTES`` plus at most one row."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[text]).fill_null(0).to_numpy().astype(np.int64)
        )
        row_sizes += _BYTES_PER_ROW
        starts = find_run_starts((np.cumsum(row_sizes) - row_sizes) // PIECE_BYTES)
        for start, length in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, length)


def share[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a value of bounded size and return a getter that unpickles it once per worker."""
    broadcast = configure_session(spark).sparkContext.broadcast(
        {"packed": cloudpickle.dumps(value)}
    )

    def get_value():
        if "value" not in broadcast.value:
            broadcast.value["value"] = pickle.loads(broadcast.value.pop("packed"))
        return broadcast.value["value"]

    return get_value


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array, reinterpreting uint64 as int64 as Spark has no unsigned types."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), signed)
