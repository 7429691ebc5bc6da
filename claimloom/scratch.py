"""Materialisation of intermediate results in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from claimloom.sources.locations import TemporaryFolder

# A lookup table is broadcast only if its estimated in-memory size is within this limit.
MAX_BROADCAST_BYTES = 32 * 1024**2
_HASH_ENTRY_BYTES = 32

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with tasks in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def create_temporary_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create a folder accessible to all executors. It is deleted when the application exits."""
    return TemporaryFolder(spark, _get_scratch_root(spark), purpose)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder, register it with any enclosing ``scratch_scope`` and return its path."""
    folder = create_temporary_folder(spark, purpose)
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit. Intended for long-running jobs."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.discard()


def materialise(rows: DataFrame, **storage: str) -> DataFrame:
    """Compute ``rows`` once, write them to shared storage and read them back.

    Unlike caching, this survives executor loss, truncates the plan's lineage and allows column
    pruning for each reader. The format defaults to Parquet; use ``storage`` to pass another
    ``format`` and its options.
    """
    return _write_and_read_back(
        rows, create_scratch_folder(rows.sparkSession, "step"), storage
    )


@contextmanager
def materialised_for_now(rows: DataFrame, **storage: str) -> Iterator[DataFrame]:
    """Like ``materialise``, but delete the data when the block exits. Intended for large results."""
    folder = create_temporary_folder(rows.sparkSession, "step")
    try:
        yield _write_and_read_back(rows, folder.path, storage)
    finally:
        folder.discard()


def materialise_lookup(rows: DataFrame) -> DataFrame:
    """Materialise the lookup side of a join and add a broadcast hint if it is small enough.

    Spark would only learn the size after shuffling the other side too, which is expensive when
    that side has large text columns. A larger table falls back to a regular shuffle join.
    """
    materialised_df, is_broadcastable = materialise_with_size_check(rows)
    return F.broadcast(materialised_df) if is_broadcastable else materialised_df


def materialise_with_size_check(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialised ``rows`` and whether they are small enough to broadcast."""
    observation = Observation()
    column_sizes = (
        _estimate_size_bytes(rows[field.name], field.dataType) for field in rows.schema
    )
    total_bytes = F.sum(sum(column_sizes, _HASH_ENTRY_BYTES)).alias("bytes")
    materialised_df = materialise(rows.observe(observation, total_bytes))
    return materialised_df, (observation.get["bytes"] or 0) <= MAX_BROADCAST_BYTES


def _write_and_read_back(
    rows: DataFrame, folder: str, storage: dict[str, str]
) -> DataFrame:
    storage = {"path": f"{folder}/rows", "format": "parquet", **storage}
    rows.write.save(**storage)
    return rows.sparkSession.read.load(schema=rows.schema, **storage)


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    match kind:
        case StringType() | BinaryType():
            content_bytes = F.octet_length(value)
        case StructType():
            content_bytes = sum(
                (
                    _estimate_size_bytes(value[field.name], field.dataType)
                    for field in kind
                ),
                8,
            )
        case ArrayType(elementType=element_type):
            header_bytes = F.lit(16).cast("long")
            content_bytes = F.aggregate(
                value,
                header_bytes,
                lambda acc, x: acc + _estimate_size_bytes(x, element_type),
            )
        case _:
            return F.lit(8)
    return F.coalesce(content_bytes, F.lit(0)) + 8


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="claimloom-"))
    return context.getCheckpointDir()
