"""Helpers for running streaming queries and writing their output to tables."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from claimloom.scratch import scratch_scope
from claimloom.sources.table import LoadId, Table

# Monitor state is only a few rows per source and hour, and its input is pre-aggregated per task.
DEFAULT_STATE_PARTITIONS = 8


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its checkpoint location and micro-batch handler.

    ``handle`` receives a micro-batch and a load id that is stable across replays of that batch.
    """

    stream: DataFrame
    checkpoint: str
    handle: Callable[[DataFrame, LoadId], None]

    def run_available(self) -> None:
        """Process all available data, then stop. The next run resumes from the checkpoint."""
        self.start(availableNow=True).awaitTermination()

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background with a trigger, e.g. ``processingTime="5 minutes"``."""
        return (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._handle_batch)
            .trigger(**trigger)
            .start()
        )

    def _handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query id is per checkpoint, so a new checkpoint's batches aren't mistaken for replays.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            self.handle(batch_df, LoadId(f"stream-{query_id}", batch_id))


def create_aggregate_upsert_job(
    aggregate_df: DataFrame,
    key_columns: Sequence[str],
    folder: str,
    checkpoint: str,
    state_partitions: int,
) -> StreamJob:
    """Create a job that upserts the changed groups of a small streaming aggregate into a table.

    Replays are idempotent because they rewrite the same totals. The number of
    ``state_partitions`` is fixed when the checkpoint is first created.
    """

    def upsert_batch(updates_df: DataFrame, _: LoadId) -> None:
        Table(updates_df.sparkSession, folder, key_columns).upsert(updates_df)

    return StreamJob(
        _with_isolated_session(aggregate_df, state_partitions), checkpoint, upsert_batch
    )


def _with_isolated_session(stream_df: DataFrame, shuffle_partitions: int) -> DataFrame:
    """Bind the stream to a copy of its session with its own shuffle partition count.

    Spark keeps one state store per shuffle partition.
    """
    shared_session = stream_df.sparkSession
    isolated_session = shared_session.newSession()
    view_name = f"stream_{uuid.uuid4().hex}"
    for name, value in shared_session.conf.getAll.items():
        if isolated_session.conf.isModifiable(name):
            isolated_session.conf.set(name, value)
    isolated_session.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
    stream_df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{shared_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        shared_session.catalog.dropGlobalTempView(view_name)
