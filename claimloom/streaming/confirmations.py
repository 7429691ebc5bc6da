"""Match the delivery and staging streams to confirm that deliveries were staged on time.

A stream-stream join would pair every delivery of a placeholder id with every staged row of that
id, and without a watermark would keep both streams in the state store indefinitely. Instead, both
sides are logged to a table, and each batch reruns an as-of join for the affected ids and times.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.times import add_hours, floor_hours
from claimloom.operators.normalise import filter_claims_with_id
from claimloom.operators.skew import join_per_key
from claimloom.schemas import CLAIM_ID, TARGET_LAG_SECONDS
from claimloom.sources.table import LoadId, Table
from claimloom.streaming.runner import StreamJob

CONFIRMATION_HOURS = TARGET_LAG_SECONDS // 3600

_JOIN_KEY = (CLAIM_ID, "source_name")


def confirm_staging(
    deliveries: DataFrame, staged: DataFrame, folder: str, checkpoint: str
) -> StreamJob:
    """Maintain each delivery's earliest on-time staging timestamp, matched by claim and source."""

    def confirm_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        spark = batch_df.sparkSession
        event_log = Table(spark, f"{checkpoint}/events")
        if event_log.has_applied(load_id):
            return
        events_df = (
            batch_df.unionByName(_filter_to_batch_range(event_log.read(), batch_df))
            if event_log.version
            else batch_df
        )
        Table(spark, folder, key=["delivery_id"]).upsert(
            _match_confirmations(events_df), load_id
        )
        event_log.append(batch_df, load_id)

    return StreamJob(_union_as_events(deliveries, staged), checkpoint, confirm_batch)


def _union_as_events(deliveries: DataFrame, staged: DataFrame) -> DataFrame:
    """Union both inputs into one event stream, in which staged rows have a null ``delivery_id``."""
    delivery_events_df = filter_claims_with_id(deliveries).select(
        *_JOIN_KEY, F.col("fetched_at").alias("at"), "delivery_id"
    )
    staged_events_df = staged.filter(F.col("source_system").isNotNull()).select(
        CLAIM_ID,
        F.col("source_system").alias("source_name"),
        F.col("_ingested_at").alias("at"),
    )
    return delivery_events_df.unionByName(staged_events_df, allowMissingColumns=True)


def _filter_to_batch_range(event_log_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the logged deliveries that the batch may confirm, and the candidate staged rows.

    The time filter cannot cause a wrong match: a delivery in the range sees all staged rows from
    its own timestamp to the end of the range, so the first of them is its earliest match.
    """
    min_micros, max_micros = batch_df.agg(
        F.unix_micros(F.min("at")), F.unix_micros(F.max("at"))
    ).first()
    in_range = F.col("at").between(
        add_hours(
            F.timestamp_micros(F.lit(min_micros).cast("long")), -CONFIRMATION_HOURS
        ),
        add_hours(
            F.timestamp_micros(F.lit(max_micros).cast("long")), CONFIRMATION_HOURS
        ),
    )
    batch_keys_df = batch_df.select(*_JOIN_KEY).distinct()
    return join_per_key(
        event_log_df.filter(in_range), batch_keys_df, _JOIN_KEY, "left_semi"
    )


def _match_confirmations(events_df: DataFrame) -> DataFrame:
    """Match each delivery to the first staged row at or after it, without a many-to-many join.

    The window runs over distinct timestamps, partitioned into time buckets of
    ``CONFIRMATION_HOURS``. Each staged row is also replicated into the preceding bucket.
    """
    event_time = F.col("at")
    is_staged = F.col("is_staged")
    bucket = floor_hours(event_time, CONFIRMATION_HOURS)
    staged_buckets = F.when(
        is_staged, F.array(bucket, add_hours(bucket, -CONFIRMATION_HOURS))
    )
    lookahead_window = Window.partitionBy(*_JOIN_KEY, "slot").orderBy(event_time.desc())
    matches_df = (
        events_df.select(
            *_JOIN_KEY, event_time, F.col("delivery_id").isNull().alias("is_staged")
        )
        .distinct()
        .withColumn("slot", F.explode(staged_buckets.otherwise(F.array(bucket))))
        .withColumn(
            "staged_at", F.min(F.when(is_staged, event_time)).over(lookahead_window)
        )
        .filter(
            ~is_staged
            & (F.col("staged_at") <= add_hours(event_time, CONFIRMATION_HOURS))
        )
        .select(*_JOIN_KEY, event_time, "staged_at")
    )
    deliveries_df = events_df.filter(F.col("delivery_id").isNotNull())
    return join_per_key(deliveries_df, matches_df, [*_JOIN_KEY, "at"]).select(
        "delivery_id", *_JOIN_KEY, event_time.alias("fetched_at"), "staged_at"
    )
