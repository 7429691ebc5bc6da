"""Incrementally maintain current claims and their totals from a stream of staged rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.fields import billed_total
from claimloom.operators.versions import cast_to_staging_schema, current_rows
from claimloom.schemas import AMOUNT, MONEY_TOTAL_TYPE
from claimloom.scratch import materialise
from claimloom.sources.table import LoadId, Table
from claimloom.sources.zones import get_current_table
from claimloom.streaming.runner import StreamJob

_TOTALS_KEY = ("source_system", "claim_type")


def merge_stream(rows: DataFrame, current_folder: str, checkpoint: str) -> StreamJob:
    """Upsert incoming rows into the current-claims table.

    There is no high-water mark. Each incoming row is compared with the stored row for its id, so
    a late-arriving row is applied if it is the latest version, and a replayed row is a no-op.
    """

    def merge_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        current_table = get_current_table(batch_df.sparkSession, current_folder)
        current_table.upsert(
            _merge_latest_records(batch_df, current_table.read_matching(batch_df)),
            load_id,
        )

    return StreamJob(cast_to_staging_schema(rows), checkpoint, merge_batch)


def totals_stream(rows: DataFrame, totals_folder: str, checkpoint: str) -> StreamJob:
    """Maintain the count and billed total of current claims per source and claim type.

    Each batch retracts the stored rows for its ids and adds their latest versions, so the totals
    are never recomputed from the full table.
    """

    def update_totals(batch_df: DataFrame, load_id: LoadId) -> None:
        spark = batch_df.sparkSession
        current_table = get_current_table(spark, f"{checkpoint}/current_claims")
        if current_table.has_applied(load_id):
            return
        existing_df = (
            materialise(current_table.read_matching(batch_df))
            if current_table.version
            else current_table.read()
        )
        latest_df = materialise(_merge_latest_records(batch_df, existing_df))
        deltas_df = _to_signed_deltas(latest_df, +1).unionByName(
            _to_signed_deltas(existing_df, -1)
        )
        totals_table = Table(spark, totals_folder, schema=deltas_df.schema)
        # Commit totals first: if the batch fails between the writes, its replay skips this one.
        totals_table.overwrite(
            _sum_deltas(totals_table.read().unionByName(deltas_df)), load_id
        )
        current_table.upsert(latest_df, load_id)

    return StreamJob(cast_to_staging_schema(rows), checkpoint, update_totals)


def _merge_latest_records(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    return current_rows(batch_df.unionByName(existing_df, allowMissingColumns=True))


def _to_signed_deltas(claims_df: DataFrame, sign: int) -> DataFrame:
    return claims_df.select(
        *_TOTALS_KEY,
        F.lit(sign).cast("long").alias("claims"),
        (F.col(AMOUNT) * sign).cast(MONEY_TOTAL_TYPE).alias("billed_total"),
    )


def _sum_deltas(deltas_df: DataFrame) -> DataFrame:
    return (
        deltas_df.groupBy(*_TOTALS_KEY)
        .agg(
            F.sum("claims").alias("claims"),
            billed_total("billed_total").alias("billed_total"),
        )
        .filter(F.col("claims") > 0)
    )
