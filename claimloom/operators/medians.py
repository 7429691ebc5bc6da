"""Compute exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_lower_medians(
    df: DataFrame, group_cols: Sequence[str], amount_col: str
) -> DataFrame:
    """Return each group's ``size`` and ``median``, the amount at position ceil(size / 2).

    ``amount_col`` must hold positive monetary amounts and ``group_cols`` must be non-null. Uses
    two histograms instead of sorting the rows: one by bucket, to locate the median's bucket, then
    one by value within it. The bucket is the square root of the amount in cents, so with ten
    integer digits no window partition exceeds two million rows, regardless of group size.
    """
    value_counts = (
        df.groupBy(*group_cols, amount_col)
        .agg(F.count("*").alias("rows"))
        .withColumn("band", F.floor(F.sqrt(F.col(amount_col) * 100)))
    )
    bucket_counts = (
        value_counts.groupBy(*group_cols, "band")
        .agg(F.sum("rows").alias("rows"))
        .withColumn("size", F.sum("rows").over(Window.partitionBy(*group_cols)))
        .withColumn("position", F.shiftright(F.col("size") + 1, 1))
    )
    median_buckets = _find_bucket_at_position(bucket_counts, group_cols, "band").drop(
        "rows"
    )
    medians = _find_bucket_at_position(
        value_counts.join(median_buckets, [*group_cols, "band"]), group_cols, amount_col
    )
    return medians.select(*group_cols, "size", F.col(amount_col).alias("median"))


def _find_bucket_at_position(
    histogram: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Return each group's bucket containing ``position``, with the position relative to it."""
    preceding_count = F.sum("rows").over(
        Window.partitionBy(*group_cols).orderBy(order_col)
    ) - F.col("rows")
    return histogram.withColumn("position", F.col("position") - preceding_count).filter(
        F.col("position").between(1, F.col("rows"))
    )
