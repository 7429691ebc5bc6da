"""Skew-tolerant joins and window operations.

Hot keys are common in claim data because of placeholder ids, large providers and excessive resends.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.scratch import materialise

# Keys with more rows than this are treated as hot and split across tasks for ordered scans.
CROWDED_KEY_ROWS = 20_000

type AddNeighbours = Callable[[DataFrame, Sequence[str], Column], DataFrame]


def join_per_key(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, using null-safe equality.

    Spark broadcasts ``lookup`` if its runtime size allows, and otherwise splits skewed
    partitions. The skew join optimisation requires both sides to come directly from a shuffle.
    With plain equality, a side that was just aggregated on the key would skip that shuffle,
    leaving each hot key in one task. Null-safe equality hashes differently, which prevents that.
    """
    key_aliases = {name: f"_per_key_{name}" for name in key}
    join_condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def apply_with_neighbours(
    rows: DataFrame, key: str, job: Callable[[DataFrame, AddNeighbours], DataFrame]
) -> DataFrame:
    """Run a ``job`` that compares each row with its adjacent rows within a non-null ``key``.

    ``job(rows, add_neighbours)`` receives all rows for a subset of the keys. Its second argument
    is called as ``add_neighbours(rows, order, value)``, where ``order`` is unique within a key
    and ``value`` is never null. That adds a one-based ``position`` and the lag and lead of
    ``value`` as ``previous`` and ``following``, null for a key's first and last row respectively.

    Regular keys are shuffled once for all of the job's steps and use a window. Hot keys are
    range-partitioned by the sort order across tasks, and only the partition boundary rows are
    exchanged. Both paths produce the same result.
    """
    add_by_window = partial(_add_neighbours_by_window, key)
    add_by_slice = partial(_add_neighbours_by_slice, key)
    hot_keys = materialise(
        rows.groupBy(key).count().filter(F.col("count") > CROWDED_KEY_ROWS).select(key)
    )
    if hot_keys.isEmpty():
        return job(rows.repartition(key), add_by_window)
    regular_result = job(
        join_per_key(rows, hot_keys, [key], "left_anti").repartition(key), add_by_window
    )
    return regular_result.unionByName(
        job(join_per_key(rows, hot_keys, [key], "left_semi"), add_by_slice)
    )


def _add_neighbours_by_window(
    key: str, rows: DataFrame, order: Sequence[str], value: Column
) -> DataFrame:
    window = Window.partitionBy(key).orderBy(*order)
    return rows.withColumns(
        {
            "position": F.row_number().over(window).cast("long"),
            "previous": F.lag(value).over(window),
            "following": F.lead(value).over(window),
        }
    )


def _add_neighbours_by_slice(
    key: str, rows: DataFrame, order: Sequence[str], value: Column
) -> DataFrame:
    # Range bounds differ between evaluations, so materialise to keep the partition ids stable.
    partitioned_rows = materialise(
        rows.repartitionByRange(key, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    sortable_value = F.struct(*order, value.alias("_value"))
    key_window = Window.partitionBy(key).orderBy("_slice")
    boundaries = (
        partitioned_rows.groupBy(key, "_slice")
        .agg(
            F.count("*").alias("size"),
            F.min(sortable_value).alias("head"),
            F.max(sortable_value).alias("tail"),
        )
        .select(
            key,
            "_slice",
            (F.sum("size").over(key_window) - F.col("size")).alias("_offset"),
            F.lag("tail._value").over(key_window).alias("_before"),
            F.lead("head._value").over(key_window).alias("_after"),
        )
    )
    slice_window = Window.partitionBy(key, "_slice").orderBy(*order)
    return (
        join_per_key(partitioned_rows, boundaries, [key, "_slice"], "left")
        .withColumns(
            {
                "position": F.col("_offset") + F.row_number().over(slice_window),
                "previous": F.coalesce(F.lag(value).over(slice_window), "_before"),
                "following": F.coalesce(F.lead(value).over(slice_window), "_after"),
            }
        )
        .drop("_slice", "_offset", "_before", "_after")
    )
