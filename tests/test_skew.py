"""Test that operators return exact results and distribute work when keys are skewed."""

import random
import statistics
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from claimloom.operators import components, skew
from claimloom.operators.medians import compute_lower_medians
from claimloom.queries import deliveries, staging
from tests.support import assert_same_rows, get_executed_plan, group_by, run_sql, values


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_join_key_is_split(spark, setting, how):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.shuffle.partitions", "32")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(30_000).select(
        key.alias("key"), F.md5(F.hex("id")).alias("payload")
    )
    joined_df = skew.join_per_key(df, df.groupBy("key").count(), ["key"], how)
    assert len(joined_df.collect()) == (0 if how == "left_anti" else 30_000)
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (deliveries.resubmission_changes, deliveries.RESUBMISSION_CHANGES_SQL),
        (staging.claim_version_history, staging.CLAIM_VERSION_HISTORY_SQL),
    ],
    ids=["changes", "history"],
)
def test_hot_key_results_match_reference_sql(
    spark, data_dir, monkeypatch, setting, query, statement
):
    monkeypatch.setattr(skew, "CROWDED_KEY_ROWS", 5)
    # AQE would coalesce so few rows into one partition, leaving no partition boundaries to test.
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "23")
    assert_same_rows(query(spark, data_dir), run_sql(statement, data_dir))


def test_hot_key_is_processed_by_multiple_tasks(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "8")
    num_rows = skew.CROWDED_KEY_ROWS + 1

    def transform(df, add_neighbours):
        return add_neighbours(df, ["id"], F.col("id")).withColumn(
            "task", F.spark_partition_id()
        )

    result_df = skew.apply_with_neighbours(
        spark.range(num_rows).withColumn("key", F.lit("hot")), "key", transform
    )
    result = values(result_df, "position", "previous", "following", "task")
    padded_ids = [None, *range(num_rows), None]
    assert [row[:3] for row in result] == [
        (n + 1, padded_ids[n], padded_ids[n + 2]) for n in range(num_rows)
    ]
    assert len({row[3] for row in result}) > 2


def test_medians_are_exact(spark):
    rng = random.Random(3)
    records = [
        (group, Decimal(rng.randint(1, 10 ** rng.choice([1, 4, 4, 11]))) / 100)
        for group, size in enumerate([1, 2, 3, 4, 5, 50, 3000, 3001])
        for _ in range(size)
    ]
    df = spark.createDataFrame(records, "team int, amount decimal(12, 2)")
    assert values(
        compute_lower_medians(df, ["team"], "amount"), "team", "size", "median"
    ) == [
        (
            group,
            len(group_rows),
            statistics.median_low(amount for _, amount in group_rows),
        )
        for group, group_rows in group_by(records, lambda record: record[0]).items()
    ]


def test_connected_components_merge_long_chains_and_hubs_across_tasks(
    spark, monkeypatch, setting
):
    monkeypatch.setattr(components, "BATCHES_PER_BLOCK", 1)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    chain = random.Random(5).sample([f"c{i:03}" for i in range(120)], 120)
    edges = [(item, f"{a}-{b}") for a, b in pairwise(chain) for item in (a, b)]
    edges += [(f"h{i:03}", "hub") for i in range(200)]
    edges += [
        ("alone", None),
        ("apart", None),
        ("\U0001f600", "alone"),
        ("～", "alone"),
    ]
    components_df = components.group_linked_items(
        spark.createDataFrame(edges, "item string, link string")
    )
    summary_df = components_df.groupBy("group_id", "items", "links").count()
    assert values(summary_df, *summary_df.columns) == [
        ("alone", 1, 0, 1),
        ("apart", 1, 0, 1),
        ("c000", 120, 119, 120),
        ("h000", 200, 1, 200),
        ("～", 2, 1, 2),
    ]
