"""Approximate counts and quantiles. Tests check error bounds, so there is no reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.versions import get_latest_claims
from claimloom.plans.summaries import store_daily_sketches
from claimloom.reports import estimates as reports
from claimloom.scratch import create_scratch_folder
from claimloom.sources.datasets import Dataset


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct claims, members and providers per source and day."""
    return reports.estimate_daily_distinct_counts(Dataset(spark, data_dir).deliveries())


def rolling_distinct_claims_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate weekly and cumulative distinct claims."""
    deliveries_df = Dataset(spark, data_dir).deliveries()
    sketches_df = store_daily_sketches(
        deliveries_df, create_scratch_folder(spark, "sketches")
    )
    return reports.estimate_rolling_distinct_claims(sketches_df)


def lag_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency from submission to fetch, per source and day."""
    return reports.estimate_lag_percentiles(Dataset(spark, data_dir).deliveries())


def billed_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate billed amount percentiles of current claims per claim type and network status."""
    return reports.estimate_amount_percentiles(
        get_latest_claims(Dataset(spark, data_dir).staged())
    )


def heavy_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the claim ids, providers and members that appear in at least 1% of all deliveries."""
    return reports.find_heavy_hitters(Dataset(spark, data_dir).deliveries())
