"""Queries that train models on historical data and apply them to later data."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from claimloom.models.amounts import predict_amounts, fit_amount_model
from claimloom.models.claim_types import fit_type_model, predict_claim_types
from claimloom.models.volumes import forecast_volumes
from claimloom.operators.versions import get_latest_claims
from claimloom.sources.datasets import Dataset

FORECAST_START = datetime(2025, 10, 2, tzinfo=UTC)
FORECAST_RUNS = 24


def claim_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each processed claim's type with a model trained on the staged claims."""
    dataset = Dataset(spark, data_dir)
    model = fit_type_model(get_latest_claims(dataset.staged()))
    return predict_claim_types(get_latest_claims(dataset.processed()), model)


def billed_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each processed claim's billed amount with a model trained on the staged claims."""
    dataset = Dataset(spark, data_dir)
    model = fit_amount_model(get_latest_claims(dataset.staged()))
    return predict_amounts(get_latest_claims(dataset.processed()), model)


def feed_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual delivery counts per source for four days of runs."""
    return forecast_volumes(
        Dataset(spark, data_dir).deliveries(), FORECAST_START, FORECAST_RUNS
    )
