"""Forecast the number of claims each source will deliver per run.

The model is multiplicative: a per-source baseline, daily and weekly seasonality shared by all
sources, and source-specific seasonality, such as a weekly resend. The factors are fitted
sequentially to the counts per source and run, a table whose size is independent of the number
of claims.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.times import (
    RUN_INTERVAL_HOURS,
    add_hours,
    scheduled_run,
    to_utc_ntz,
)
from claimloom.operators.volumes import count_deliveries_per_run

# Each factor's grouping keys and prior, a pseudo-count of deliveries that shrinks it towards 1.
# Finer-grained factors get stronger priors to avoid overfitting small sources. The shared weekly
# seasonality is refitted after source-specific weekday effects have been removed.
FACTORS = (
    (("source_name",), 0),
    (("hour",), 5),
    (("weekday", "hour"), 10),
    (("source_name", "weekday"), 60),
    (("weekday", "hour"), 10),
    (("source_name", "hour"), 120),
)


def forecast_volumes(deliveries: DataFrame, start: datetime, runs: int) -> DataFrame:
    """Return the ``forecast`` and actual count so far for ``runs`` runs from the one at ``start``.

    The model is fitted only to deliveries before that run, and only their sources are forecast.
    """
    first_run = scheduled_run(F.lit(start))
    is_past = F.col("run_at") < first_run
    forecast = F.col("forecast")
    volumes = count_deliveries_per_run(
        deliveries, add_hours(first_run, (runs - 1) * RUN_INTERVAL_HOURS)
    ).withColumns(
        {
            "hour": F.hour(to_utc_ntz("run_at")),
            "weekday": F.weekday(to_utc_ntz("run_at")),
            "observed": F.when(is_past, F.col("deliveries")).otherwise(0),
            "forecast": F.lit(1.0),
        }
    )
    historical_total = F.sum("observed").over(Window.partitionBy("source_name"))
    volumes = volumes.withColumn("history", historical_total).filter(
        F.col("history") > 0
    )
    for factor_keys, prior in FACTORS:
        window = Window.partitionBy(*factor_keys)
        observed = F.sum("observed").over(window) + prior
        expected = F.sum(F.when(is_past, forecast).otherwise(0)).over(window) + prior
        volumes = volumes.withColumn("forecast", forecast * observed / expected)
    return volumes.filter(~is_past).select(
        "source_name", "run_at", "deliveries", "forecast"
    )
