"""SparkSession creation and configuration."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

import claimloom

_SESSION_SETTINGS = {
    # Allow duplicate keys in JSON objects; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike the default INT96, this encoding has statistics, so time filters skip old files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep batches small: Python workers hold several at once, outside Spark-managed memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Optimise skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Even a small batch writes to many output partitions, so keep it parallel across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # There are no session-specific classes, and looking them up slows down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session without overriding any already set.

    The few Python helpers that run on executors are pickled by value, so the package only
    has to be installed on the driver.
    """
    for name, value in _SESSION_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    cloudpickle.register_pickle_by_value(claimloom)
    return spark


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark``, including file system options, and apply ``settings`` to the clone only."""
    cloned_session = spark.newSession()
    for name, value in (
        spark.conf.getAll | dict(settings)
    ).items() - cloned_session.conf.getAll.items():
        # Spark rejects changes to static configs, which all sessions share anyway.
        with suppress(AnalysisException):
            cloned_session.conf.set(name, value)
    return cloned_session


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("claimloom")
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )
