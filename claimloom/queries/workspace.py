"""Scratch zones seeded from the recorded tables, for queries that run a job against them."""

import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from claimloom.scratch import is_local_mode, create_scratch_folder
from claimloom.sources.raw_zone import RawZone
from claimloom.sources.warehouse import Warehouse
from claimloom.sources.zones import Zones, processed_zone, get_staging_table

WAREHOUSE_URL_SETTING = "spark.claimloom.warehouse.url"
WAREHOUSE_TEXT_TYPE_SETTING = "spark.claimloom.warehouse.textType"


def create_scratch_zones(
    spark: SparkSession,
    files: DataFrame | None = None,
    processed: DataFrame | None = None,
    staged: DataFrame | None = None,
) -> Zones:
    """Create empty scratch zones and seed them with unmodified copies of any given DataFrames."""
    zones = Zones.under(create_scratch_folder(spark, "zones"))
    if files is not None:
        RawZone(spark, zones.raw).restore(files, "recorded")
    if processed is not None:
        processed_zone(spark, zones.processed).append(processed)
    if staged is not None:
        get_staging_table(spark, zones.staging).append(staged)
    return zones


def get_scratch_warehouse(spark: SparkSession) -> tuple[Warehouse, str]:
    """Return the warehouse configured on the session and a unique name for a new table.

    In local mode, an unset URL falls back to an embedded Derby database private to the session.
    """
    url = spark.conf.get(WAREHOUSE_URL_SETTING, None)
    if url is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {WAREHOUSE_URL_SETTING} to a database that executors reach."
            )
        warehouse_dir = urlparse(create_scratch_folder(spark, "warehouse")).path
        url = f"jdbc:derby:{warehouse_dir}/database;create=true"
    text_type = spark.conf.get(WAREHOUSE_TEXT_TYPE_SETTING, Warehouse.text_type)
    return Warehouse(url, text_type=text_type), f"claims_{uuid.uuid4().hex[:12]}"
