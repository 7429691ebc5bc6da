"""Dry-run reports on how loading a batch would change staging and the current claims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.skew import join_per_key
from claimloom.operators.versions import (
    high_water_mark,
    get_latest_claims,
    filter_after_watermark,
)
from claimloom.schemas import AMOUNT, CLAIM_ID, CONTENT_COLUMNS


def compute_upsert_effects(staged_claims: DataFrame, batch: DataFrame) -> DataFrame:
    """Count rows an upsert would insert and delete per batch id, flagging overwrites of newer data."""

    def aggregate_by_id(
        df: DataFrame, count_alias: str, latest_alias: str
    ) -> DataFrame:
        return df.groupBy(CLAIM_ID).agg(
            F.count("*").alias(count_alias), F.max("_ingested_at").alias(latest_alias)
        )

    is_staged = F.col("staged_newest").isNotNull()
    return (
        aggregate_by_id(batch, "rows_inserted", "batch_newest")
        .join(
            aggregate_by_id(staged_claims, "rows_deleted", "staged_newest"),
            CLAIM_ID,
            "left",
        )
        .select(
            CLAIM_ID,
            F.when(is_staged, "replace").otherwise("insert").alias("load_action"),
            "rows_inserted",
            F.zeroifnull("rows_deleted").alias("rows_deleted"),
            "batch_newest",
            "staged_newest",
            (is_staged & (F.col("batch_newest") < F.col("staged_newest"))).alias(
                "goes_back"
            ),
        )
    )


def find_missed_by_high_water_mark(
    staged_claims: DataFrame, batch: DataFrame
) -> DataFrame:
    """Return ids a refresh leaves missing or stale because they have no row above the high-water mark."""
    is_missing = F.col("staged_newest").isNull()
    return (
        compute_upsert_effects(staged_claims, batch)
        .withColumn("high_water_mark", high_water_mark(staged_claims).scalar())
        .filter(F.col("batch_newest") <= F.col("high_water_mark"))
        .filter(is_missing | (F.col("staged_newest") < F.col("batch_newest")))
        .select(
            CLAIM_ID,
            F.when(is_missing, "missing").otherwise("stale").alias("problem"),
            "batch_newest",
            F.col("staged_newest").alias("model_newest"),
            "high_water_mark",
        )
    )


def compute_refresh_changes(staged_claims: DataFrame, batch: DataFrame) -> DataFrame:
    """Return an incremental refresh's change set, with each claim's change type and changed columns."""
    incremental_rows = filter_after_watermark(batch, staged_claims)
    existing_rows = join_per_key(
        staged_claims,
        incremental_rows.select(CLAIM_ID).distinct(),
        [CLAIM_ID],
        "left_semi",
    )
    content = F.struct(*CONTENT_COLUMNS)
    old = F.col("old")
    new = F.col("new")
    changed_columns = F.col("changed_columns")
    changed_names = (
        F.when(~old[name].eqNullSafe(new[name]), name) for name in CONTENT_COLUMNS
    )
    change_kind = (
        F.when(old.isNull(), "insert")
        .when(changed_columns == "", "unchanged")
        .otherwise("update")
    )
    return (
        get_latest_claims(incremental_rows)
        .select(CLAIM_ID, "_ingested_at", content.alias("new"))
        .join(
            get_latest_claims(existing_rows).select(CLAIM_ID, content.alias("old")),
            CLAIM_ID,
            "left",
        )
        .withColumn(
            "changed_columns", F.when(old.isNotNull(), F.concat_ws(",", *changed_names))
        )
        .select(
            CLAIM_ID,
            change_kind.alias("change_kind"),
            changed_columns,
            old[AMOUNT].alias("old_amount"),
            new[AMOUNT].alias("new_amount"),
            "_ingested_at",
        )
    )
