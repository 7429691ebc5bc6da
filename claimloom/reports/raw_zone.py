"""Raw zone audit reports. Each takes the files DataFrame described in ``claimloom.operators.envelopes``.

File contents are parsed in the task that reads them and are never shuffled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.json_text import repair_truncated_json
from claimloom.operators.envelopes import (
    is_late_file,
    missing_id_count,
    parse_envelopes,
    with_claim_ids,
)
from claimloom.operators.json_objects import get_body_member, with_json_body
from claimloom.operators.normalise import normalise_files
from claimloom.operators.skew import join_per_key
from claimloom.schemas import ARRIVAL_ORDER, CLAIM_COLUMNS, CLAIM_ID
from claimloom.scratch import materialise


def find_envelope_problems(files_df: DataFrame) -> DataFrame:
    """Return one row per file and failed envelope check. Duplicates are detected by SHA-256."""
    envelope = F.col("envelope")
    provider = envelope["provider"]
    hospital = envelope["hospital"]
    declared_count = envelope["record_count"]
    claim_count = F.zeroifnull(F.array_size(envelope["claims"]))
    content_checks = {
        "no_source": provider.isNull() & hospital.isNull(),
        "two_sources": provider.isNotNull() & hospital.isNotNull(),
        "no_fetch_time": envelope["fetched_at"].isNull(),
        "no_claims": claim_count == 0,
        "count_mismatch": declared_count.isNotNull()
        & ~declared_count.try_cast("double").eqNullSafe(claim_count),
    }
    checks = {"unreadable": envelope.isNull(), "late": is_late_file()}
    checks |= {
        problem: envelope.isNotNull() & condition
        for problem, condition in content_checks.items()
    }
    checked_df = materialise(
        parse_envelopes(files_df, [CLAIM_ID]).select(
            "file_id",
            "object_key",
            "source_date",
            F.unhex(F.sha2("body_text", 256)).alias("digest"),
            *(condition.alias(problem) for problem, condition in checks.items()),
        )
    )
    duplicate_groups_df = (
        checked_df.groupBy("digest")
        .agg(F.min("file_id").alias("original_id"), F.count("*").alias("files"))
        .filter(F.col("files") > 1)
    )
    problems = F.array(
        *(F.when(F.col(problem), problem) for problem in (*checks, "copy"))
    )
    return (
        join_per_key(checked_df, duplicate_groups_df, ["digest"], "left")
        .withColumn("copy", F.col("file_id") > F.col("original_id"))
        .withColumn("problem", F.explode(F.array_compact(problems)))
        .select("file_id", "problem", "object_key", "source_date")
    )


def recover_truncated_file_claims(files_df: DataFrame) -> DataFrame:
    """Recover the complete claims from truncated files and normalise them for a manual load.

    Normalisation skips a truncated file entirely, even though only its last claim is corrupt.
    """
    unreadable_df = parse_envelopes(files_df, [CLAIM_ID]).filter(
        F.col("envelope").isNull()
    )
    repaired_df = unreadable_df.drop("envelope").withColumn(
        "body_text", repair_truncated_json(F.col("body_text"), "claims")
    )
    return normalise_files(repaired_df).select(
        f"{ARRIVAL_ORDER}.file_id",
        f"{ARRIVAL_ORDER}.claim_pos",
        *CLAIM_COLUMNS,
        "_fetched_at",
        "source_date",
    )


def summarise_schema_drift(files_df: DataFrame) -> DataFrame:
    """Report each claim field's frequency, JSON types and first and last seen dates, per source."""
    source = F.coalesce(
        *(get_body_member(key, "string") for key in ("provider", "hospital"))
    )
    json_type = F.col("json_type")
    is_string = json_type == "STRING"
    is_null = json_type == "VOID"
    is_number = json_type.isin("BIGINT", "DOUBLE") | json_type.startswith("DECIMAL")
    field_stats_df = (
        with_json_body(files_df)
        .withColumn("source_system", source)
        .withColumn(
            "claim", F.explode(get_body_member("claims", "array<map<string, variant>>"))
        )
        .select(
            "source_system",
            "source_date",
            F.explode("claim").alias("field_name", "value"),
        )
        .withColumn("json_type", F.schema_of_variant("value"))
        .groupBy("source_system", "field_name")
        .agg(
            F.count("*").alias("claims"),
            F.count_if(is_string).alias("string_values"),
            F.count_if(is_number).alias("number_values"),
            F.count_if(is_null).alias("null_values"),
            F.count_if(~(is_string | is_number | is_null)).alias("other_values"),
            F.min("source_date").alias("first_date"),
            F.max("source_date").alias("last_date"),
        )
    )
    source_first_date = F.min("first_date").over(Window.partitionBy("source_system"))
    return field_stats_df.withColumn("is_new", F.col("first_date") > source_first_date)


def reconcile_claim_counts(files_df: DataFrame) -> DataFrame:
    """Count the dropped, superseded and current claims landed for each source date.

    File-level and claim-level counts share a single pass. Each file emits one null-id row for
    its own counts, grouped by date, and one row per claim id, grouped by id to find the date of
    that claim's latest arrival.
    """
    claim_id = F.col(CLAIM_ID)
    file_metrics = {
        "files": F.lit(1),
        "unreadable_files": F.col("unreadable").cast("int"),
        "raw_claims": F.array_size("ids"),
        "dropped_claims": missing_id_count(),
    }
    latest_file = F.max(F.struct("stored_at", "file_id", "source_date"))
    superseded_count = (
        F.col("raw_claims") - F.col("dropped_claims") - F.col("current_claims")
    )
    return (
        with_claim_ids(files_df)
        .withColumns(file_metrics)
        .withColumn(CLAIM_ID, F.explode(F.array_distinct(F.array_append("ids", None))))
        .groupBy(
            claim_id, F.when(claim_id.isNull(), F.col("source_date")).alias("file_date")
        )
        .agg(
            latest_file["source_date"].alias("source_date"),
            *(
                F.sum(F.when(claim_id.isNull(), F.col(name))).alias(name)
                for name in file_metrics
            ),
        )
        .groupBy("source_date")
        .agg(
            *(F.sum(name).alias(name) for name in file_metrics),
            F.count(claim_id).alias("current_claims"),
        )
        .select(
            "source_date",
            *file_metrics,
            superseded_count.alias("superseded_claims"),
            "current_claims",
        )
    )


def find_overwritten_files(files_df: DataFrame) -> DataFrame:
    """Find object keys with multiple versions, and count claims found only in overwritten ones."""
    key_versions_df = files_df.groupBy("object_key").agg(
        F.count("*").alias("versions"),
        F.max(F.struct("stored_at", "file_id"))["file_id"].alias("visible_file_id"),
    )
    file_claims_df = materialise(
        join_per_key(with_claim_ids(files_df), key_versions_df, ["object_key"]).select(
            "object_key",
            (F.col("file_id") == F.col("visible_file_id")).alias("visible"),
            F.explode(F.array_compact("ids")).alias(CLAIM_ID),
        )
    )
    visible_ids_df = (
        file_claims_df.filter("visible").select(CLAIM_ID, "visible").distinct()
    )
    overwritten_ids_df = (
        file_claims_df.filter(~F.col("visible")).groupBy("object_key", CLAIM_ID).count()
    )
    loss_counts_df = (
        join_per_key(overwritten_ids_df, visible_ids_df, [CLAIM_ID], "left")
        .groupBy("object_key")
        .agg(
            F.sum("count").alias("hidden_claims"),
            F.count_if(F.col("visible").isNull()).alias("lost_ids"),
        )
    )
    return (
        key_versions_df.filter(F.col("versions") > 1)
        .join(loss_counts_df, "object_key", "left")
        .fillna(0, ["hidden_claims", "lost_ids"])
    )


def build_lineage_index(files_df: DataFrame) -> DataFrame:
    """Return each claim id's occurrence count and the first and last files it landed in.

    Ids are sorted within each file to flag repeats, so distinct files can be counted without a
    second shuffle.
    """
    occurrences = F.sort_array(
        F.transform(
            "ids",
            lambda claim_id, position: F.struct(
                claim_id.alias("id"), position.alias("at")
            ),
        )
    )
    flagged_occurrences = F.transform(
        "occurrences",
        lambda occurrence, index: F.struct(
            occurrence["id"].alias(CLAIM_ID),
            occurrence["at"].alias("claim_pos"),
            occurrence["id"]
            .eqNullSafe(F.get("occurrences", index - 1)["id"])
            .alias("again_in_file"),
        ),
    )
    first_seen = F.min(F.struct("stored_at", "file_id"))
    last_seen = F.max(F.struct("stored_at", "file_id", "claim_pos", "object_key"))
    return (
        with_claim_ids(files_df)
        .withColumn("occurrences", occurrences)
        .select("file_id", "object_key", "stored_at", F.inline(flagged_occurrences))
        .filter(F.col(CLAIM_ID).isNotNull())
        .groupBy(CLAIM_ID)
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(~F.col("again_in_file")).alias("files"),
            *(
                first_seen[name].alias(f"first_{name}")
                for name in ("file_id", "stored_at")
            ),
            *(
                last_seen[name].alias(f"last_{name}")
                for name in ("file_id", "object_key", "stored_at", "claim_pos")
            ),
        )
    )
