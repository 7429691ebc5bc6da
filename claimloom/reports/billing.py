"""Billing reports. *Current* claims have one row per id; *staged* claims may contain duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.codes import clean_codes, is_short
from claimloom.functions.fields import billed_total
from claimloom.functions.times import utc_date
from claimloom.operators.envelopes import flatten_claims
from claimloom.operators.medians import compute_lower_medians
from claimloom.operators.normalise import filter_claims_with_id, parse_field
from claimloom.operators.skew import join_per_key
from claimloom.operators.versions import get_latest_claims
from claimloom.schemas import AMOUNT, CLAIM_ID, MONEY_TOTAL_TYPE
from claimloom.scratch import materialise


def billed_by_type_from_files(files: DataFrame) -> DataFrame:
    """Compute current claim counts and billed totals per type directly from raw-zone files.

    Only three fields are parsed, and only one narrow row per id and task is shuffled.
    """
    claim_version = F.struct(
        "stored_at",
        "file_id",
        "claim_pos",
        parse_field("claim_type"),
        parse_field(AMOUNT),
    )
    return (
        filter_claims_with_id(flatten_claims(files, [CLAIM_ID, "claim_type", AMOUNT]))
        .groupBy(CLAIM_ID)
        .agg(F.max(claim_version).alias("last"))
        .groupBy("last.claim_type")
        .agg(
            F.count("*").alias("claims"),
            billed_total(f"last.{AMOUNT}").alias("billed_total"),
        )
    )


def build_monthly_rollup(current_claims: DataFrame) -> DataFrame:
    """Roll up totals by service month, claim type and network status, including subtotals.

    ``depth`` is the number of columns a row is grouped by. It distinguishes a subtotal from a
    group with null service dates.
    """
    rollup_cols = ("service_month", "claim_type", "network_status")
    return (
        current_claims.withColumn("service_month", F.trunc("date_of_service", "month"))
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count("*").alias("claims"),
            F.count_distinct("member_id").alias("members"),
            billed_total().alias("billed_total"),
        )
        .select("depth", *rollup_cols, "claims", "members", "billed_total")
    )


def summarise_providers(staged_claims: DataFrame) -> DataFrame:
    """Summarise current claims per provider, including how many were resubmitted."""
    return (
        get_latest_claims(staged_claims, also=[F.count("*").alias("staged_rows")])
        .groupBy("provider_npi")
        .agg(
            F.count("*").alias("claims"),
            F.count_distinct("member_id").alias("members"),
            billed_total().alias("billed_total"),
            F.count_if(F.col("network_status") == "OUT_OF_NETWORK").alias(
                "out_of_network"
            ),
            F.count_if(F.col("staged_rows") > 1).alias("resubmitted"),
            F.min("date_of_service").alias("first_service"),
            F.max("date_of_service").alias("last_service"),
        )
    )


def compute_duplicate_exposure(staged_claims: DataFrame) -> DataFrame:
    """Compute how much duplicates in staging overstate each source's billed total."""

    def aggregate_by_source(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("source_system").agg(
            F.count("*").alias(f"{prefix}_rows"),
            billed_total().alias(f"{prefix}_billed"),
        )

    current_totals = aggregate_by_source(get_latest_claims(staged_claims), "current")
    overstated_billed = (F.col("staged_billed") - F.col("current_billed")).cast(
        MONEY_TOTAL_TYPE
    )
    return (
        join_per_key(
            aggregate_by_source(staged_claims, "staged"),
            current_totals,
            ["source_system"],
            "left",
        )
        .fillna(0, ["current_rows", "current_billed"])
        .withColumn("overstated_billed", overstated_billed)
    )


def find_amount_outliers(
    current_claims: DataFrame, median_multiplier: int = 20, min_peers: int = 5
) -> DataFrame:
    """Return claims above ``median_multiplier`` times the exact median for their provider and type."""
    group_keys = ("provider_npi", "claim_type")
    eligible_claims = current_claims.filter(
        F.col("provider_npi").isNotNull() & (F.col(AMOUNT) > 0)
    )
    claims = materialise(eligible_claims.select(CLAIM_ID, *group_keys, AMOUNT))
    medians = compute_lower_medians(claims, group_keys, AMOUNT).filter(
        F.col("size") >= min_peers
    )
    return (
        join_per_key(claims, medians, group_keys)
        .filter(F.col(AMOUNT) > F.col("median") * median_multiplier)
        .select(
            *claims.columns,
            F.col("median").alias("median_amount"),
            F.col("size").alias("peer_claims"),
        )
    )


def find_implausible_service_dates(
    current_claims: DataFrame, filing_limit_days: int = 365
) -> DataFrame:
    """Return claims whose service date was in the future or past the filing limit at ingestion.

    These are valid calendar dates, so they pass normalisation; usually the year is mistyped.
    """
    days_since_service = F.col("days_since_service")
    return (
        current_claims.select(
            CLAIM_ID, "source_system", "date_of_service", AMOUNT, "_ingested_at"
        )
        .withColumn(
            "days_since_service",
            F.datediff(utc_date("_ingested_at"), "date_of_service"),
        )
        .filter(~days_since_service.between(0, filing_limit_days))
        .withColumn(
            "problem",
            F.when(days_since_service < 0, "in_future").otherwise("past_filing_limit"),
        )
    )


def get_top_codes(current_claims: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the most frequent diagnosis and procedure codes per claim type, counted once per claim."""
    code_kinds = ["diagnosis", "procedure"]
    codes_by_kind = F.map_from_arrays(
        F.lit(code_kinds), F.array(*(f"{kind}_codes" for kind in code_kinds))
    )
    rank_window = Window.partitionBy("claim_type", "code_kind").orderBy(
        F.desc("claims"), "code"
    )
    return (
        current_claims.select(
            "claim_type", AMOUNT, F.explode(codes_by_kind).alias("code_kind", "codes")
        )
        .withColumn("code", F.explode(F.array_distinct(clean_codes("codes"))))
        .filter(~is_short(F.col("code")))
        .groupBy("claim_type", "code_kind", "code")
        .agg(F.count("*").alias("claims"), billed_total().alias("billed_total"))
        .withColumn("code_rank", F.row_number().over(rank_window))
        .filter(F.col("code_rank") <= top_n)
        .select(
            "claim_type", "code_kind", "code_rank", "code", "claims", "billed_total"
        )
    )
