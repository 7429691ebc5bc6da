"""Exact-match grouping of claims and members on attributes other than their id."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.codes import code_set
from claimloom.functions.fields import normalise_identifier, is_placeholder
from claimloom.operators.components import group_linked_items
from claimloom.operators.skew import join_per_key
from claimloom.schemas import AMOUNT, CLAIM_ID
from claimloom.scratch import materialise


def find_same_service_claims(current_claims: DataFrame) -> DataFrame:
    """Find current claims with the same member, provider, service date and set of procedures.

    Each group is identified by its lowest claim id, so the output has one row per claim
    regardless of group size.
    """
    key_exprs = {
        "member": normalise_identifier("member_id"),
        "provider": normalise_identifier("provider_npi"),
        "day": F.col("date_of_service"),
        "procedures": F.nullif(
            F.array_join(code_set("procedure_codes"), "|"), F.lit("")
        ),
    }
    key_cols = list(key_exprs)
    claims = materialise(
        current_claims.withColumns(key_exprs).select(CLAIM_ID, AMOUNT, *key_cols)
    )
    claims = claims.dropna(subset=key_cols)
    duplicate_groups = (
        claims.groupBy(*key_cols)
        .agg(F.min(CLAIM_ID).alias("group_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    return join_per_key(claims, duplicate_groups, key_cols).select(
        CLAIM_ID, "group_id", "group_size", AMOUNT
    )


def cluster_claims(staged_claims: DataFrame) -> DataFrame:
    """Cluster claim ids, linking two if any of their versions billed exactly the same service.

    Placeholder ids are excluded because they would transitively link unrelated claims.
    """
    string_cols = ("member_id", "provider_npi", "procedure_codes")
    has_complete_key = reduce(
        operator.and_,
        (F.col(name) != "" for name in string_cols),
        F.col("date_of_service").isNotNull(),
    )
    edges = staged_claims.filter(~is_placeholder(CLAIM_ID)).select(
        F.col(CLAIM_ID).alias("item"),
        F.when(has_complete_key, F.struct(*string_cols, "date_of_service")).alias(
            "link"
        ),
    )
    return group_linked_items(edges).select(
        F.col("item").alias(CLAIM_ID),
        F.col("group_id").alias("cluster_id"),
        F.col("items").alias("cluster_size"),
    )


def group_members_by_policy(staged_claims: DataFrame) -> DataFrame:
    """Group members connected by shared policy numbers, across all versions of all claims."""
    edges = staged_claims.select(
        normalise_identifier("member_id").alias("item"),
        normalise_identifier("policy_number").alias("link"),
    )
    return group_linked_items(edges.filter(F.col("item").isNotNull())).select(
        F.col("item").alias("member_id"),
        "group_id",
        F.col("items").alias("group_members"),
        F.col("links").alias("group_policies"),
    )
