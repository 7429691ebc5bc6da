"""Detection of near-duplicate claims: different ids that probably bill the same service.

Two claims from one provider *match* if their service dates are within a few days and they have

* the same member and procedures (the amount was changed or the date shifted), or
* the same member and amount (the codes were edited), or
* the same member and diagnoses (both amount and codes were edited), or
* the same procedures and amount, and member ids that are equal after deleting at most one
  character from each (a substitution, deletion, insertion or transposition).

Each rule is an equality check on a blocking key (the ``signature`` column). Keys contain the actual
values rather than hashes, so collisions cannot cause false matches. Within each block, claims are
sorted by date and linked to the previous claim. This bounds the number of edges per claim without
losing recall: any two matching claims end up in the same connected component, called a *case*.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.codes import code_set
from claimloom.functions.fields import normalise_identifier, is_placeholder
from claimloom.operators.components import find_connected_components
from claimloom.operators.skew import AddNeighbours, join_per_key, apply_with_neighbours
from claimloom.schemas import AMOUNT, CLAIM_ID
from claimloom.scratch import materialise

# Weight of each field's similarity in the match score. The weights sum to 1.
SIMILARITY_WEIGHTS = {
    "member": 0.25,
    "date": 0.25,
    "procedure": 0.2,
    "diagnosis": 0.15,
    "amount": 0.15,
}


def find_near_duplicate_claims(
    current_claims: DataFrame, max_days_apart: int = 7
) -> DataFrame:
    """Return one row per current claim that matches another, with its case and closest match.

    ``case_id`` is the lowest claim id in the case, and ``case_score`` is the score against that
    claim. ``closest_id`` is the best-scoring candidate among the directly linked claims, the
    ``case_id`` claim, and the case's claims with the next lower and next higher amount; ``score``,
    ``days_apart`` and the similarity columns describe that pair. Scores are weighted means of the
    similarities, and both range from 0 to 1.
    """
    claims = materialise(_select_match_features(current_claims))
    blocking_keys = materialise(
        _same_member_blocking_keys(claims).unionByName(
            _mistyped_member_blocking_keys(claims)
        )
    )

    def link_by_date(df: DataFrame, add_neighbours: AddNeighbours) -> DataFrame:
        with_neighbours = add_neighbours(df, ["day", "id"], F.struct("id", "day"))
        matches = with_neighbours.filter(
            F.datediff("day", "previous.day") <= max_days_apart
        )
        return matches.select("id", F.col("previous.id").alias("other_id"))

    edges = materialise(
        apply_with_neighbours(blocking_keys, "signature", link_by_date).distinct()
    )
    cases = find_connected_components(edges, "id", "other_id").select(
        F.explode(F.array("child", "parent")).alias("id"),
        F.col("parent").alias("case_id"),
    )
    members = materialise(claims.join(cases.distinct(), "id"))
    amount_pairs = apply_with_neighbours(
        members.select("case_id", "id", "amount"), "case_id", _pair_by_amount
    )
    return _score_matches(members, edges.union(amount_pairs), max_days_apart)


def _score_matches(
    members: DataFrame, pairs: DataFrame, max_days_apart: int
) -> DataFrame:
    reversed_pair = F.struct(
        F.col("other_id").alias("id"), F.col("id").alias("other_id")
    )
    candidate_pairs = pairs.select(
        F.inline(F.array(F.struct("id", "other_id"), reversed_pair))
    )
    candidate_pairs = candidate_pairs.union(members.select("id", "case_id")).distinct()
    left_claims = members.select("id", "case_id", F.struct("*").alias("own"))
    right_claims = members.select(
        F.col("id").alias("other_id"), F.struct("*").alias("other")
    )

    similarities = _compute_similarities(F.col("own"), F.col("other"), max_days_apart)
    score = F.round(
        sum(similarities[name] * weight for name, weight in SIMILARITY_WEIGHTS.items()),
        6,
    )
    comparison = F.struct(
        (-score).alias("order"),
        F.col("other_id").alias("closest_id"),
        score.alias("score"),
        F.abs(F.datediff("own.day", "other.day")).alias("days_apart"),
        *(value.alias(f"{name}_similarity") for name, value in similarities.items()),
    )
    is_self_pair = F.col("other_id") == F.col("id")
    case_score = F.when(is_self_pair, 1.0).when(
        F.col("other_id") == F.col("case_id"), score
    )
    return (
        join_per_key(
            candidate_pairs.join(left_claims, "id"), right_claims, ["other_id"]
        )
        .groupBy(F.col("id").alias(CLAIM_ID), "case_id")
        .agg(
            F.max(case_score).alias("case_score"),
            F.min(F.when(~is_self_pair, comparison)).alias("best"),
        )
        .select(CLAIM_ID, "case_id", "case_score", "best.*")
        .drop("order")
    )


def _blocking_key(*cols: Column | str) -> Column:
    return F.to_json(F.struct(*cols))


def _select_match_features(current_claims: DataFrame) -> DataFrame:
    return (
        current_claims.filter(~is_placeholder(CLAIM_ID))
        .select(
            F.col(CLAIM_ID).alias("id"),
            # Strip leading zeros, because NPIs sent as numbers have already lost them.
            F.ltrim(normalise_identifier("provider_npi"), F.lit("0")).alias("provider"),
            normalise_identifier("member_id").alias("member"),
            F.col("date_of_service").alias("day"),
            code_set("procedure_codes").alias("procedures"),
            code_set("diagnosis_codes").alias("diagnoses"),
            # XML feeds write 0 for a missing amount.
            F.nullifzero(AMOUNT).alias("amount"),
        )
        .dropna(subset=["provider", "member", "day"])
    )


def _same_member_blocking_keys(claims: DataFrame) -> DataFrame:
    presence_checks = {
        "procedures": F.array_size("procedures") > 0,
        "amount": F.col("amount").isNotNull(),
        "diagnoses": F.array_size("diagnoses") > 0,
    }
    blocking_keys = (
        F.when(is_present, _blocking_key("provider", "member", name))
        for name, is_present in presence_checks.items()
    )
    return claims.select(
        "id", "day", F.explode(F.array(*blocking_keys)).alias("signature")
    ).dropna()


def _mistyped_member_blocking_keys(claims: DataFrame) -> DataFrame:
    """Generate a blocking key for each single-character deletion of the member id.

    Only bills (provider, procedures and amount) shared by multiple members are expanded.
    """
    bills = claims.filter(
        (F.array_size("procedures") > 0) & F.col("amount").isNotNull()
    ).select(
        "id",
        "day",
        "member",
        _blocking_key("provider", "procedures", "amount").alias("bill"),
    )
    multi_member_bills = (
        bills.groupBy("bill")
        .agg((F.min("member") != F.max("member")).alias("shared"))
        .filter("shared")
    )
    # The position past the last character deletes nothing, which yields the unmodified id.
    blocking_keys = F.transform(
        F.sequence(F.lit(1), F.length("member") + 1),
        lambda pos: F.concat("bill", F.overlay("member", F.lit(""), pos, 1)),
    )
    return join_per_key(bills, multi_member_bills, ["bill"], "left_semi").select(
        "id", "day", F.explode(F.array_distinct(blocking_keys)).alias("signature")
    )


def _pair_by_amount(members: DataFrame, add_neighbours: AddNeighbours) -> DataFrame:
    with_neighbours = add_neighbours(members, ["amount", "id"], F.col("id"))
    return with_neighbours.select("id", F.col("previous").alias("other_id")).dropna()


def _compute_similarities(
    left: Column, right: Column, max_days_apart: int
) -> dict[str, Column]:
    """Return per-field similarities of two claims, defaulting to 0.5 where undefined."""

    def jaccard_similarity(field: str) -> Column:
        intersection_size = F.array_size(F.array_intersect(left[field], right[field]))
        return F.try_divide(
            intersection_size, F.array_size(F.array_union(left[field], right[field]))
        )

    left_amount = left["amount"].cast("double")
    right_amount = right["amount"].cast("double")
    relative_diff = F.abs(left_amount - right_amount) / F.greatest(
        F.abs(left_amount), F.abs(right_amount)
    )
    similarities = {
        "member": 1 / (1 + F.levenshtein(left["member"], right["member"]) / 2),
        "date": 1 - F.abs(F.datediff(left["day"], right["day"])) / (max_days_apart + 1),
        "procedure": jaccard_similarity("procedures"),
        "diagnosis": jaccard_similarity("diagnoses"),
        "amount": F.when(relative_diff > 1, 0.0).otherwise(1 - relative_diff),
    }
    return {name: F.coalesce(value, F.lit(0.5)) for name, value in similarities.items()}
