"""Estimation of a claim's expected billed amount.

The amount is modelled as the sum of the claim's procedure prices, scaled by factors such as
provider and place of service. The model consists of a fee schedule and a few adjustment tables,
all on a log scale. These are DataFrames joined to the claims, so they scale with the number of
codes and providers. Estimates for rare codes and providers are shrunk towards a broader baseline,
which is also the fallback for unseen ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.codes import clean_codes
from claimloom.operators.skew import join_per_key
from claimloom.schemas import AMOUNT, CLAIM_ID
from claimloom.scratch import materialise

# Key columns and prior weight of each adjustment table. The prior weight is the number of claims
# at which an effect is shrunk by half.
ADJUSTMENTS = (
    (("network_status", "list_length"), 2.0),
    (("provider_npi",), 30.0),
    (("place_of_service_code",), 30.0),
)

# Prior weight, in single-procedure claims, that shrinks a code's price towards its claim type's.
PRICE_PRIOR = 0.15

_CONTEXT_COLUMNS = (
    "claim_type",
    "provider_npi",
    "place_of_service_code",
    "network_status",
)


@dataclass(frozen=True)
class AmountModel:
    """Log-scale procedure prices: an overall mean plus a code effect, or else a claim type effect.

    ``adjustments`` pairs key columns with a table of effects added to the whole claim's log price.
    """

    overall: float
    by_type: DataFrame
    by_code: DataFrame
    adjustments: Sequence[tuple[Sequence[str], DataFrame]] = ()


def fit_amount_model(current_claims: DataFrame) -> AmountModel | None:
    """Fit the model on current claims with a positive amount. Return None if there are none."""
    claims = materialise(_build_features(current_claims.filter(F.col(AMOUNT) > 0)))
    fee_schedule = _fit_fee_schedule(claims)
    if fee_schedule is None:
        return None
    priced = materialise(_with_log_price(claims, fee_schedule))
    # Clip residuals so that a 100x data entry error does not inflate the provider's effect.
    residual = F.least(F.lit(1.0), F.log(AMOUNT) - F.col("log_price"))
    adjustments = []
    for key_cols, prior_weight in ADJUSTMENTS:
        effect = _shrunk_mean(residual, F.lit(1), prior_weight).alias("effect")
        effects = materialise(priced.groupBy(*key_cols).agg(effect))
        adjustments.append((key_cols, effects))
        priced = _apply_adjustment(priced, key_cols, effects)
    return replace(fee_schedule, adjustments=adjustments)


def predict_amounts(current_claims: DataFrame, model: AmountModel | None) -> DataFrame:
    """Return each claim's billed amount and its ``expected_amount``, predicted without using it."""
    if model is None:
        return current_claims.select(
            CLAIM_ID, AMOUNT, F.lit(None).cast("double").alias("expected_amount")
        )
    priced = _with_log_price(_build_features(current_claims), model)
    for key_cols, effects in model.adjustments:
        priced = _apply_adjustment(priced, key_cols, effects)
    return priced.select(CLAIM_ID, AMOUNT, F.exp("log_price").alias("expected_amount"))


def _build_features(current_claims: DataFrame) -> DataFrame:
    """Select model features, treating a claim with no procedures as having one unknown code."""
    codes = F.col("codes")
    return current_claims.withColumn("codes", clean_codes("procedure_codes")).select(
        CLAIM_ID,
        AMOUNT,
        *_CONTEXT_COLUMNS,
        F.when(F.array_size(codes) > 0, codes)
        .otherwise(F.array(F.lit("")))
        .alias("codes"),
        F.ceil(F.log2(F.array_size(codes) + 1)).alias("list_length"),
    )


def _fit_fee_schedule(claims: DataFrame) -> AmountModel | None:
    num_codes = F.array_size("codes")
    # Down-weight claims with many codes, where an even split is a noisier estimate of each price.
    shares = claims.withColumns(
        {"share": F.log(AMOUNT) - F.log(num_codes), "weight": F.pow(num_codes, -2)}
    )
    log_share = F.col("share")
    weight = F.col("weight")
    type_effect = F.col("type_effect")
    global_mean = shares.agg(_shrunk_mean(log_share, weight, 0)).first()[0]
    if global_mean is None:
        return None
    by_type = materialise(
        shares.groupBy("claim_type").agg(
            _shrunk_mean(log_share - global_mean, weight, 1).alias("type_effect")
        )
    )
    residual_effect = _shrunk_mean(
        log_share - global_mean - type_effect, weight, PRICE_PRIOR
    )
    by_code = materialise(
        join_per_key(shares, by_type, ["claim_type"])
        .withColumn("code", F.explode(F.array_remove("codes", "")))
        .groupBy("code")
        .agg(
            (_shrunk_mean(type_effect, weight, 0) + residual_effect).alias(
                "code_effect"
            )
        )
    )
    return AmountModel(global_mean, by_type, by_code)


def _with_log_price(claims: DataFrame, model: AmountModel) -> DataFrame:
    """Replace ``codes`` with ``log_price``, the log of the sum of their prices."""
    with_type_effect = join_per_key(claims, model.by_type, ["claim_type"], "left")
    claim_lines = with_type_effect.withColumn("code", F.explode("codes"))
    price = F.exp(model.overall + F.coalesce("code_effect", "type_effect", F.lit(0)))
    return (
        join_per_key(claim_lines, model.by_code, ["code"], "left")
        .groupBy(*claims.drop("codes").columns)
        .agg(F.log(F.sum(price)).alias("log_price"))
    )


def _apply_adjustment(
    priced: DataFrame, key_cols: Sequence[str], effects: DataFrame
) -> DataFrame:
    return (
        join_per_key(priced, effects, key_cols, "left")
        .withColumn("log_price", F.col("log_price") + F.zeroifnull("effect"))
        .drop("effect")
    )


def _shrunk_mean(value: Column, weight: Column, prior_weight: float) -> Column:
    """Return an aggregate expression for the weighted mean, shrunk to zero by ``prior_weight``."""
    return F.try_divide(F.sum(value * weight), F.sum(weight) + prior_weight)
