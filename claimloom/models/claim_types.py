"""Prediction of a claim's type from its billing details.

The model is a naive Bayes classifier over hashed features. It is fitted in a single aggregation,
and its size is fixed regardless of the number of claims and codes.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.codes import code_set
from claimloom.functions.fields import normalise_identifier
from claimloom.schemas import AMOUNT, CLAIM_ID, CLAIM_TYPES
from claimloom.scratch import materialise

NUM_FEATURES = 2**17

# Kept small because smoothing is added to every hash bucket, and most buckets are empty.
SMOOTHING = 0.01


def fit_type_model(current_claims: DataFrame) -> PipelineModel | None:
    """Fit the classifier on current claims with a known type. Return None if there are none."""
    labelled = current_claims.filter(F.col("claim_type").isin(*CLAIM_TYPES))
    training_set = materialise(
        labelled.select("claim_type", _feature_tokens().alias("clues"))
    )
    if training_set.isEmpty():
        return None
    stages = [
        StringIndexer(inputCol="claim_type", outputCol="label"),
        HashingTF(inputCol="clues", outputCol="features", numFeatures=NUM_FEATURES),
        NaiveBayes(smoothing=SMOOTHING),
    ]
    label_indexer, hashing_tf, classifier = (
        Pipeline(stages=stages).fit(training_set).stages
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=label_indexer.labels
    )
    return PipelineModel([hashing_tf, classifier, label_converter])


def predict_claim_types(
    current_claims: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Return each claim's reported type, its ``predicted_type`` and the model's ``confidence``."""
    claims = current_claims.select(
        CLAIM_ID, "claim_type", _feature_tokens().alias("clues")
    )
    if model is None:
        predicted = F.lit(None).cast("string")
        confidence = F.lit(None).cast("double")
    else:
        claims = model.transform(claims)
        predicted = F.col("predicted_type")
        confidence = F.array_max(vector_to_array("probability"))
    return claims.select(
        CLAIM_ID,
        "claim_type",
        predicted.alias("predicted_type"),
        confidence.alias("confidence"),
    )


def _feature_tokens() -> Column:
    """Build feature tokens from the claim's codes, place of service and log2 amount bucket."""

    def add_prefix(prefix: str, values: Column) -> Column:
        return F.transform(
            F.array_compact(values), lambda value: F.concat(F.lit(prefix), value)
        )

    amount_bucket = F.when(F.col(AMOUNT) > 0, F.floor(F.log2(AMOUNT))).cast("string")
    return F.concat(
        add_prefix("diagnosis:", code_set("diagnosis_codes")),
        add_prefix("procedure:", code_set("procedure_codes")),
        add_prefix(
            "place:",
            F.array(F.ltrim(normalise_identifier("place_of_service_code"), F.lit("0"))),
        ),
        add_prefix("amount:", F.array(amount_bucket)),
    )
