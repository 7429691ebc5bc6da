"""Evaluate the models on held-out claims and runs."""

import math
from statistics import fmean

import pytest

from claimloom.models.amounts import predict_amounts, fit_amount_model
from claimloom.models.claim_types import fit_type_model, predict_claim_types
from claimloom.models.volumes import forecast_volumes
from claimloom.queries import predictions
from claimloom.schemas import AMOUNT, CLAIM_ID, CLAIM_TYPES
from tests import naive
from tests.support import (
    at,
    make_df,
    group_by,
    rows,
    staged_row,
    read_table_rows,
    values,
)


@pytest.fixture(scope="module")
def sample(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def learned_from(sample):
    return naive.get_latest_by_id(read_table_rows(sample, "staged_claims"))


def claims(spark, *records):
    return make_df(spark, "staged_claims", list(records))


def test_type_model_accuracy_on_held_out_claims(spark, sample, learned_from):
    result = rows(predictions.claim_type_inference(spark, sample))
    assert len(result) == len(
        naive.get_latest_by_id(read_table_rows(sample, "processed_claims"))
    )
    assert all(row["predicted_type"] in CLAIM_TYPES for row in result)
    assert all(0 <= row["confidence"] <= 1 for row in result)
    labelled = [row for row in result if row["claim_type"] in CLAIM_TYPES]
    held_out = [row for row in labelled if row[CLAIM_ID] not in learned_from]
    assert fmean(row["predicted_type"] == row["claim_type"] for row in held_out) >= 0.9


def test_type_model_has_no_label_leakage(spark):
    codes = {"DENTAL": "D0120", "VISION": "V2020"}

    def make_claim(claim_id, label, code_type):
        return staged_row(claim_id, claim_type=label, procedure_codes=codes[code_type])

    train_rows = (
        make_claim(f"{label}{i}", label, label) for label in codes for i in range(20)
    )
    model = fit_type_model(claims(spark, *train_rows))
    test_df = claims(
        spark, make_claim("A", "VISION", "DENTAL"), make_claim("B", "DENTAL", "DENTAL")
    )
    test_df = test_df.union(claims(spark, make_claim("C", "DENTAL", "VISION")))
    a, b, c = values(
        predict_claim_types(test_df, model), CLAIM_ID, "predicted_type", "confidence"
    )
    assert (a[1], b[1], c[1]) == ("DENTAL", "DENTAL", "VISION")
    assert a[2] == b[2]


def test_type_model_handles_missing_and_unseen_features(spark):
    model = fit_type_model(claims(spark, staged_row("A", claim_type="VISION")))
    test_df = claims(
        spark, staged_row("B", 0, None), staged_row("C", 0, "-1", procedure_codes="new")
    )
    assert values(predict_claim_types(test_df, model), "predicted_type") == [
        "VISION",
        "VISION",
    ]


def test_amount_model_beats_baseline_on_held_out_claims(spark, sample, learned_from):
    def has_positive_amount(row):
        return (row[AMOUNT] or 0) > 0

    result = rows(predictions.billed_amount_model(spark, sample))
    assert len(result) == len(
        naive.get_latest_by_id(read_table_rows(sample, "processed_claims"))
    )
    assert all(0 < row["expected_amount"] < math.inf for row in result)
    baseline = fmean(
        math.log(row[AMOUNT])
        for row in filter(has_positive_amount, learned_from.values())
    )
    held_out = [
        row
        for row in filter(has_positive_amount, result)
        if row[CLAIM_ID] not in learned_from
    ]
    error = fmean(
        abs(math.log(row["expected_amount"]) - math.log(row[AMOUNT]))
        for row in held_out
    )
    assert error <= 0.65 * fmean(
        abs(baseline - math.log(row[AMOUNT])) for row in held_out
    )


def test_amount_model_has_no_label_leakage(spark):
    model = fit_amount_model(
        claims(spark, staged_row("A", 0, "50"), staged_row("B", 0, "-9"))
    )
    test_df = claims(
        spark, staged_row("C", 0, None), staged_row("D", 0, "9000", claim_type="NEW")
    )
    assert values(predict_amounts(test_df, model), "expected_amount") == pytest.approx(
        [50, 50]
    )


def test_predictions_are_null_without_valid_training_data(spark):
    invalid_df = claims(spark, staged_row("A", 0, "0", claim_type="UNKNOWN"))
    assert values(
        predict_claim_types(invalid_df, fit_type_model(invalid_df)), "confidence"
    ) == [None]
    assert values(
        predict_amounts(invalid_df, fit_amount_model(invalid_df)), "expected_amount"
    ) == [None]


def test_forecast_beats_per_source_mean_baseline(spark, sample):
    start = predictions.FORECAST_START
    deliveries = read_table_rows(sample, "claim_deliveries")
    past = [row for row in deliveries if row["fetched_at"] < start]
    past_runs = math.ceil(
        (start - min(row["fetched_at"] for row in past)).total_seconds() / 14_400
    )
    by_source = group_by(past, lambda row: row["source_name"])

    result = rows(predictions.feed_volume_forecast(spark, sample))
    assert len(result) == len(by_source) * predictions.FORECAST_RUNS
    assert sum(row["deliveries"] for row in result) == len(deliveries) - len(past)
    error = sum(abs(row["forecast"] - row["deliveries"]) for row in result)
    means = {source: len(group) / past_runs for source, group in by_source.items()}
    assert error <= 0.75 * sum(
        abs(means[row["source_name"]] - row["deliveries"]) for row in result
    )


def test_forecast_has_no_lookahead_bias(spark):
    past = [{"source_name": "A", "fetched_at": at(hours)} for hours in (0, 4, 8)]
    future = [{"source_name": name, "fetched_at": at(12)} for name in "AAAB"]
    forecast = forecast_volumes(
        make_df(spark, "claim_deliveries", past + future), at(12), runs=2
    )
    assert values(forecast, *forecast.columns) == [
        ("A", at(12), 3, 1.0),
        ("A", at(16), 0, 1.0),
    ]
