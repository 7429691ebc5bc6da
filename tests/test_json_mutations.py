"""Fuzz tests comparing Spark and Python JSON parsing on a randomly mutated synthetic envelope."""

import json
import random

import pytest
from pyspark.sql import functions as F

from claimloom.functions.json_text import extract_array_text
from claimloom.operators.envelopes import with_claim_ids
from claimloom.operators.json_objects import get_body_member, with_json_body
from tests.support import file_row, make_df, values

ENVELOPE = (
    '{"provider": "H", "data": [{}], "claims": [{"ClaimID": "A\\"]", "x": {"claims": [true]}}, '
    'null, {"ClaimID": -10.50, "y": "\\u00e9\\\\"}, {"ClaimID": 12e3}], "page": 1}'
)


def mutate(rng: random.Random) -> str:
    text = ENVELOPE
    for _ in range(rng.choice([1, 1, 2])):
        start = rng.randrange(len(text) + 1)
        end = start + rng.choice([0, 0, 1, rng.randrange(60)])
        text = text[:start] + rng.choice(["", "", *'{}[]",:\\ \n\t.e0-é']) + text[end:]
    return text


def parse(text: str):
    try:
        return json.loads(text, parse_float=str, parse_int=str)
    except ValueError:
        return None


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    return [mutate(rng) for _ in range(8000)]


@pytest.fixture(scope="module")
def claims(texts):
    """Return the expected claims for each text, or None if it is not a valid JSON object."""
    bodies = (body if isinstance(body, dict) else None for body in map(parse, texts))
    return [
        (
            None
            if body is None
            else body["claims"] if isinstance(body.get("claims"), list) else []
        )
        for body in bodies
    ]


@pytest.fixture(scope="module")
def files(spark, texts):
    return make_df(
        spark,
        "landed_files",
        [file_row(*id_and_text) for id_and_text in enumerate(texts)],
    )


def test_schema_based_parsing_matches_python(files, claims):
    def get_claim_ids(elements):
        return [
            claim.get("ClaimID") if isinstance(claim, dict) else None
            for claim in elements
        ]

    assert values(with_claim_ids(files), "file_id", "unreadable", "ids") == [
        (file_id, elements is None, get_claim_ids(elements or []))
        for file_id, elements in enumerate(claims)
    ]


def test_variant_parsing_matches_python(files, claims):
    valid_df = with_json_body(files).filter(F.col("body").isNotNull())
    counts_df = valid_df.withColumn(
        "claims", F.array_size(get_body_member("claims", "array<struct<>>"))
    )
    assert values(counts_df.fillna(0), "file_id", "claims") == [
        (file_id, len(elements))
        for file_id, elements in enumerate(claims)
        if elements is not None
    ]


def test_claims_array_extraction_matches_python(files, claims):
    extracted_df = files.withColumn(
        "claims", extract_array_text(F.col("body_text"), "claims")
    )
    actual = [
        parse(text)
        for file_id, text in values(extracted_df, "file_id", "claims")
        if claims[file_id]
    ]
    assert len(actual) > 1000
    assert actual == [elements for elements in claims if elements]
