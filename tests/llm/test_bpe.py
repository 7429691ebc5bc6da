"""Tests for the BPE transducers, using the tokenizers library as the reference."""

import json
import os
import random
from hashlib import sha256
from itertools import batched, islice, repeat
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimloom.llm import bpe, queries
from claimloom.llm.bpe_transducer import ByteBpe, compute_lookahead
from tests.llm.corpus import documents, generate_text
from tests.support import read_table_rows, values

TEXT_FRAGMENTS = [
    *"als'1. \n\t\x1c\x85\xa0é語😀",
    "'ll",
    "re",
    "<|endoftext|>",
    "<|end",
]
TEXT_FRAGMENTS += ["=" * 70, " " * 70, "an" * 40]


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


@pytest.fixture(scope="module")
def ours(definition):
    return ByteBpe(definition)


@pytest.fixture(scope="module")
def theirs(definition):
    return Tokenizer.from_str(definition)


def packed(token_ids) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def encode_packed_ids(tokenizer: Tokenizer, text: str) -> bytes:
    return packed(tokenizer.encode(text, add_special_tokens=False).ids)


@settings(deadline=None, max_examples=600)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    st.integers(1, 90),
)
def test_encoding_is_independent_of_chunk_size(ours, theirs, text, chunk_size):
    token_ids = b"".join(ours.encode(map("".join, batched(text, chunk_size))))
    assert token_ids == encode_packed_ids(theirs, text)
    assert "".join(ours.decode(map(bytes, batched(token_ids, 4)))) == text


def test_character_classification_matches_reference(ours, theirs):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x1F000),
        *range(0x1F000, 0x110000, 61),
    ]
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    assert b"".join(ours.encode([text])) == encode_packed_ids(theirs, text)


@pytest.mark.parametrize(
    "alphabet", ["a", "ab", "etaoinshr", "-=_", "01", "\n ", "ÃÂ", "語の"]
)
def test_encodes_words_longer_than_lookahead(ours, theirs, alphabet):
    word = "".join(random.Random(0).choices(alphabet, k=6 * ours.lookahead))
    assert b"".join(ours.encode(map("".join, batched(word, 333)))) == encode_packed_ids(
        theirs, word
    )


def test_encodes_unbounded_word_incrementally(ours):
    encoded_chunks = islice(ours.encode(repeat("abc" * 100)), 200)
    assert len("".join(ours.decode(encoded_chunks))) >= 100 * 300 - 2 * ours.lookahead


def test_lookahead_only_follows_chains_of_later_merges():
    a, b, c, d, ab, bc, cd = range(7)
    sizes = [1, 1, 1, 1, 2, 2, 2]
    merges = [(c, d, cd), (b, c, bc), (a, b, ab)]
    assert compute_lookahead(merges, sizes) == 3
    assert compute_lookahead(merges[::-1], sizes) == 1


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(90, 260) | st.integers(0, 50_300), max_size=12))
def test_decoding_matches_reference_when_tokens_split_characters(
    ours, theirs, token_ids
):
    decoded_text = "".join(ours.decode(packed([token]) for token in token_ids))
    assert decoded_text == theirs.decode(token_ids, skip_special_tokens=False)


def test_rejects_unsupported_tokenizer(definition):
    with pytest.raises(ValueError, match="plain byte-level"):
        ByteBpe(json.dumps(json.loads(definition) | {"normalizer": {"type": "NFC"}}))


def test_query_matches_reference_for_all_documents(spark, sample, theirs):
    expected = []
    for row in read_table_rows(sample, "documents"):
        token_ids = encode_packed_ids(theirs, row["text"])
        digests = (
            sha256(content).hexdigest() for content in (token_ids, row["text"].encode())
        )
        expected.append((row["doc_id"], len(token_ids) // 4, *digests))
    result_df = queries.bpe_round_trip(spark, sample)
    assert values(result_df, *result_df.columns) == sorted(expected)


def test_round_trips_edge_case_rows(spark, theirs):
    tokenizer_path = queries.get_default_tokenizer_path()
    long_text = generate_text("long", 100_000)
    records = [(None, None), (1, ""), (2, long_text), *[(3, "\0 twice")] * 2]
    encoded_df = bpe.encode(documents(spark, records), tokenizer_path)
    expected = [(doc_id, text or "") for doc_id, text in records]
    assert values(encoded_df, "doc_id", "token_ids") == [
        (n, encode_packed_ids(theirs, t)) for n, t in expected
    ]
    assert values(bpe.decode(encoded_df, tokenizer_path), "doc_id", "text") == expected
    null_tokens_df = spark.sql("SELECT 1 AS doc_id, binary(null) AS token_ids")
    assert values(bpe.decode(null_tokens_df, tokenizer_path), "text") == [""]
    assert bpe.encode_and_decode(documents(spark, []), tokenizer_path).collect() == []
