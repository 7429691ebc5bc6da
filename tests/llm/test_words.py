"""Test vectorised tokenisation, hashing and batch splitting against plain Python."""

import re
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm import batches
from claimloom.llm.words import Bags, Words

TEXTS = st.lists(st.text("abAB é—語😀.\t\n\0", max_size=60), min_size=1, max_size=6)


def assert_hashes_one_to_one(items: list, hashes) -> None:
    assert len(items) == len(hashes)
    assert len(set(zip(items, hashes))) == len(set(items)) == len(set(hashes))


@settings(deadline=None)
@given(TEXTS)
def test_shingle_hashes_match_iff_words_match(texts):
    words = [re.findall(r"[^ \t-\r]+", text.lower()) for text in texts]
    shingles = [
        [tuple(tokens[i : i + 3]) for i in range(max(1, len(tokens) - 2))]
        for tokens in words
    ]
    offsets, hashes = Words.of(pa.array(["cut off", *texts])[1:]).shingles(3)
    assert_hashes_one_to_one(sum(shingles, []), hashes)
    bags = Bags.of(offsets, hashes)
    counts = [sorted(bags.counts[start:end]) for start, end in pairwise(bags.offsets)]
    assert counts == [
        sorted(Counter(doc_shingles).values()) for doc_shingles in shingles
    ]


@settings(deadline=None)
@given(TEXTS)
def test_word_and_stem_hashes_with_punctuation_stripped(texts):
    expected = regex.findall(r"[\p{L}\p{N}]+", " ".join(texts).lower())
    words = Words.of(pa.array(texts), strip_punctuation=True)
    assert_hashes_one_to_one(expected, words.hashes())
    assert_hashes_one_to_one([word[:2] for word in expected], words.stems(2).hashes())


def test_long_word_hash_depends_on_every_byte():
    words = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert_hashes_one_to_one(words, Words.of(pa.array(words)).hashes())


def test_split_batches_limits_chunk_size_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(batches, "PIECE_BYTES", 2000)
    texts = [None, "x" * 9000, *["y" * 700] * 9, ""]
    chunks = batches.split_batches([pa.record_batch({"text": texts})], "text")
    chunk_texts = [chunk["text"].to_pylist() for chunk in chunks]
    assert sum(chunk_texts, []) == texts
    assert max(map(len, chunk_texts)) <= 3
