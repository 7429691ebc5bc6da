"""Tests for line deduplication, using a brute-force all-pairs comparison as the reference."""

import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import DataFrameWriter

from claimloom import scratch
from claimloom.llm import line_dedup, queries
from claimloom.llm.line_dedup import remove_duplicate_lines
from claimloom.llm.tables import select_keyed_texts
from tests.llm.corpus import documents, misspell_words, generate_text
from tests.support import get_executed_plan, read_table_rows, values


def brute_force_line_dedup(
    texts: dict[int, str], threshold: str
) -> list[tuple[int, str]]:
    min_jaccard = Fraction(threshold)
    seen_word_sets = set()
    deduplicated = []

    def is_near_duplicate(left: frozenset, right: frozenset) -> bool:
        overlap = len(left & right)
        return (
            overlap * min_jaccard.denominator
            >= (len(left) + len(right) - overlap) * min_jaccard.numerator
        )

    for doc_id, text in sorted(texts.items()):
        retained_lines = []
        for line in text.split("\n"):
            words = frozenset(re.findall(r"[^ \t-\r]+", line))
            if not words or not any(
                is_near_duplicate(words, seen_words) for seen_words in seen_word_sets
            ):
                retained_lines.append(line)
            seen_word_sets.add(words)
        deduplicated.append((doc_id, "\n".join(retained_lines)))
    return deduplicated


def test_query_matches_brute_force_without_python_udfs(spark, sample_data, monkeypatch):
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_executed_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    sf_dir = str(sample_data / "sf0.001")
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(sf_dir, "documents")}
    result_df = queries.line_dedup(spark, sf_dir)
    assert values(result_df, "doc_id", "text") == brute_force_line_dedup(texts, "0.8")
    forbidden_operators = "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop"
    assert not re.search(
        forbidden_operators, "".join([*plans, get_executed_plan(result_df)])
    )


@pytest.mark.parametrize(("threshold", "bits"), [("0.8", 25), ("0.5", 8)])
def test_matches_brute_force_near_threshold_across_line_lengths(
    spark, monkeypatch, threshold, bits
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(line_dedup, "_HASH_BITS", bits)
    rng, lines = random.Random(threshold), []
    for size in (1, 2, 4, 5, 9, 10, 20, 45, 79, 81, 124, 126, 260, 700):
        vocabulary = [f"w{number}" for number in range(3 * size + 5)]
        base_words = rng.sample(vocabulary, size)
        for _ in range(40):
            num_removed, num_added = (
                rng.randint(0, 1 + int(size * (1 - float(threshold)))) for _ in "ab"
            )
            words = rng.sample(base_words, max(0, size - num_removed)) + rng.sample(
                vocabulary, num_added
            )
            lines.append(" ".join(words))
    lines += [
        misspell_words(generate_text("crowd", 12), number % 12, mark=number)
        for number in range(400)
    ]
    rng.shuffle(lines)
    texts = {doc_id - 50: "\n".join(lines[doc_id::150]) for doc_id in range(150)}
    result_df = remove_duplicate_lines(
        documents(spark, texts.items()), float(threshold)
    )
    assert values(result_df, "doc_id", "text") == brute_force_line_dedup(
        texts, threshold
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_line = " ".join(f"w{number}" for number in range(30_000))
    records = [
        (1, "a b c d e\n\n \t\na b c d e\r\n"),
        (2, "e\td  c b\na b c D e"),
        (2, "e\td  c b\na b c D e"),
        (3, None),
        (4, ""),
        (5, long_line),
        (6, misspell_words(long_line, 7) + "\nonce" * 20_000),
        (None, "once\nnew"),
    ]
    result_df = remove_duplicate_lines(documents(spark, records))
    assert values(result_df, "doc_id", "text", "n_lines", "n_removed") == [
        (None, "new", 2, 1),
        (1, "a b c d e\n\n \t\n", 5, 1),
        (2, "a b c D e", 2, 1),
        (2, "a b c D e", 2, 1),
        (3, "", 1, 0),
        (4, "", 1, 0),
        (5, long_line, 1, 0),
        (6, "once", 20_001, 20_000),
    ]


def test_materialised_hashes_are_sorted_as_non_nullable_integers(spark):
    lines_df = line_dedup._hash_lines(
        select_keyed_texts(documents(spark, [(1, "a b c")]))
    )
    sketches_df = line_dedup._sketch_lines(
        scratch.materialise(lines_df), 16, Fraction(4, 5)
    )
    assert not sketches_df.schema["prefix"].dataType.containsNull


def test_handles_empty_input(spark):
    assert remove_duplicate_lines(documents(spark, [])).collect() == []
