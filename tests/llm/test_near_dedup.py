"""Test BagMinHash and near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from claimloom import scratch
from claimloom.llm import near_dedup, queries
from claimloom.llm.bag_minhash import compute_signatures
from claimloom.llm.batches import lengths_to_offsets
from claimloom.llm.near_dedup import find_near_duplicates
from claimloom.llm.words import Bags, mix64
from tests.llm.corpus import documents, misspell_words, generate_text
from tests.support import read_table_rows, values


def make_bags(*weights: dict[int, int]) -> Bags:
    elements = mix64(
        np.array([element for bag in weights for element in bag], np.uint64)
    )
    counts = np.array([count for bag in weights for count in bag.values()])
    return Bags(lengths_to_offsets([len(bag) for bag in weights]), elements, counts)


def similarity(left: Counter, right: Counter) -> float:
    intersection = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return intersection and intersection / (left.total() + right.total() - intersection)


def brute_force_clusters(texts: dict[int, str]) -> list[tuple[int, int]]:
    def count_shingles(words):
        return Counter(
            " ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))
        )

    bags = {
        doc_id: count_shingles(text.lower().split()) for doc_id, text in texts.items()
    }
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if cluster_ids[a] != cluster_ids[b] and similarity(bags[a], bags[b]) >= 0.8:
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = {
                doc_id: low if old_id == high else old_id
                for doc_id, old_id in cluster_ids.items()
            }
    return sorted(cluster_ids.items())


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({1: 1}, {1: 3}),
        ({1: 700_000, 2: 5}, {1: 1_000_000}),
        ({1: 5, 2: 6, 3: 1}, {1: 7, 2: 3, 4: 2}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
        ({1: 9}, {2: 9}),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(one, other):
    signature_size = 20_000
    expected = similarity(Counter(one), Counter(other))
    first, second = compute_signatures(make_bags(one, other), signature_size)
    four_sigma = 4 * (expected * (1 - expected) / signature_size) ** 0.5
    assert np.mean(first == second) == pytest.approx(expected, abs=four_sigma)


def test_early_stopping_and_batching_do_not_change_signatures():
    bag = {element: 1 + element % 7 for element in range(300)}
    element_signatures = compute_signatures(
        make_bags(*({element: count} for element, count in bag.items())), 64
    )
    assert (
        compute_signatures(make_bags(bag), 64)[0] == element_signatures.min(axis=0)
    ).all()


def test_query_matches_brute_force_clustering(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(sample, "documents")}
    expected = brute_force_clusters(texts)
    assert any(texts[doc_id] != texts[cluster_id] for doc_id, cluster_id in expected)
    assert values(queries.near_dedup(spark, sample), "doc_id", "class_id") == expected


def test_skewed_buckets_do_not_drop_matches(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 25)
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(1)
    original = generate_text("original", 70)
    passage = generate_text("passage", 80)
    variants = [
        misspell_words(original, *rng.sample(range(70), n % 3), mark=n)
        for n in range(150)
    ]
    chain = [
        misspell_words(generate_text("chain", 200), *range(0, 7 * n, 7))
        for n in range(0, 28, 3)
    ]
    overlapping = [
        f"{passage} {generate_text(n // 2, 12 + n // 2)} {n}" for n in range(80)
    ]
    repetitive = [f"{'a b c d e ' * repeats}end" for repeats in (10, 11, 30)]
    texts = dict(
        enumerate(rng.sample(variants + chain + overlapping + repetitive, 243))
    )
    actual = values(
        find_near_duplicates(documents(spark, texts.items())), "doc_id", "class_id"
    )
    assert actual == brute_force_clusters(texts)


def test_edge_case_rows_and_threshold_boundary(spark):
    long_text = generate_text("long", 100_000)
    words = generate_text("limit", 104).split()
    records = [
        (1, None),
        (2, ""),
        (None, " \n"),
        (3, "Two words"),
        (4, "two\tWORDS"),
        (5, "two"),
    ]
    records += [
        (6, long_text),
        (6, long_text),
        (7, misspell_words(long_text, 5, 99_000)),
    ]
    records += [
        (8, " ".join(words)),
        (9, " ".join(words[:84])),
        (10, " ".join(words[21:])),
    ]
    result_df = find_near_duplicates(documents(spark, records))
    actual = values(result_df, "doc_id", "class_id", "class_size", "kept")
    assert actual == [
        (None, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 3, 2, True),
        (4, 3, 2, False),
        (5, 5, 1, True),
        (6, 6, 3, False),
        (6, 6, 3, True),
        (7, 6, 3, False),
        (8, 8, 2, True),
        (9, 8, 2, False),
        (10, 10, 1, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
