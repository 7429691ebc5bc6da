"""Tests for budget fitting and source mixing."""

from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm import queries
from claimloom.llm.mixing import make_cyclic_weights, fit_budget, mix_sources, plan_mix
from tests.llm.corpus import documents
from tests.support import group_by, rows, read_table_rows, values


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    targets, budget = {}, sum(sizes.values())
    while True:
        uncapped_weight = sum(weights[name] for name in sizes.keys() - targets)
        budget_per_weight = (budget - sum(targets.values())) / uncapped_weight
        allocations = {
            name: budget_per_weight * weights[name] for name in sizes.keys() - targets
        }
        capped_targets = {
            name: 3 * sizes[name]
            for name in allocations
            if allocations[name] > 3 * sizes[name]
        }
        if not capped_targets:
            return targets | allocations
        targets |= capped_targets


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(0, 90), st.integers(1, 6), min_size=1, max_size=6),
    st.floats(0, 1),
)
def test_knapsack_finds_closest_subset_sum(histogram, budget_fraction):
    sizes, counts = np.array(sorted(histogram.items())).T
    budget, subset_sums = round(budget_fraction * (sizes @ counts)), {0}
    for size in np.repeat(sizes, counts):
        subset_sums |= {total + size for total in subset_sums}
    selected_counts = fit_budget(sizes, counts, budget)
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert selected_counts @ sizes == min(
        subset_sums, key=lambda total: (abs(total - budget), total)
    )


def test_meets_large_budget_exactly_and_preserves_length_distribution():
    sizes = np.arange(1, 20_001)
    counts, budget = 10**9 // sizes, 7_000_000_000_001
    selected_counts = fit_budget(sizes, counts, budget)
    assert selected_counts @ sizes == budget
    assert selected_counts / counts == pytest.approx(0.35, abs=0.001)


def test_query_meets_all_source_targets(spark, sample):
    rows_by_source = group_by(
        rows(queries.source_mix(spark, sample)), lambda row: row["source"]
    )
    sizes = Counter()
    for row in read_table_rows(sample, "documents"):
        sizes[row["source"]] += len(row["text"].split())
    targets = compute_expected_targets(
        sizes, dict(zip(sorted(sizes), cycle([1, 2, 3])))
    )
    assert rows_by_source.keys() == targets.keys()
    for name, source_rows in rows_by_source.items():
        assert all(row["target"] == pytest.approx(targets[name]) for row in source_rows)
        assert {row["source_size"] for row in source_rows} == {sizes[name]}
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            targets[name], rel=0.002
        )
        assert all(
            row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
            for row in source_rows
        )


def test_handles_edge_case_rows_and_redistributes_budget_from_capped_sources(spark):
    records = [
        (1, "w " * 100_000, "B"),
        (2, None, "a"),
        (3, " \t", "a"),
        (None, "w\vw", None),
    ]
    records += [(4, "w\N{NO-BREAK SPACE}w", "é")] * 2
    plan_df = plan_mix(documents(spark, records), make_cyclic_weights(1, 2, 3))
    assert values(plan_df, "doc_id", "size", "source_size", "target", "copies") == [
        (None, 2, 2, 6, 3),
        (1, 100_000, 100_000, 99_992, 1),
        (2, 0, 0, 0, 0),
        (3, 0, 0, 0, 0),
        *[(4, 1, 2, 6, 3)] * 2,
    ]


def test_sampling_of_equal_length_documents_depends_only_on_seed(spark):
    input_df = documents(spark, [(n, "one two three", "crowd") for n in range(3000)])

    def sample_doc_ids(df, seed):
        return values(
            plan_mix(df, {"crowd": 1}, 0.4, seed=seed).filter("copies = 1"), "doc_id"
        )

    baseline_ids = sample_doc_ids(input_df, seed=1)
    assert len(baseline_ids) == 1200
    assert (
        sample_doc_ids(input_df.repartition(7), seed=1)
        == baseline_ids
        != sample_doc_ids(input_df, seed=2)
    )


def test_mix_upsamples_and_downsamples_whole_rows(spark):
    records = [
        (1, "w w", "rare"),
        *[(2, "w w", "common")] * 6,
        (2, "w w", "unweighted"),
    ]
    input_df = documents(spark, records)
    mixed_df = mix_sources(input_df, {"rare": 3, "common": 5})
    assert mixed_df.columns == input_df.columns
    assert (
        values(mixed_df, "doc_id", "source") == [(1, "rare")] * 3 + [(2, "common")] * 5
    )


def test_handles_empty_input(spark):
    assert plan_mix(documents(spark, []), {}).collect() == []
