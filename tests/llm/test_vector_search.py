"""Test top-k vector search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from claimloom.llm import queries, vector_search
from claimloom.llm.vector_search import compute_segment_statistics, search_top_k
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows, run_sql, values

COLUMNS = "query_id", "rank", "vec_id", "score"


def make_vectors_df(spark, records, element_type="long"):
    schema = f"vec_id long, embedding array<{element_type}>"
    return add_conflicting_columns(spark.createDataFrame(records, schema))


def test_lower_bounds_hold_and_tighten_from_coarse_to_fine():
    left, right = np.random.default_rng(0).normal(size=(2, 500, 64)).cumsum(axis=2)
    diffs = [
        compute_segment_statistics(left, n) - compute_segment_statistics(right, n)
        for n in (32, 8, 2)
    ]
    distances = [np.square(diff).sum(axis=1) for diff in (*diffs, left - right)]
    assert (np.diff(distances, axis=0) > -1e-9).all()
    assert np.mean(distances[0] / distances[-1]) > 0.5


def test_query_matches_reference_sql(spark, sample):
    expected = run_sql(queries.TOP_INNER_PRODUCTS_SQL, sample)
    assert_same_rows(queries.top_inner_products(spark, sample), expected)


@pytest.mark.parametrize(
    ("metric", "sign"), [("inner_product", -1), ("squared_distance", 1)]
)
def test_multi_block_search_handles_ties_and_duplicate_vectors(
    spark, monkeypatch, metric, sign
):
    monkeypatch.setattr(vector_search, "BLOCK_COMPONENTS", 11 * 150)
    matrix = np.random.default_rng(1).integers(-3, 4, (900, 11))
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    expected = []
    for query_id in range(0, 900, 4):
        query = matrix[query_id]
        scores = matrix @ query if sign < 0 else np.square(matrix - query).sum(axis=1)
        ranked_ids = [
            n for n in np.argsort(sign * scores, kind="stable") if n != query_id
        ]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(ranked_ids[:3], 1)
        ]
    assert (
        values(
            search_top_k(vectors_df.filter("vec_id % 4 = 0"), vectors_df, 3, metric),
            *COLUMNS,
        )
        == expected
    )


def test_edge_case_vectors(spark, tmp_path):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    records = [
        (0, [1.0, -0.0001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 2.0, 9.0]),
    ]
    records += [(4, [2.0**40, 1.0]), (5, [-1e30, 1.0])]
    records += [
        (None, [1.0, 1.0]),
        *((100 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
    ]
    make_vectors_df(spark, records, "float").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = values(queries.top_inner_products(spark, str(tmp_path)), *COLUMNS)
    expected_matches = [
        (4, 2**60 - 1024),
        *[(1, 1024 * 512)] * 2,
        (2, 0),
        (3, -2048),
        (5, 1 - 2**63),
    ]
    assert actual == [
        (0, rank, *match) for rank, match in enumerate(expected_matches, 1)
    ]


def test_search_includes_all_rows_with_duplicate_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_COMPONENTS", 20)
    records = [(0, [1.0]), (0, [-1.0]), *((7, [float(n)]) for n in range(1, 101))]
    make_vectors_df(spark, records, "float").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = values(queries.top_inner_products(spark, str(tmp_path)), *COLUMNS)
    assert actual == [
        (0, rank, 7, n * 2**20) for rank in range(1, 11) for n in (-rank, 101 - rank)
    ]


def test_fractional_values_and_empty_inputs(spark):
    df = make_vectors_df(spark, [(1, [0.5]), (2, [0.25]), (3, [math.nan])], "double")
    assert values(search_top_k(df, df), *COLUMNS) == [
        (1, 1, 2, 0.125),
        (2, 1, 1, 0.125),
    ]
    assert (
        search_top_k(df, df.limit(0)).collect()
        == search_top_k(df.limit(0), df).collect()
        == []
    )
