"""Exact top-k vector search with coarse-to-fine pruning on segment statistics.

If two vectors are split into the same segments, their squared distance is at least the sum of
``n * ((mean_a - mean_b)**2 + (std_a - std_b)**2)`` over the segments (Hwang et al., "A Fast Nearest
Neighbor Search Algorithm by Nonlinear Embedding", 2012), and finer segments give a tighter bound.
Since ``2 a.b = |a|**2 + |b|**2 - |a - b|**2``, this also gives an upper bound on the inner product.

Queries and candidates are both partitioned into blocks, and each task searches one candidate
block for one query block. Neither side is broadcast or has to fit in memory.
"""

import math
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from claimloom.scratch import materialise
from claimloom.session import configure_session

# Target number of vector components per block.
BLOCK_COMPONENTS = 2**19
# Pruning tolerance, relative to the vectors' squared norms. Well above any rounding error.
_SLACK = 1e-9
_LARGEST = 2**63 - 1

type Metric = Literal["inner_product", "squared_distance"]


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    metric: Metric = "inner_product",
) -> DataFrame:
    """Find the top ``k`` candidates for each query. Both inputs need ``vec_id`` and ``embedding``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, ranked by highest inner
    product or lowest squared distance, with ties broken by the smaller id. A query never matches
    its own id, and gets fewer than ``k`` rows if there are too few candidates. Integer vectors give
    exact long scores, clamped to plus or minus the maximum long value.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Shorter
    vectors are zero-padded. Ids are not deduplicated: each query row gets its own ranking, and each
    candidate row is ranked separately. Other columns are ignored, and the result is empty if either
    input is empty.
    """
    if k < 1 or metric not in ("inner_product", "squared_distance"):
        raise ValueError(
            "k must be positive, and metric inner_product or squared_distance."
        )
    configure_session(queries.sparkSession)
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = (
        _prepare_vectors(df, numeric_type) for df in (queries, candidates)
    )
    (num_queries, query_dim), (num_candidates, dim) = (
        df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        for df in (queries, candidates)
    )
    dim = max(query_dim or 0, dim or 0, 1)
    num_query_blocks, num_candidate_blocks = (
        max(1, min(num_rows, math.ceil(num_rows * dim / BLOCK_COMPONENTS)))
        for num_rows in (num_queries, num_candidates)
    )

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ):
        block_id = F.pmod(F.xxhash64("row"), F.lit(num_blocks)).cast("int")
        other_block_id = F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
        replicated = df.select(
            "*", block_id.alias(block_col), other_block_id.alias(other_block_col)
        )
        return replicated.groupBy("across", "down")

    def search_block_pair(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_block(
            _VectorBlock(query_table, dim),
            _VectorBlock(candidate_table, dim),
            k,
            metric,
        )

    block_results = (
        group_by_block_pair(
            queries, "across", num_query_blocks, "down", num_candidate_blocks
        )
        .cogroup(
            group_by_block_pair(
                candidates, "down", num_candidate_blocks, "across", num_query_blocks
            )
        )
        .applyInArrow(
            search_block_pair,
            f"query_row long, query_id long, vec_id long, score {numeric_type}",
        )
    )
    score_order = F.desc("score") if metric == "inner_product" else F.asc("score")
    rank = F.row_number().over(
        Window.partitionBy("query_row").orderBy(score_order, "vec_id")
    )
    ranked = block_results.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def compute_segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Return each segment's mean and standard deviation, scaled by ``sqrt(segment_length)``.

    This scaling preserves norms and never increases distances, so the dot product of two rows of
    statistics is an upper bound on the dot product of the original vectors.
    """
    padded = np.pad(
        vectors.astype(float), ((0, 0), (0, -vectors.shape[1] % segment_length))
    )
    segments = padded.reshape(
        len(padded), padded.shape[1] // segment_length, segment_length
    )
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(
        segment_length
    )


def _prepare_vectors(vectors: DataFrame, numeric_type: str) -> DataFrame:
    """Drop invalid vectors and add a unique row id, so that duplicate ids spread across blocks."""
    is_finite = F.forall(
        "embedding", lambda component: F.abs(component.cast("double")) < math.inf
    )
    return materialise(
        vectors.filter(is_finite & F.col("vec_id").isNotNull()).select(
            F.col("vec_id").cast("long"),
            F.col("embedding").cast(f"array<{numeric_type}>"),
            F.monotonically_increasing_id().alias("row"),
        )
    )


class _VectorBlock:
    """A dense matrix of vectors with segment statistics at each resolution, coarsest first."""

    def __init__(self, rows: pa.Table, dim: int) -> None:
        embeddings = rows["embedding"].combine_chunks()
        components = embeddings.flatten().to_numpy()
        self.ids = rows["vec_id"].to_numpy()
        self.rows = rows["row"].to_numpy()
        self.vectors = np.zeros((len(rows), dim), components.dtype)
        self.vectors[
            np.arange(dim) < embeddings.value_lengths().to_numpy()[:, None]
        ] = components
        self.squares = np.square(self.vectors, dtype=float).sum(axis=1)
        segment_lengths = [
            2 * 4**level for level in range(max(1, (dim - 1).bit_length() // 2))
        ]
        self.levels = [
            compute_segment_statistics(self.vectors, length)
            for length in reversed(segment_lengths)
        ]


def _search_block(
    queries: _VectorBlock, candidates: _VectorBlock, k: int, metric: str
) -> pa.Table:
    """Find each query's top ``k`` matches within one candidate block.

    Distances are negated during the search, so a higher score is better for both metrics.
    """
    is_distance = metric == "squared_distance"
    empty_result = candidates.ids[:0], candidates.vectors[:0, 0]
    results = []
    for row, (query_id, query) in enumerate(
        zip(queries.ids, queries.vectors, strict=True)
    ):
        squared_norm_sums = candidates.squares + queries.squares[row]
        scale, shift = (
            (2, squared_norm_sums * (_SLACK - 1))
            if is_distance
            else (1, squared_norm_sums * _SLACK)
        )
        candidate_indices = np.flatnonzero(candidates.ids != query_id)
        ids, scores = empty_result
        # Use growing batches so most candidates are pruned against a near-final k-th best score.
        for batch in np.split(candidate_indices, [8 * k, 64 * k, 256 * k]):
            if len(scores) == k and scores[-1] != -_LARGEST:
                for candidate_stats, query_stats in zip(
                    candidates.levels, queries.levels, strict=True
                ):
                    batch = batch[
                        scale * (candidate_stats[batch] @ query_stats[row])
                        + shift[batch]
                        >= scores[-1]
                    ]
            ids = np.concatenate([ids, candidates.ids[batch]])
            may_overflow = squared_norm_sums[batch].max(initial=0) > _LARGEST / 4
            batch_scores = _compute_exact_scores(
                candidates.vectors[batch], query, metric, may_overflow
            )
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
        results.append((ids, -scores if is_distance else scores))
    result_counts = np.array([len(ids) for ids, _ in results], np.int64)
    query_columns = {
        "query_row": queries.rows.repeat(result_counts),
        "query_id": queries.ids.repeat(result_counts),
    }
    ids, output_scores = map(np.concatenate, zip(empty_result, *results, strict=True))
    return pa.table({**query_columns, "vec_id": ids, "score": output_scores})


def _compute_exact_scores(
    vectors: np.ndarray, query: np.ndarray, metric: str, may_overflow: bool
) -> np.ndarray:
    if may_overflow and query.dtype == np.int64:
        bigint_scores = _compute_exact_scores(
            vectors.astype(object), query.astype(object), metric, False
        )
        return bigint_scores.clip(-_LARGEST, _LARGEST).astype(np.int64)
    terms = (
        vectors * query if metric == "inner_product" else -np.square(vectors - query)
    )
    return terms.sum(axis=1)
