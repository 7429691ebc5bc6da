"""Exact top-k search over sparse, non-negative vectors using a block-max inverted index.

Vectors are partitioned into blocks, and each term's posting list stores its maximum weight per
block (Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011). Summing
these maxima over the query terms gives an upper bound on every score in a block. Blocks are scored
in descending order of upper bound until no remaining block can reach the k-th best score.
"""

import numpy as np

from claimloom.llm.batches import concat_ranges, find_run_starts
from claimloom.llm.words import offsets_to_list_indices


class BlockMaxIndex:
    """Inverted index over CSR vectors, where vector ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    def __init__(
        self,
        offsets: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        dimensions: int,
        block_size: int = 64,
    ) -> None:
        vector_ids = offsets_to_list_indices(offsets)
        # Cluster vectors into blocks by their highest-weighted term to tighten the upper bounds.
        top_terms = np.full(len(offsets) - 1, dimensions)
        top_term_idx = np.lexsort((-weights, vector_ids))[find_run_starts(vector_ids)]
        top_terms[vector_ids[top_term_idx]] = terms[top_term_idx]
        self._vector_at = np.argsort(top_terms, kind="stable")
        positions = np.argsort(self._vector_at)[vector_ids]

        order = np.lexsort((positions, terms))
        terms = terms[order]
        self._seats = positions[order]
        self._weights = weights[order]
        self._starts = find_run_starts(terms, self._seats // block_size)
        self._lengths = np.diff(self._starts, append=len(terms))
        self._blocks = self._seats[self._starts] // block_size
        self._maxima = np.maximum.reduceat(self._weights, self._starts)
        self._term_offsets = np.searchsorted(
            terms[self._starts], np.arange(dimensions + 1)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the ``k`` vectors with the highest positive dot product.

        Ties are broken by input order.
        """
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        if not len(terms):
            return top_ids, scores
        counts = self._term_offsets[terms + 1] - self._term_offsets[terms]
        runs = concat_ranges(self._term_offsets[terms], counts)
        query_weights = np.repeat(weights, counts)
        # Bounds and scores are summed in the same term order, so bounds hold despite rounding.
        upper_bounds = np.bincount(
            self._blocks[runs], query_weights * self._maxima[runs]
        )
        block_order = np.argsort(-upper_bounds, kind="stable")
        block_ranks = np.argsort(block_order)[self._blocks[runs]]

        num_scored = 0
        num_candidates = np.count_nonzero(upper_bounds)
        while num_scored < num_candidates:
            batch_end = min(num_candidates, 4 * num_scored + 2)
            in_batch = (block_ranks >= num_scored) & (block_ranks < batch_end)
            lengths = self._lengths[runs[in_batch]]
            postings = concat_ranges(self._starts[runs[in_batch]], lengths)
            positions, inverse = np.unique(self._seats[postings], return_inverse=True)
            dot_products = np.bincount(
                inverse,
                np.repeat(query_weights[in_batch], lengths) * self._weights[postings],
            )
            top_ids = np.concatenate([top_ids, self._vector_at[positions]])
            scores = np.concatenate([scores, dot_products])
            top_k = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_k]
            scores = scores[top_k]
            num_scored = batch_end
            if len(top_ids) == k:
                num_candidates = np.count_nonzero(upper_bounds >= scores[-1])
        return top_ids, scores
