"""Detection of licence texts and notices using the Dice coefficient of word bigrams.

A licence rarely makes up a whole document, so matching is done on passages: spans with closely
spaced template bigrams. A passage of ``n`` bigrams can only reach a coefficient of ``t`` against
templates with ``n * t / (2 - t)`` to ``n * (2 - t) / t`` bigrams, so templates outside that size
range are pruned.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimloom.llm.batches import map_text_batches
from claimloom.llm.license_templates import TEMPLATES
from claimloom.llm.words import (
    GOLDEN_GAMMA,
    Words,
    lookup_hashes,
    offsets_to_list_indices,
)

# Spelling variants found in licence texts, mapped to their canonical form.
_SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "https": "http",
}

# Passage segmentation rules: the maximum gap of unmatched bigrams between two template bigrams
# (to allow for a filled-in name, for example), and whether to split at line breaks.
_PASSAGE_RULES = ((12, False), (2, False), (0, False), (2, True), (0, True))
_EPSILON = 1e-9


def find_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.85,
) -> DataFrame:
    """Scan the full text of ``documents`` (``doc_id``, ``text``) for licences, without a shuffle.

    ``templates`` are (licence name, template text) pairs. Matching ignores case, punctuation,
    layout and British spelling variants.

    Returns one row per input row: ``doc_id`` and ``matches``. Each match has the ``license``, the
    ``dice`` coefficient (at least ``threshold``), and the passage's zero-based ``first_line`` and
    ``last_line``. Passages do not overlap and are ranked by shared bigram count, weighted by the
    coefficient. Ties between templates are broken by name in ascending order.

    Null or empty text has no matches. Ids are passed through, so they may be null or duplicated.
    Texts are never truncated, other columns are ignored, and empty input produces an empty
    result.
    """
    matcher = LicenseMatcher(templates, threshold)
    matches_type = "array<struct<license: string, dice: double, first_line: long, last_line: long>>"
    texts = documents.select("doc_id", "text")
    return map_text_batches(
        texts, lambda batch: (matcher.matches(batch),), f"matches {matches_type}"
    )


class _Match(NamedTuple):
    name: str
    dice: float
    shared: np.ndarray


class LicenseMatcher:
    """Matches texts against licence templates, stored as bigram sets sorted by size."""

    def __init__(self, templates: Sequence[tuple[str, str]], threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1.")
        self._threshold = threshold
        self._least_ratio = threshold / (2 - threshold) - _EPSILON
        spellings = pa.array([" ".join(pair) for pair in _SPELLING_VARIANTS.items()])
        self._spellings = Words.of(spellings).hashes().reshape(-1, 2)
        words, bigrams = self._bigrams(
            pa.array([text for _, text in templates], pa.string())
        )
        bigram_sets = [
            frozenset(bigrams[a : max(a, b - 1)].tolist())
            for a, b in pairwise(words.offsets)
        ]
        if not bigram_sets or not all(bigram_sets):
            raise ValueError("There must be templates, each of at least two words.")
        named_sets = zip((name for name, _ in templates), bigram_sets, strict=True)
        self._templates = sorted(named_sets, key=lambda template: len(template[1]))
        self._sizes = [len(bigrams) for _, bigrams in self._templates]
        self._known = np.array(sorted(frozenset().union(*bigram_sets)), np.uint64)

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's matches as (licence, Dice coefficient, first line, last line)."""
        words, bigrams = self._bigrams(texts)
        text_indices = offsets_to_list_indices(words.offsets)
        line_ends = np.flatnonzero(words.data == ord("\n"))
        candidates = []
        for start, end in set(self._passages(words, bigrams, text_indices, line_ends)):
            if best := self._closest(bigrams[start:end]):
                # Trim to the shared bigrams, since the edges may belong to an adjacent notice.
                shared_indices = start + np.flatnonzero(
                    np.isin(bigrams[start:end], best.shared)
                )
                start = shared_indices[0]
                end = shared_indices[-1] + 1
                best = self._closest(bigrams[start:end])
                candidates.append(
                    (-len(best.shared) * best.dice, start, end, best.name, best.dice)
                )

        results = [[] for _ in range(len(texts))]
        matched_mask = np.zeros(len(bigrams), bool)
        for _, start, end, name, dice in sorted(candidates):
            if not matched_mask[start:end].any():
                matched_mask[start:end] = True
                byte_offsets = (
                    words.text_starts[text_indices[start]],
                    words.starts[start],
                    words.starts[end],
                )
                base_line, first_line, last_line = np.searchsorted(
                    line_ends, byte_offsets
                ).tolist()
                results[text_indices[start]].append(
                    (name, dice, first_line - base_line, last_line - base_line)
                )
        return results

    def _closest(self, bigrams: np.ndarray) -> _Match | None:
        passage = frozenset(bigrams.tolist())
        start = bisect_left(self._sizes, len(passage) * self._least_ratio)
        end = bisect_right(self._sizes, len(passage) / self._least_ratio)
        candidates = []
        for name, template in self._templates[start:end]:
            shared = passage & template
            if (
                dice := 2 * len(shared) / (len(passage) + len(template))
            ) >= self._threshold:
                candidates.append(_Match(name, dice, np.fromiter(shared, np.uint64)))
        return min(
            candidates, key=lambda match: (-match.dice, match.name), default=None
        )

    def _bigrams(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        """Return the words and their bigram hashes. Bigram ``i`` spans words ``i`` and ``i + 1``."""
        words = Words.of(texts, strip_punctuation=True)
        hashes = words.hashes()
        for variant, canonical in self._spellings:
            hashes[hashes == variant] = canonical
        return words, hashes[:-1] * GOLDEN_GAMMA + hashes[1:]

    def _passages(
        self,
        words: Words,
        bigrams: np.ndarray,
        text_indices: np.ndarray,
        line_ends: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        hits, _ = lookup_hashes(bigrams, self._known)
        hits = hits[text_indices[hits] == text_indices[hits + 1]]
        start_lines, end_lines = (
            np.searchsorted(line_ends, words.starts[indices])
            for indices in (hits, hits + 1)
        )
        same_line = start_lines == end_lines
        for max_gap, split_on_newline in _PASSAGE_RULES:
            indices, group_ids = (
                (hits[same_line], start_lines[same_line])
                if split_on_newline
                else (hits, text_indices[hits])
            )
            boundaries = (
                np.flatnonzero(
                    (np.diff(indices) > max_gap + 1) | (np.diff(group_ids) != 0)
                )
                + 1
            )
            starts = np.concatenate([[0], boundaries])
            ends = np.concatenate([boundaries, [len(indices)]])
            has_min_hits = ends - starts >= self._sizes[0] * self._least_ratio
            yield from zip(
                indices[starts[has_min_hits]].tolist(),
                (indices[ends[has_min_hits] - 1] + 1).tolist(),
            )
