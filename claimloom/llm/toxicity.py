"""Toxicity scoring with a k-nearest-neighbour classifier over labelled examples.

Texts are represented as TF-IDF vectors of words and stems and compared by exact cosine similarity.
Over the full vocabulary, similarity reflects topic rather than a few abusive words. So, as is
standard for kNN text classifiers (Yang and Pedersen, 1997), feature selection keeps only terms
significantly associated with the toxic label. One extra dimension holds the total word count, so
that an isolated term does not make an ordinary text look toxic. Term frequencies are scaled by cube
root because, unlike log scaling, it preserves a vector's direction when the text is repeated.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.bag_minhash import compute_band_keys
from claimloom.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    map_text_batches,
    share,
)
from claimloom.llm.block_max import BlockMaxIndex
from claimloom.llm.tables import ROW_KEY, select_keyed_texts
from claimloom.llm.words import (
    Bags,
    Words,
    lookup_hashes,
    mix64,
    offsets_to_list_indices,
)
from claimloom.operators.skew import join_per_key
from claimloom.scratch import materialise_lookup, materialise

_STEM_LENGTH = 4
# Texts that collide in any of these short LSH bands are near-duplicates and count as one example.
_FAMILY_BANDS = 16
_FAMILY_BAND_ROWS = 3
_FAMILY_SHINGLE = 2
# Minimum number of examples containing a term, and minimum toxic odds ratio, for it to be selected.
_MIN_EXAMPLES_OF_TERM, _MIN_ODDS_RATIO = 3, 4
# Cap on a term's count per example during feature selection.
_MAX_REPEATS = 3
_TERM_COUNT_COLUMNS = ["terms", "counts"]

_SparseVector = tuple[tuple[int, float], ...]


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    k: int = 15,
    max_examples: int = 20_000,
    max_terms: int = 1_000,
    expected_false_positives: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Score ``documents`` (``doc_id``, ``text``) using ``labels`` (``doc_id``, ``toxic``: 0 or 1).

    The training set is a seeded sample of at most ``max_examples`` labelled documents, and the
    vocabulary has at most ``max_terms`` of their terms. These two limits bound the size of the
    broadcast index; document frequencies are computed over all documents. The significance level
    is set so that about ``expected_false_positives`` terms pass by chance. The ``k`` nearest
    examples vote, weighted by cosine similarity, and Platt scaling fitted on leave-one-out votes
    converts the toxic vote margin to a probability.

    Returns one row per input row: ``doc_id``, ``score``, ``predicted`` (1 if the score is at least
    0.5), ``neighbours`` and ``text_key``. The neighbours (``doc_id``, ``similarity``, ``toxic``)
    explain the score and are sorted nearest first, with ties broken by the smaller id. A row's
    score depends only on its text.

    Null or empty text is scored like any text with no vocabulary terms. If there are no examples,
    all scores are 0. Null labels and labels with a null id are ignored, and conflicting labels
    resolve to toxic. Rows with null or duplicate ids are scored normally. Texts are never
    truncated, other columns are ignored, and empty input gives an empty result.
    """
    texts = select_keyed_texts(documents)
    examples = _sample_examples(texts, labels, max_examples, seed)
    vocabulary = _select_vocabulary(examples, max_terms, expected_false_positives)
    term_counts = materialise(_count_terms(texts, vocabulary))
    training_set = (
        _count_terms(examples, vocabulary).toArrow().sort_by("doc_id").combine_chunks()
    )
    get_classifier = share(
        documents.sparkSession,
        _KnnClassifier(training_set, _idf(term_counts, len(vocabulary) + 1), k),
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(get_classifier().judge, filter(len, batches))

    id_type = texts.schema["doc_id"].dataType.simpleString()
    neighbours_type = (
        f"array<struct<doc_id: {id_type}, similarity: double, toxic: int>>"
    )
    schema = (
        f"doc_id {id_type}, text_key long, score double, neighbours {neighbours_type}"
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = term_counts.mapInArrow(score_batches, schema)
    return scored.select("doc_id", "score", predicted, "neighbours", "text_key")


def drop_toxic(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Filter out documents that ``score_toxicity`` predicts to be toxic, keeping all columns."""
    scored = score_toxicity(documents, labels, **options)
    toxic_keys = materialise_lookup(
        scored.filter(F.col("predicted") == 1).select(*ROW_KEY).distinct()
    )
    keyed_docs = select_keyed_texts(documents, F.struct("*").alias("document"))
    return join_per_key(keyed_docs, toxic_keys, ROW_KEY, "left_anti").select(
        "document.*"
    )


class _KnnClassifier:
    """A kNN classifier over indexed examples, calibrated with Platt scaling."""

    def __init__(self, examples: pa.Table, idf: np.ndarray, k: int) -> None:
        self._idf, self._k = idf, k
        self._ids = examples["doc_id"].combine_chunks()
        self._toxic = examples["toxic"].to_numpy()
        vectors = self._unit_vectors(
            *(examples[name].combine_chunks() for name in _TERM_COUNT_COLUMNS)
        )
        # Ties go to the smaller id, so only the first k + 1 identical vectors can be neighbours.
        occurrences, indexed = Counter(), []
        for vector in vectors:
            occurrences[vector] += 1
            indexed.append(vector if occurrences[vector] <= k + 1 else ())
        offsets = lengths_to_offsets([len(vector) for vector in indexed])
        self._index = BlockMaxIndex(
            offsets, *_to_sparse_arrays(chain.from_iterable(indexed)), len(idf)
        )
        votes = [
            self._vote(indices[indices != i][:k], similarities[indices != i][:k])
            for i, (indices, similarities) in enumerate(self._nearest(vectors, k + 1))
        ]
        self._slope, self._intercept = _fit_platt_scaling(np.array(votes), self._toxic)

    def judge(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Score a batch, replacing ``terms`` and ``counts`` with ``score`` and ``neighbours``."""
        nearest = self._nearest(
            self._unit_vectors(*batch.select(_TERM_COUNT_COLUMNS).columns), self._k
        )
        votes = np.array([self._vote(*neighbours) for neighbours in nearest])
        indices, similarities = map(np.concatenate, zip(*nearest, strict=True))
        neighbour_structs = pa.StructArray.from_arrays(
            [self._ids.take(indices), similarities, self._toxic[indices]],
            ["doc_id", "similarity", "toxic"],
        )
        offsets = pa.array(
            lengths_to_offsets([len(indices) for indices, _ in nearest]), pa.int32()
        )
        return (
            batch.drop_columns(_TERM_COUNT_COLUMNS)
            .append_column(
                "score", pa.array(_sigmoid(self._slope * votes + self._intercept))
            )
            .append_column(
                "neighbours", pa.ListArray.from_arrays(offsets, neighbour_structs)
            )
        )

    def _nearest(
        self, vectors: list[_SparseVector], k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        results = {
            vector: self._index.nearest(*_to_sparse_arrays(vector), k)
            for vector in set(vectors)
        }
        return [results[vector] for vector in vectors]

    def _vote(self, indices: np.ndarray, similarities: np.ndarray) -> float:
        return similarities @ (2 * self._toxic[indices] - 1) / self._k

    def _unit_vectors(
        self, terms: pa.ListArray, counts: pa.ListArray
    ) -> list[_SparseVector]:
        offsets = lengths_to_offsets(terms.value_lengths().to_numpy())
        term_ids = terms.flatten().to_numpy()
        row_indices = offsets_to_list_indices(offsets)
        weights = np.cbrt(counts.flatten().to_numpy()) * self._idf[term_ids]
        weights /= np.sqrt(np.bincount(row_indices, weights**2))[row_indices]
        entries = list(zip(term_ids.tolist(), weights.tolist(), strict=True))
        return [tuple(entries[start:end]) for start, end in pairwise(offsets.tolist())]


def _to_sparse_arrays(
    entries: Iterable[tuple[int, float]],
) -> tuple[np.ndarray, np.ndarray]:
    terms, weights = np.array(list(entries)).reshape(-1, 2).T
    return terms.astype(np.int64), weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with Newton's method and return the slope and intercept.

    Smoothed targets keep the coefficients finite when the classes are perfectly separable.
    """
    if not len(votes):
        return 0.0, -math.inf
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    features = np.column_stack([votes - votes.mean(), np.ones(len(votes))])

    def log_loss(coeffs: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, features @ coeffs) - targets * (features @ coeffs)
        )

    coeffs = np.zeros(2)
    for _ in range(30):
        probs = _sigmoid(features @ coeffs)
        hessian = features.T * (probs * (1 - probs)) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - probs))
        coeffs = min(
            (coeffs + step * step_size for step_size in (1, 1 / 4, 1 / 32, 0)),
            key=log_loss,
        )
    return coeffs[0], coeffs[1] - coeffs[0] * votes.mean()


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled texts and remove near-duplicates within each label.

    Without deduplication, many copies of one toxic text would make all its words look toxic.
    """
    toxic = F.col("toxic").cast("int")
    sampled_labels = (
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
        .join(texts.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
        .limit(max_examples)
    )
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id")
    sample = materialise(
        labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )

    def compute_lsh_keys(batch: pa.Array) -> tuple:
        bags = Bags.of(*Words.of(batch).shingles(_FAMILY_SHINGLE))
        keys = compute_band_keys(bags, _FAMILY_BANDS, _FAMILY_BAND_ROWS, seed)
        return (to_list_array(np.arange(len(keys) + 1) * _FAMILY_BANDS, keys.ravel()),)

    representative_ids = (
        map_text_batches(sample, compute_lsh_keys, "families array<long>")
        .select("doc_id", "toxic", F.explode("families").alias("family"))
        .groupBy("family", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
        .filter(F.col("count") == _FAMILY_BANDS)
    )
    return sample.join(materialise_lookup(representative_ids), "doc_id", "left_semi")


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and the hashes of every word and its stem."""
    words = Words.of(texts, strip_punctuation=True)
    term_hashes = np.column_stack(
        [words.hashes(), mix64(words.stems(_STEM_LENGTH).hashes())]
    )
    return 2 * words.offsets, term_hashes.ravel()


def _select_vocabulary(
    examples: DataFrame, max_terms: int, expected_false_positives: float
) -> np.ndarray:
    """Return sorted hashes of the terms associated with the toxic label.

    Terms are selected with a likelihood-ratio test (G-test).
    """

    def count_capped_terms(texts: pa.Array) -> tuple:
        bags = Bags.of(*_hash_terms(texts))
        counts = np.minimum(bags.counts, _MAX_REPEATS)
        return to_list_array(bags.offsets, bags.elements), to_list_array(
            bags.offsets, counts
        )

    term_count = F.col("held")
    toxic_count = F.col("hits")
    term_stats = materialise(
        map_text_batches(
            examples, count_capped_terms, "term array<long>, uses array<int>"
        )
        .select("toxic", F.inline(F.arrays_zip("term", "uses")))
        .groupBy("term")
        .agg(
            F.count("*").alias("examples"),
            F.sum("uses").alias("held"),
            F.sum(F.col("uses") * F.col("toxic")).alias("hits"),
        )
    )
    has_min_support = F.col("examples") >= _MIN_EXAMPLES_OF_TERM
    total, toxic_total, num_tests = term_stats.agg(
        F.sum(term_count), F.sum(toxic_count), F.count_if(has_min_support)
    ).first()
    if not num_tests or toxic_total in (0, total):
        return np.empty(0, np.uint64)

    def g_test_cell(observed: Column, row_total: Column, class_total: int) -> Column:
        return F.when(
            observed > 0,
            2 * observed * F.log(observed / row_total * (total / class_total)),
        ).otherwise(0.0)

    clean_total = total - toxic_total
    clean_count = term_count - toxic_count
    g_statistic = (
        g_test_cell(toxic_count, term_count, toxic_total)
        + g_test_cell(clean_count, term_count, clean_total)
        + g_test_cell(toxic_total - toxic_count, total - term_count, toxic_total)
        + g_test_cell(clean_total - clean_count, total - term_count, clean_total)
    )
    alpha = min(1.0, expected_false_positives / num_tests)
    top_terms = (
        term_stats.filter(
            has_min_support & (g_statistic >= NormalDist().inv_cdf(alpha / 2) ** 2)
        )
        .filter(
            toxic_count / toxic_total >= clean_count / clean_total * _MIN_ODDS_RATIO
        )
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    return np.sort(top_terms.toArrow()["term"].to_numpy().view(np.uint64))


def _count_terms(df: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Replace ``text`` with ``terms`` (vocabulary indices) and their ``counts``.

    The extra index ``len(vocabulary)`` holds the total word count, with a minimum of 1.
    """

    def count_batch(texts: pa.Array) -> tuple:
        offsets, hashes = _hash_terms(texts)
        positions, term_ids = lookup_hashes(hashes, vocabulary)
        bags = Bags.of(np.searchsorted(positions, offsets), term_ids)
        terms = np.insert(bags.elements, bags.offsets[1:], len(vocabulary))
        counts = np.insert(
            bags.counts, bags.offsets[1:], np.maximum(np.diff(offsets) // 2, 1)
        )
        output_offsets = bags.offsets + np.arange(len(offsets))
        return to_list_array(output_offsets, terms), to_list_array(
            output_offsets, counts
        )

    return map_text_batches(df, count_batch, "terms array<int>, counts array<int>")


def _idf(term_counts: DataFrame, num_features: int) -> np.ndarray:
    docs_per_term = (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freq = np.zeros(num_features)
    doc_freq[docs_per_term["term"].to_numpy()] = docs_per_term["count"].to_numpy()
    return 1 + np.log((1 + term_counts.count()) / (1 + doc_freq))
