"""Mix sources to target weights by sampling whole documents.

If a source's target is 2.4 times its size, every document is included twice, plus a sample whose
lengths add up to the remaining 0.4. This subset-sum problem is solved on the source's histogram
of document lengths, which stays small regardless of the number of documents. Documents of each
length are then sampled in a seeded order.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.llm.tables import ROW_KEY, select_keyed_texts, replicate_documents
from claimloom.operators.skew import join_per_key
from claimloom.scratch import materialise_lookup, materialise

# Words of each budget reserved for the knapsack solver. The rest is allocated proportionally across
# lengths, which preserves the source's length distribution and bounds the size of the DP table.
KNAPSACK_WORDS = 65_536

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_LENGTH_CLASS_KEY = ["source", "size"]

type Weights = Mapping[str | None, float] | Callable[[Column], Column]


def make_cyclic_weights(*cycle: float) -> Weights:
    """Return weights that repeat ``cycle`` over the sources, sorted by name with nulls last."""

    def get_weight(source: Column) -> Column:
        source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.array(*map(F.lit, cycle))[source_index % len(cycle)]

    return get_weight


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each of ``documents`` (``doc_id``, ``text``, ``source``) to include.

    Sizes are word counts. The budget, ``budget_share`` of all words, is split across sources by
    ``weights``: a mapping from source name or a function of the source column. Each target is capped
    at ``max_repeats`` times its source's size, and any excess is redistributed by weight.

    Returns one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, the source's
    ``target``, ``copies``, ``taken`` (words across all copies) and ``text_key``. Sampling depends
    only on the rows and ``seed``. A source misses its rounded target only if no subset of the
    documents left for the knapsack fits; it then uses the closest total, the smaller on a tie.

    Null counts as a separate source, and sources without a positive weight contribute nothing. Null
    and blank texts have size 0 and are never sampled. Duplicate rows and rows with null ids count as
    documents. Texts are never truncated, other columns are ignored, and empty input gives an empty
    result.
    """
    size = F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("long").alias("size")
    doc_sizes = materialise(
        select_keyed_texts(documents, "source").select(*ROW_KEY, "source", size)
    )
    length_counts = materialise(doc_sizes.groupBy(*_LENGTH_CLASS_KEY).count())
    targets = _compute_source_targets(length_counts, weights, budget_share, max_repeats)
    length_counts = join_per_key(length_counts, targets, ["source"])

    def compute_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        target = histogram["target"][0].as_py()
        source_size = histogram["source_size"][0].as_py()
        full_passes, remainder = divmod(round(target), max(source_size, 1))
        sizes = histogram["size"].to_numpy()
        counts = histogram["count"].to_numpy()
        histogram = histogram.append_column(
            "passes", [np.where(sizes > 0, full_passes, 0)]
        )
        return histogram.append_column(
            "quota", [fit_budget(sizes, counts, remainder, seed)]
        )

    schema_template = length_counts.withColumns(
        dict.fromkeys(["passes", "quota"], F.lit(None).cast("long"))
    )
    quotas = materialise_lookup(
        length_counts.groupBy("source").applyInArrow(
            compute_quotas, schema_template.schema.toNullable()
        )
    )
    sampled = _sample_by_quota(join_per_key(doc_sizes, quotas, _LENGTH_CLASS_KEY), seed)
    copies = F.col("passes") + F.col("drawn").cast("long")
    return sampled.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
        "text_key",
    )


def mix_sources(documents: DataFrame, weights: Weights, **options) -> DataFrame:
    """Replicate each document, with all its columns, as many times as ``plan_mix`` specifies."""
    plan = plan_mix(documents, weights, **options)
    return replicate_documents(documents, plan, F.col("copies"), also_by=["source"])


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each of the ascending ``sizes`` best fit ``budget`` words."""
    quotas = np.zeros(len(sizes), np.int64)
    total_words = int(sizes @ counts)
    proportional_budget = max(0, budget - KNAPSACK_WORDS)
    cumulative_words = allocated_words = 0
    for index in np.flatnonzero(sizes)[::-1]:
        size = int(sizes[index])
        count = int(counts[index])
        cumulative_words += size * count
        quotas[index] = min(
            count,
            (cumulative_words * proportional_budget // total_words - allocated_words)
            // size,
        )
        allocated_words += size * int(quotas[index])
    return quotas + _solve_knapsack(
        sizes, counts - quotas, budget - allocated_words, seed
    )


def _solve_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Solve bounded subset sum by splitting each count into bundles of 1, 2, 4, ... documents."""
    # A sum of twice the budget or more is no closer than selecting nothing.
    limit = max(2 * budget, 1)
    bundles = []
    for index in np.flatnonzero((sizes > 0) & (sizes < limit)):
        remaining = min(counts[index], (limit - 1) // sizes[index])
        bundle_size = 1
        while remaining > 0:
            bundles.append((index, min(bundle_size, remaining)))
            remaining = remaining - bundle_size
            bundle_size = 2 * bundle_size

    reachable = np.zeros(limit, bool)
    reachable[0] = True
    backpointers = np.zeros(limit, np.int32)
    for bundle_index in np.random.default_rng(seed % 2**64).permutation(len(bundles)):
        if reachable[budget]:
            break
        index, count = bundles[bundle_index]
        bundle_words = sizes[index] * count
        new_sums = (
            np.flatnonzero(reachable[:-bundle_words] > reachable[bundle_words:])
            + bundle_words
        )
        reachable[new_sums], backpointers[new_sums] = True, bundle_index

    sums = np.flatnonzero(reachable)
    remaining_words = sums[np.argmin(np.abs(sums - budget))]
    quotas = np.zeros(len(sizes), np.int64)
    while remaining_words:
        index, count = bundles[backpointers[remaining_words]]
        quotas[index] += count
        remaining_words -= sizes[index] * count
    return quotas


def _compute_source_targets(
    length_counts: DataFrame, weights: Weights, budget_share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's size and target. The global windows see only one row per source.

    Uses water-filling: sources are ordered by when they reach their cap. Each row computes a rate
    assuming earlier sources are capped and the others share the rest. The true rate is the maximum.
    """
    source, weight = F.col("source"), F.col("weight")
    if callable(weights):
        raw_weight = weights(source)
    else:
        cases = (
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        raw_weight = F.coalesce(*cases, F.lit(0.0))
    cap = F.col("source_size") * max_repeats
    global_window = Window.partitionBy()
    cap_order_window = Window.orderBy(F.try_divide(cap, weight), source)
    preceding_window = cap_order_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_preceding(value: Column) -> Column:
        return F.coalesce(
            F.sum(F.when(weight > 0, value)).over(preceding_window), F.lit(0)
        )

    remaining_words = F.sum("source_size").over(
        global_window
    ) * budget_share - sum_preceding(cap)
    remaining_weight = F.sum(weight).over(global_window) - sum_preceding(weight)
    uncapped_target = F.coalesce(F.max("rate").over(global_window) * weight, F.lit(0.0))
    return (
        length_counts.groupBy(source)
        .agg(F.sum(F.col("size") * F.col("count")).alias("source_size"))
        .withColumn("weight", F.greatest(raw_weight.cast("double"), F.lit(0.0)))
        .withColumn("rate", F.try_divide(remaining_words, remaining_weight))
        .select(
            source,
            "source_size",
            F.least(cap.cast("double"), uncapped_target).alias("target"),
        )
    )


def _sample_by_quota(df: DataFrame, seed: int) -> DataFrame:
    """Mark ``quota`` rows of each length class as ``drawn``.

    To avoid skew, a class of n rows is hashed into about sqrt(n) slices. This keeps the window
    partitions small, both for ranking within a slice and for the running total across slices.
    """
    row_hash = F.xxhash64(F.lit(seed), *ROW_KEY)
    df = df.withColumn("slice", F.pmod(row_hash, F.ceil(F.sqrt(F.col("count") / 16))))
    slice_key = [*_LENGTH_CLASS_KEY, "slice"]
    running_total = F.sum("count").over(
        Window.partitionBy(*_LENGTH_CLASS_KEY).orderBy("slice")
    )
    offset = (running_total - F.col("count")).alias("ahead")
    slice_offsets = df.groupBy(*slice_key).count().select(*slice_key, offset)
    rank_in_slice = F.row_number().over(
        Window.partitionBy(*slice_key).orderBy(row_hash, *ROW_KEY)
    )
    with_offsets = join_per_key(df, materialise_lookup(slice_offsets), slice_key)
    return with_offsets.withColumn(
        "drawn", F.col("ahead") + rank_in_slice <= F.col("quota")
    )
