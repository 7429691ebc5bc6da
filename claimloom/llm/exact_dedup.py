"""Exact deduplication of documents by normalised text.

Each task counts its documents' fingerprints in quotient filters, one per shard of the fingerprint
space, and the filters are then merged by shard. A fingerprint with a count of one guarantees that
its text is unique, so only the remaining candidates are shuffled and compared byte for byte.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.batches import find_run_starts
from claimloom.llm.quotient_filter import QuotientFilter
from claimloom.llm.tables import (
    ROW_KEY,
    select_keyed_texts,
    row_sort_keys,
    replicate_documents,
)
from claimloom.operators.skew import join_per_key
from claimloom.scratch import materialise_lookup, materialise

# Approximate number of fingerprints per merged filter, regardless of how often each one repeats.
SHARD_ROWS = 1_000_000
_BATCHES_PER_FILTER = 200

type Normalise = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), " \t\n\v\f\r", text)


def find_exact_duplicates(
    documents: DataFrame,
    normalise: Normalise = without_white_space,
    fingerprint_bits: int = 64,
) -> DataFrame:
    """Group ``documents`` (``doc_id``, ``text``) by their normalised text.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the id of the retained row),
    ``group_size``, ``kept``, ``text_sha256`` of the normalised text, and ``text_key``. The row
    with the most characters is retained, with ties broken by the smallest id. Lowering
    ``fingerprint_bits`` increases the number of texts compared but never changes the result.

    Null text is treated as empty and matches all blank texts. Null ids sort last in tie-breaks.
    Identical rows are ordinary duplicates: each is returned and counted, and at most one is
    ``kept``. Texts are never truncated, other columns are ignored, and empty input produces an
    empty result.
    """
    if not 1 <= fingerprint_bits <= 64:
        raise ValueError("fingerprint_bits must be between 1 and 64.")
    texts = select_keyed_texts(documents).withColumn("normal", normalise(F.col("text")))
    sha256 = F.sha2("normal", 256).alias("text_sha256")
    fingerprint = F.shiftleft(F.xxhash64("text_sha256"), 64 - fingerprint_bits)
    digests = materialise(
        texts.select(*ROW_KEY, sha256).withColumn("fingerprint", fingerprint)
    )

    duplicate_fingerprints = materialise_lookup(
        find_duplicate_fingerprints(digests.select("fingerprint"))
    )
    candidates = join_per_key(
        digests, duplicate_fingerprints, ["fingerprint"], "left_semi"
    )
    candidates = materialise_lookup(
        candidates.select(*ROW_KEY, "text_sha256").distinct()
    )
    unique_rows = join_per_key(
        digests, duplicate_fingerprints, ["fingerprint"], "left_anti"
    ).select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "text_sha256",
        "text_key",
    )
    return unique_rows.unionByName(
        _group_by_text(join_per_key(texts, candidates, ROW_KEY))
    )


def drop_exact_duplicates(
    documents: DataFrame, normalise: Normalise = without_white_space
) -> DataFrame:
    """Return the row that ``find_exact_duplicates`` retains for each group, with all columns."""
    return replicate_documents(
        documents, find_exact_duplicates(documents, normalise), F.col("kept")
    )


def find_duplicate_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Return the values that occur more than once in the non-null long column ``fingerprint``."""
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    num_shards = np.uint64(
        max(parallelism, math.ceil(fingerprints.count() / SHARD_ROWS))
    )

    def build_filters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(filter(len, batches), _BATCHES_PER_FILTER):
            values = (
                pa.Table.from_batches(batch_group)["fingerprint"]
                .to_numpy()
                .view(np.uint64)
            )
            values = values[np.argsort(values % num_shards)]
            starts = find_run_starts(values % num_shards)
            filters = [
                QuotientFilter.of(part).to_bytes()
                for part in np.split(values, starts[1:])
            ]
            shard_ids = (values[starts] % num_shards).astype(np.int64)
            yield pa.record_batch({"shard": shard_ids, "filter": filters})

    def find_shard_duplicates(shard: pa.Table) -> pa.Table:
        filters = [
            QuotientFilter.from_bytes(serialised)
            for serialised in shard["filter"].to_pylist()
        ]
        values, counts = QuotientFilter.merged(filters).entries()
        return pa.table({"fingerprint": values[counts > 1].view(np.int64)})

    partial_filters = fingerprints.mapInArrow(
        build_filters, "shard long, filter binary"
    )
    return partial_filters.groupBy("shard").applyInArrow(
        find_shard_duplicates, "fingerprint long"
    )


def _group_by_text(candidates: DataFrame) -> DataFrame:
    """Group duplicate candidates by their full normalised text.

    Partial aggregation reduces a large group to one row per task before the shuffle.
    """
    group_keys = ["text_sha256", "normal"]
    rows = materialise(
        candidates.select(
            *ROW_KEY,
            *group_keys,
            (-F.length("text")).alias("brevity"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    groups = rows.groupBy(*group_keys).agg(
        F.min(F.struct("brevity", *row_sort_keys("row"))).alias("best"),
        F.count("*").alias("group_size"),
    )
    return join_per_key(rows, groups, group_keys).select(
        *ROW_KEY,
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )
