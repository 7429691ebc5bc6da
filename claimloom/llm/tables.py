"""Helpers for joining per-document results back to the source documents.

Operators work on compact digests to avoid shuffling the full text. Rows are identified by
``ROW_KEY``, the document id plus a hash of the text, which also handles null and duplicate ids.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.operators.skew import join_per_key
from claimloom.scratch import materialise_lookup
from claimloom.session import configure_session

ROW_KEY = ("doc_id", "text_key")


def select_keyed_texts(documents: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``ROW_KEY``, ``text`` (nulls replaced by empty strings) and any ``extra_cols``."""
    configure_session(documents.sparkSession)
    text = F.coalesce("text", F.lit("")).alias("text")
    return documents.select(
        "doc_id", F.xxhash64("text").alias("text_key"), text, *extra_cols
    )


def row_sort_keys(*extra_keys: str | Column) -> list[Column | str]:
    """Return sort keys that order rows by id (nulls last), then text hash, then ``extra_keys``."""
    return [F.col("doc_id").isNull().alias("lacks_id"), *ROW_KEY, *extra_keys]


def replicate_documents(
    documents: DataFrame,
    decisions: DataFrame,
    num_copies: Column,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Repeat each document, with all its columns, ``num_copies`` times.

    ``num_copies`` is evaluated on ``decisions``, which has one row per document row, keyed by
    ``ROW_KEY`` and the ``also_by`` columns. Rows with the same key are treated as interchangeable:
    their counts are summed and an arbitrary one of them is replicated.
    """
    join_keys = [*ROW_KEY, *also_by]
    is_duplicate = F.coalesce("rows", F.lit(1)) > 1
    copy_counts = materialise_lookup(
        decisions.groupBy(*join_keys)
        .agg(
            F.sum(num_copies.cast("int")).cast("int").alias("copies"),
            F.count("*").alias("rows"),
        )
        .filter((F.col("copies") != 1) | is_duplicate)
    )
    keyed_docs = select_keyed_texts(
        documents, *also_by, F.struct("*").alias("document")
    ).drop("text")
    joined = join_per_key(keyed_docs, copy_counts, join_keys, "left")
    if not copy_counts.filter(is_duplicate).isEmpty():
        joined = joined.filter(~is_duplicate).union(
            joined.filter(is_duplicate).dropDuplicates(join_keys)
        )
    repeats = F.array_repeat(F.lit(True), F.coalesce("copies", F.lit(1)))
    return joined.select("document", F.explode(repeats)).select("document.*")
