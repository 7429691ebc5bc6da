"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

The folder contains ``documents``, ``labels``, ``pages`` and ``embeddings``, each as
``<name>.parquet``. The ``*_SQL`` constants are the equivalent DuckDB queries.
"""

import math
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm.bpe import encode_and_decode
from claimloom.llm.exact_dedup import find_exact_duplicates
from claimloom.llm.html_extraction import extract_main_text
from claimloom.llm.license_scan import find_licenses
from claimloom.llm.line_dedup import remove_duplicate_lines
from claimloom.llm.mixing import make_cyclic_weights, plan_mix
from claimloom.llm.near_dedup import find_near_duplicates
from claimloom.llm.toxicity import score_toxicity
from claimloom.llm.vector_search import search_top_k
from claimloom.session import configure_session

SOURCE_WEIGHTS = make_cyclic_weights(1, 2, 3)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return configure_session(spark).read.parquet(
        f"{corpus_dir.rstrip('/')}/{name}.parquet"
    )


def get_default_tokenizer_path() -> str:
    """Return the URI of the byte-level BPE vocabulary in the local ``TOKENIZER_DIR``."""
    return f"file://{Path(os.environ['TOKENIZER_DIR'], 'byte_bpe_50k.json').absolute()}"


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to measure accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, corpus_dir, "labels").filter(~is_held_out())


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Replace the round-trip decoded text with SHA-256 digests of that text and the token ids."""
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines whose word-set Jaccard similarity to an earlier line is at least 0.8."""
    cleaned = remove_duplicate_lines(read_table(spark, sf_dir, "documents"))
    removed_lines_csv = F.array_join(F.col("removed_lines").cast("array<string>"), ",")
    return cleaned.withColumn("removed_lines", removed_lines_csv)


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with its nearest neighbours as evidence."""
    scored = score_toxicity(
        read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    )
    evidence = F.transform(
        "neighbours",
        lambda neighbour: F.format_string(
            "%s:%d:%.4f", neighbour.doc_id, neighbour.toxic, neighbour.similarity
        ),
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        F.array_join(evidence, ",").alias("evidence"),
    )


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    extracted = extract_main_text(read_table(spark, sf_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix with cyclic weights 1, 2, 3."""
    plan = plan_mix(read_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = encode_and_decode(
        read_table(spark, sf_dir, "documents"), get_default_tokenizer_path()
    )
    return with_token_digests(encoded).drop("token_ids")


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.8 similarity threshold."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents")).drop("text_key")


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's best licence match (null if none) and all detected licences."""
    best_match = F.get("matches", 0)
    license_names = F.sort_array(F.array_distinct(F.col("matches.license")))
    return find_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            best_match[field].alias(field)
            for field in ("license", "dice", "first_line", "last_line")
        ),
        F.array_join(license_names, ",").alias("licenses"),
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and flag the one to keep."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents")).drop(
        "text_key"
    )


EXACT_DEDUP_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normal
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY normal) AS group_size,
       row_number() OVER best_first = 1 AS kept,
       sha256(normal) AS text_sha256
FROM normalised
WINDOW best_first AS (PARTITION BY normal ORDER BY characters DESC, doc_id)
"""


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 inner products for every 100th vector, with components quantised to 1/1024."""

    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * 1024
        return F.when(F.abs(scaled) < math.inf, F.floor(scaled))

    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantise).alias("embedding")
    )
    return search_top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, row_number() OVER () AS number, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.number, q.vec_id AS query_id, c.vec_id,
           list_inner_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY number ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""
