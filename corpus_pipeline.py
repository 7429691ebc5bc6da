"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes the session, the previous stage's output and the corpus directory. All stages
except the last return whole rows and preserve the input columns, whatever their names.

Edge cases: texts are never truncated. A null text is treated as empty: it is not toxic,
deduplication keeps a single blank text, and source mixing then drops it. Duplicate rows get the
same toxicity result, and exact deduplication keeps one of them. Null ids are passed through and
rank last in tie-breaks, and a null source is treated as a separate source. Empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from claimloom.llm import bpe, exact_dedup, mixing, near_dedup, queries, toxicity
from claimloom.scratch import scratch_scope, create_temporary_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a nearest-neighbour vote over labelled examples."""
    return toxicity.drop_toxic(docs, queries.read_training_labels(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight at the same total size. Upsampling produces duplicate rows."""
    return mixing.mix_sources(docs, queries.SOURCE_WEIGHTS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count, and digests of the ids and decoded text."""
    return queries.with_token_digests(
        bpe.encode_and_decode(docs, queries.get_default_tokenizer_path())
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written to shared cluster storage and kept until the next completes.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_temporary_folder(spark, name)
        with scratch_scope():
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(f"{folder.path}/rows")
        if previous_folder:
            previous_folder.discard()
        docs = spark.read.schema(result_df.schema).parquet(f"{folder.path}/rows")
        previous_folder = folder
    return docs
