"""Test block-max search and toxicity scoring. The toxic terms are made-up words."""

import zlib
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimloom.llm import queries
from claimloom.llm.batches import lengths_to_offsets
from claimloom.llm.block_max import BlockMaxIndex
from claimloom.llm.toxicity import drop_toxic, score_toxicity
from tests.llm.corpus import documents, misspell_words, generate_text
from tests.support import assert_same_rows, rows, read_table_rows, values

TOXIC_WORDS = ["xork", "qyzz", "yuxx"]


def make_toxic_text(seed: int) -> str:
    return f"{TOXIC_WORDS[seed % 3]} " * (1 + seed % 4) + TOXIC_WORDS[seed // 3 % 3]


EXAMPLES = {
    n: f"{generate_text(n, 30)} {make_toxic_text(n) if n < 30 else ''}"
    for n in range(150)
}


def make_labels_df(spark, records):
    return spark.createDataFrame(records, "doc_id long, toxic int")


@pytest.mark.parametrize(("block_size", "k"), [(1, 3), (8, 1), (8, 10), (64, 500)])
def test_block_max_search_matches_brute_force(block_size, k):
    rng = np.random.default_rng(k)
    # Small integer weights produce many ties and keep all sums exact.
    vectors, query_vectors = (
        rng.integers(1, 4, (n, 30)) * (rng.random((n, 30)) < 0.1) for n in (400, 60)
    )
    offsets = lengths_to_offsets(np.count_nonzero(vectors, axis=1))
    index = BlockMaxIndex(
        offsets, vectors.nonzero()[1], vectors[vectors > 0] * 1.0, 30, block_size
    )
    for query in query_vectors:
        neighbour_ids, scores = index.nearest(
            query.nonzero()[0], query[query > 0] * 1.0, k
        )
        expected = sorted(
            (-score, vector_id)
            for vector_id, score in enumerate(vectors @ query)
            if score
        )
        assert list(zip(-scores, neighbour_ids, strict=True)) == expected[:k]


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    scored_rows = rows(queries.toxicity(spark, data_dir))
    assert len(scored_rows) == len(read_table_rows(data_dir, "documents"))
    for row in scored_rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    held_out = (
        row for row in scored_rows if row["held_out"] and row["doc_id"] in true_labels
    )
    test_set = [(row, true_labels[row["doc_id"]]) for row in held_out]
    assert fmean(row["predicted"] for row, toxic in test_set if toxic) >= 0.9
    assert fmean(row["predicted"] for row, toxic in test_set if not toxic) <= 0.01
    assert fmean((row["score"] - toxic) ** 2 for row, toxic in test_set) <= 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, sample, tmp_path):
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = queries.read_table(spark, sample, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = (
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        queries.toxicity(spark, str(tmp_path)), rows(queries.toxicity(spark, sample))
    )


def test_neighbours_are_nearest_examples_by_tf_idf_cosine(spark):
    texts = (
        EXAMPLES | {900: "XORK, xork and qyzz!"} | {901 + n: "yuxx" for n in range(40)}
    )
    labels_df = make_labels_df(spark, [(n, int(n < 30)) for n in EXAMPLES])

    def vectorise(text: str) -> np.ndarray:
        term_freqs = [text.lower().count(word) for word in TOXIC_WORDS]
        doc_freqs = [
            sum(word in doc.lower() for doc in texts.values()) for word in TOXIC_WORDS
        ]
        idf = 1 + np.log((1 + len(texts)) / (1 + np.array(doc_freqs)))
        weights = np.cbrt(term_freqs) * idf
        word_stem_length_features = np.array(
            [*weights, *weights, np.cbrt(len(text.split()))]
        )
        return word_stem_length_features / np.linalg.norm(word_stem_length_features)

    cosines = {n: vectorise(texts[900]) @ vectorise(EXAMPLES[n]) for n in range(30)}
    scored_df = score_toxicity(
        documents(spark, texts.items()), labels_df, k=7, max_terms=6
    )
    [row] = rows(scored_df.filter("doc_id = 900"))
    similarities = [neighbour["similarity"] for neighbour in row["neighbours"]]
    assert similarities == pytest.approx(sorted(cosines.values(), reverse=True)[:7])
    assert similarities == pytest.approx(
        [cosines[neighbour["doc_id"]] for neighbour in row["neighbours"]]
    )
    assert row["predicted"] == 1


def test_drop_toxic_handles_edge_cases_and_many_near_duplicates(spark):
    long_text = generate_text("long", 100_000)
    benign_text = "quite ordinary words of a much copied message"
    message = f"{benign_text} {generate_text('crowd', 30)} xork yuxx"
    near_duplicates = {
        1000 + n: misspell_words(message, 20, mark=n) for n in range(200)
    }
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, long_text),
        (-4, long_text + " xork qyzz" * 3000),
        (-5, benign_text),
    ]
    edge_cases += [
        (-5, benign_text),
        (-5, "qyzz yuxx"),
        (None, "xork yuxx"),
        (None, "fine"),
    ]
    labelled = [(n, int(n < 30)) for n in EXAMPLES] + [(n, 1) for n in near_duplicates]
    labels_df = make_labels_df(
        spark, [*labelled, (0, 0), (None, 1), (-1, None), (-2, 0), (77_777, 1)]
    )
    input_df = documents(
        spark, [*EXAMPLES.items(), *near_duplicates.items(), *edge_cases]
    )
    filtered_df = drop_toxic(input_df, labels_df)
    assert filtered_df.columns == input_df.columns
    assert values(filtered_df, "doc_id") == [None, -5, -5, -3, -2, -1, *range(30, 150)]


@pytest.mark.parametrize(("labelled", "score"), [([], 0), ([(1, 0), (2, 0)], 0.25)])
def test_score_is_constant_without_both_label_classes(spark, labelled, score):
    scored_df = score_toxicity(
        documents(spark, [(1, "xork"), (2, None)]), make_labels_df(spark, labelled)
    )
    assert values(scored_df, "score") == pytest.approx([score, score])


def test_empty_input_returns_no_rows(spark):
    assert (
        score_toxicity(documents(spark, []), make_labels_df(spark, [(1, 1)])).collect()
        == []
    )
