"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter
from hashlib import sha256

import corpus_pipeline
from claimloom.llm.queries import read_table
from claimloom.scratch import materialise
from tests.llm.corpus import documents, misspell_words, generate_text
from tests.support import rows, read_table_rows, values


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    # The toxic terms are made-up words.
    examples = [
        (n, generate_text(n, 30) + " xork qyzz" * (n < 15), "web") for n in range(60)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n < 15)) for n in range(60)], "doc_id long, toxic int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    story = generate_text("story", 100)
    long_text = generate_text("long", 50_000)
    edge_cases = [
        (100, f"{story} xork qyzz"),
        (101, story),
        (102, f"{story}\n"),
        (103, misspell_words(story, 9)),
    ]
    edge_cases += [
        (104, None),
        (105, ""),
        (106, long_text),
        (106, long_text),
        (None, "no id"),
    ]
    docs_df = input_df = documents(spark, examples + edge_cases)

    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = materialise(stage(spark, docs_df, str(tmp_path)))
        ids_by_stage.append(values(docs_df, "doc_id"))
    clean_ids = list(range(15, 60))
    assert ids_by_stage[0] == [None, *clean_ids, 101, 102, 103, 104, 105, 106, 106]
    assert ids_by_stage[1] == [None, *clean_ids, 102, 103, 104, 106]
    assert ids_by_stage[2] == [None, *clean_ids, 102, 104, 106]
    assert ids_by_stage[3] == ids_by_stage[4] == [*sorted(clean_ids * 3), 106]


def test_pipeline_end_to_end(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(sample, "documents")}
    result = rows(corpus_pipeline.run(spark, sample))
    copy_counts = Counter(row["doc_id"] for row in result)
    assert set(copy_counts.values()) <= {1, 2, 3}
    assert (
        len({texts[doc_id] for doc_id in copy_counts})
        == len(copy_counts)
        > len(texts) / 2
    )
    for row in result:
        assert (
            row["decoded_sha256"] == sha256(texts[row["doc_id"]].encode()).hexdigest()
        )
        assert len(row["token_ids"]) == 4 * row["n_tokens"]


def test_empty_corpus_returns_no_rows(spark, sample, tmp_path):
    for table in ("documents", "labels"):
        read_table(spark, sample, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
