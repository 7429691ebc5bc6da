"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa zé".split()
_CORPUS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "text_key row rows count size copies kept document node class line score toxic host spans a.b"
).split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate deterministic text from random words that rarely repeat."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def misspell_words(text: str, *positions: int, mark: object = "x") -> str:
    """Return the text with ``mark`` appended to the words at ``positions``."""
    words = text.split(" ")
    return " ".join(
        f"{word}{mark}" if index in positions else word
        for index, word in enumerate(words)
    )


def documents(spark, records: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text[, source]), adding conflicting columns."""
    row_dicts = [dict(zip(_CORPUS_SCHEMA.names, record)) for record in records]
    return add_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(row_dicts, _CORPUS_SCHEMA))
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMNS})
