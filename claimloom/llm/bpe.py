"""Encode documents to token IDs and decode them back to text, without a shuffle.

IDs are stored in ``token_ids``, a binary column of little-endian unsigned 32-bit integers. Training
jobs can memory-map this format and read it with ``numpy.frombuffer(value, "<u4")``.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm.batches import map_text_batches, share
from claimloom.llm.bpe_transducer import ByteBpe
from claimloom.sources.locations import Location

# Input chunk size for the transducers: characters when encoding, bytes when decoding.
_CHUNK_SIZE = 1 << 16


def encode(documents_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenise the full text of each row in ``documents_df`` (``doc_id``, ``text``).

    ``tokenizer_path`` points to a byte-level BPE ``tokenizer.json`` on any file system that Spark
    can read. No tokens are added and no truncation or padding is applied. Special tokens that
    appear in the text are encoded as those tokens.

    Returns one row per input row with ``doc_id``, ``token_ids`` and ``n_tokens``. Null or empty
    text produces no tokens. ``doc_id`` is passed through, so it may be null or duplicated. There
    is no limit on text length, other columns are ignored, and empty input gives an empty result.
    """
    get_tokenizer = _broadcast_tokenizer(documents_df.sparkSession, tokenizer_path)

    def encode_batch(texts: pa.Array) -> tuple:
        return ([_encode(get_tokenizer(), text) for text in texts.to_pylist()],)

    return _with_token_count(
        map_text_batches(
            documents_df.select("doc_id", "text"), encode_batch, "token_ids binary"
        )
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``encoded_df`` (``doc_id``, ``token_ids``) to ``doc_id`` and ``text``.

    Null ``token_ids`` decode to an empty string. Unknown IDs are skipped, and invalid UTF-8
    sequences are replaced with U+FFFD.
    """
    get_tokenizer = _broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)

    def decode_batch(token_ids: pa.Array) -> tuple:
        return (
            [
                _decode(get_tokenizer(), packed_ids)
                for packed_ids in token_ids.to_pylist()
            ],
        )

    return map_text_batches(
        encoded_df.select("doc_id", "token_ids"),
        decode_batch,
        "text string",
        "token_ids",
    )


def encode_and_decode(documents_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return the output of ``encode`` plus the round-tripped text as ``decoded``, in one pass."""
    get_tokenizer = _broadcast_tokenizer(documents_df.sparkSession, tokenizer_path)

    def round_trip_batch(texts: pa.Array) -> tuple:
        token_ids = [_encode(get_tokenizer(), text) for text in texts.to_pylist()]
        return token_ids, [
            _decode(get_tokenizer(), packed_ids) for packed_ids in token_ids
        ]

    texts_df = documents_df.select("doc_id", "text")
    return _with_token_count(
        map_text_batches(texts_df, round_trip_batch, "token_ids binary, decoded string")
    )


def _broadcast_tokenizer(spark: SparkSession, path: str) -> Callable[[], ByteBpe]:
    return share(spark, ByteBpe(Location(spark, path).read_text()))


def _with_token_count(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long")
    )


def _encode(tokenizer: ByteBpe, text: str) -> bytes:
    return b"".join(tokenizer.encode(_iter_chunks(text)))


def _decode(tokenizer: ByteBpe, token_ids: bytes) -> str:
    return "".join(tokenizer.decode(_iter_chunks(token_ids)))


def _iter_chunks(data: str | bytes) -> Iterator:
    return (
        data[start : start + _CHUNK_SIZE] for start in range(0, len(data), _CHUNK_SIZE)
    )
