"""Streaming byte-level BPE encoder and decoder, implemented as constant-memory transducers.

Later input can change earlier tokens, but only within a bounded lookahead (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023), which is computed from the merge list. The encoder
emits a token once it is at least that far from the end of the input read so far, or once its word
has ended, so even a gigabyte-long word needs only a small buffer.
"""

import codecs
import json
import re
import struct
from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex

# Byte-level pre-tokenizer that splits text into words. Merges never cross a word boundary.
_PRETOKENIZER_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits added after Unicode 16, which the tokenizers library treats as symbols.
_NEWER_LETTER_RANGES = """558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1
AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_NEWER_LETTER_PATTERN = re.compile(
    re.sub(
        r"(\w+)\s*", lambda match: chr(int(match[1], 16)), f"[{_NEWER_LETTER_RANGES}]"
    )
)
_BEYOND_CYRILLIC_PATTERN = re.compile(r"[^\x00-\u052f]")
# Bytes that map to their own code point in a vocabulary file. The rest map to 256 and up.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]

_NO_MERGE_RANK = 2**30 - 1
_CACHED_WORDS, _LONGEST_CACHED_WORD = 300_000, 48


def compute_lookahead(
    merges: Iterable[tuple[int, int, int]], token_lengths: Sequence[int]
) -> int:
    """Return the number of input bytes that must follow a token before it is final.

    ``merges`` are (left, right, result) tuples in rank order. New input affects the last token
    first. A change propagates to the left neighbour only through a merge of the two tokens, and
    each step requires a later merge than the previous one. The lookahead is the length in bytes
    of the longest such chain; ``chain_lengths`` tracks the longest chain starting at each token.
    """
    chain_lengths = [0] * len(token_lengths)
    for left, right, result in merges:
        chain_lengths[left] = max(
            chain_lengths[left], chain_lengths[right] + token_lengths[left]
        )
        chain_lengths[result] = max(chain_lengths[result], chain_lengths[left])
    return max(chain_lengths)


class ByteBpe:
    """Byte-level BPE tokenizer built from the contents of a ``tokenizer.json`` file.

    Token ids are serialised as little-endian uint32.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        _validate_tokenizer_config(config)
        vocabulary = config["model"]["vocab"]
        unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {
            chr(256 + index): byte for index, byte in enumerate(unprintable)
        }

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocabulary.items()
            if token not in self._added
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        self._spellings = pa.array(token_bytes, pa.binary())
        self._byte_ids = [
            vocabulary[char] for char in sorted(char_to_byte, key=char_to_byte.get)
        ]

        merges = _read_merges(config["model"])
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._results = [result for _, _, result in merges]
        self.lookahead = compute_lookahead(
            merges, [len(token) for token in token_bytes]
        )

        longest_first = sorted(self._added, key=len, reverse=True)
        added_token_regex = "|".join(map(regex.escape, longest_first)) or "(?!)"
        self._added_pattern = regex.compile(f"({added_token_regex})")
        self._undecided = max(map(len, self._added), default=1) - 1
        self._known = _WordCache(self)

    def encode(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Encode a stream of text chunks, yielding token ids as soon as they are final."""
        text, word_buffer = "", bytearray()
        for chunk in chunks:
            *segments, text = self._added_pattern.split(text + chunk)
            for plain_text, added_token in zip(
                segments[::2], segments[1::2], strict=True
            ):
                yield self._close(
                    word_buffer, _pretokenize(plain_text)
                ) + _pack_token_ids([self._added[added_token]])

            # Buffer the tail: it may start an added token, and the last two words may still grow.
            safe_end = max(0, len(text) - self._undecided)
            words = _pretokenize(text[:safe_end])
            text = text[safe_end:]
            if words and len(words[-1]) > _LONGEST_CACHED_WORD:
                # Carrying over two characters is enough for the pattern to resume the same word.
                yield self._close(word_buffer, words[:-1])
                yield self._extend(word_buffer, words[-1][:-2].encode())
                text = words[-1][-2:] + text
            else:
                yield self._close(word_buffer, words[:-2])
                text = "".join(words[-2:]) + text
        yield self._close(word_buffer, _pretokenize(text))

    def decode(self, chunks: Iterable[bytes]) -> Iterator[str]:
        """Decode a stream of token id chunks into text.

        The only state between chunks is an incomplete UTF-8 sequence of up to three bytes. Invalid
        bytes are replaced with U+FFFD, and out-of-vocabulary ids are skipped.
        """
        pending_bytes = b""
        for chunk in chunks:
            ids = np.frombuffer(chunk, "<u4")
            tokens = self._spellings.take(ids[ids < len(self._spellings)])
            data = (
                pending_bytes
                + tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
            )
            text, consumed = codecs.utf_8_decode(data, "replace", False)
            pending_bytes = data[consumed:]
            yield text
        yield pending_bytes.decode(errors="replace")

    def encode_word(self, word: str, pending_prefix: bytearray | None = None) -> bytes:
        """Encode a word, preceded by any untokenized bytes in ``pending_prefix``, which is cleared."""
        if pending_prefix is None and len(word) <= _LONGEST_CACHED_WORD:
            return _pack_token_ids(self._merge(word.encode()))
        word_buffer = pending_prefix or bytearray()
        ids = self._extend(word_buffer, word.encode()) + _pack_token_ids(
            self._merge(word_buffer)
        )
        word_buffer.clear()
        return ids

    def _close(self, word_buffer: bytearray, words: list[str]) -> bytes:
        if word_buffer and words:
            return self.encode_word(words[0], word_buffer) + self._close(
                word_buffer, words[1:]
            )
        return b"".join(map(self._known.__getitem__, words))

    def _extend(self, word_buffer: bytearray, data: bytes) -> bytes:
        """Append bytes to a partial word, then remove and return the tokens that are now final."""
        final_ids, step = [], max(self.lookahead, 64)
        for start in range(0, len(data), step):
            word_buffer += data[start : start + step]
            for token_id in (
                self._merge(word_buffer) if len(word_buffer) > self.lookahead else ()
            ):
                token_length = len(self._spellings[token_id].as_py())
                if len(word_buffer) - token_length < self.lookahead:
                    break
                final_ids.append(token_id)
                del word_buffer[:token_length]
        return _pack_token_ids(final_ids)

    def _merge(self, data: bytes | bytearray) -> list[int]:
        get_rank = self._ranks.get
        merge_results = self._results
        ids = [-1, *map(self._byte_ids.__getitem__, data), -1]
        ranks = list(map(get_rank, zip(ids, ids[1:]), repeat(_NO_MERGE_RANK)))
        while (min_rank := min(ranks)) != _NO_MERGE_RANK:
            index = ranks.index(min_rank)
            ids[index] = merged_id = merge_results[min_rank]
            del ids[index + 1], ranks[index]
            ranks[index - 1] = get_rank((ids[index - 1], merged_id), _NO_MERGE_RANK)
            ranks[index] = get_rank((merged_id, ids[index + 1]), _NO_MERGE_RANK)
        return ids[1:-1]


class _WordCache(dict):
    """Cache of token ids for short words.

    When full, it evicts the newest half of its entries, since frequent words tend to appear early.
    """

    def __init__(self, tokenizer: ByteBpe) -> None:
        self._tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        ids = self._tokenizer.encode_word(word)
        if len(word) <= _LONGEST_CACHED_WORD:
            if len(self) >= _CACHED_WORDS:
                for _ in range(_CACHED_WORDS // 2):
                    self.popitem()
            self[word] = ids
        return ids


def _pretokenize(text: str) -> list[str]:
    if not (
        _BEYOND_CYRILLIC_PATTERN.search(text) and _NEWER_LETTER_PATTERN.search(text)
    ):
        return _PRETOKENIZER_PATTERN.findall(text)
    return [
        text[slice(*match.span())]
        for match in _PRETOKENIZER_PATTERN.finditer(
            _NEWER_LETTER_PATTERN.sub("#", text)
        )
    ]


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _read_merges(model: dict) -> list[tuple[int, int, int]]:
    vocabulary = model["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
    rank_by_result = {result: rank for rank, (_, _, result) in enumerate(merges)}
    if any(
        rank_by_result.get(part, -1) >= rank
        for rank, merge in enumerate(merges)
        for part in merge[:2]
    ):
        raise ValueError(
            "A merge precedes one that makes its part, so no lookahead suffices."
        )
    return merges


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = "single_word", "lstrip", "rstrip"
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")
