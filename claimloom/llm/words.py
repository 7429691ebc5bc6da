"""Vectorised tokenisation, shingling and bag-of-words counting using 64-bit hashes."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimloom.llm.batches import lengths_to_offsets, concat_ranges, find_run_starts

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_UTF8_WIDTH = np.digitize(np.arange(256), [0xC0, 0xE0, 0xF0]) + 1
_ASCII_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() or chr(byte) == "\n" else 32
    for byte in range(256)
)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


class Bags(NamedTuple):
    """One multiset per text: its distinct ``elements`` in ascending order and their ``counts``."""

    offsets: np.ndarray
    elements: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, offsets: np.ndarray, values: np.ndarray) -> "Bags":
        """Count occurrences of each value between consecutive offsets."""
        sorted_values = values.copy()
        for start, end in pairwise(offsets.tolist()):
            sorted_values[start:end].sort()
        run_starts = find_run_starts(sorted_values, offsets_to_list_indices(offsets))
        counts = np.diff(run_starts, append=len(sorted_values))
        return cls(
            np.searchsorted(run_starts, offsets), sorted_values[run_starts], counts
        )


class Words(NamedTuple):
    """Words as byte ranges of ``data``. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, strip_punctuation: bool = False) -> "Words":
        """Lowercase and tokenise texts on ASCII whitespace.

        With ``strip_punctuation``, split on all non-alphanumeric characters.
        """
        lowercased = pc.utf8_lower(texts.cast(pa.string()))
        if strip_punctuation:
            lowercased = pc.replace_substring_regex(
                lowercased, _NON_ASCII_PUNCTUATION_PATTERN, " "
            )
        _, byte_offsets, data_buffer = pc.binary_join_element_wise(
            lowercased, "", "\n"
        ).buffers()
        byte_offsets = np.frombuffer(byte_offsets, np.int32, len(texts) + 1)
        # Pad the buffer so that `hashes` can read eight bytes from the start of any word.
        joined = data_buffer[: byte_offsets[-1]].to_pybytes() + b" " * 8
        if strip_punctuation:
            joined = joined.translate(_ASCII_PUNCTUATION_TO_SPACE)
        data = np.frombuffer(joined, np.uint8)
        in_word = (data != 32) & ((data < 9) | (data > 13))
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, starts, ends, np.searchsorted(starts, byte_offsets), byte_offsets[:-1]
        )

    def hashes(self) -> np.ndarray:
        """Return one hash per word, computed over all its bytes."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        num_tail_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, num_tail_chunks)
        chunk_offsets = 8 * concat_ranges(1, num_tail_chunks)
        tail_masks = _BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
        tail_hashes = mix64(
            chunks[self.starts[word_indices] + chunk_offsets] & tail_masks
        )
        np.add.at(
            hashes, word_indices, mix64(tail_hashes + chunk_offsets.view(np.uint64))
        )
        return mix64(hashes + lengths.view(np.uint64))

    def stems(self, prefix_length: int) -> "Words":
        """Truncate words to ``prefix_length`` characters, which stems any suffixing language."""
        ends = self.starts
        for _ in range(prefix_length):
            ends = np.minimum(ends + _UTF8_WIDTH[self.data[ends]], self.ends)
        return self._replace(ends=ends)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets and hashes of all ``width``-word shingles. A shorter text yields one."""
        word_counts = np.diff(self.offsets)
        padded_starts = self.offsets[:-1] + width * np.arange(len(word_counts))
        padded_hashes = np.zeros(
            self.offsets[-1] + width * (len(word_counts) + 1), np.uint64
        )
        padded_hashes[concat_ranges(padded_starts, word_counts)] = self.hashes()
        window_hashes = np.zeros(len(padded_hashes) - width, np.uint64)
        for position in range(width):
            window_hashes *= GOLDEN_GAMMA
            window_hashes += padded_hashes[position : position - width]
        shingle_counts = np.maximum(word_counts - width + 1, 1)
        return lengths_to_offsets(shingle_counts), mix64(
            window_hashes[concat_ranges(padded_starts, shingle_counts)]
        )


def offsets_to_list_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def lookup_hashes(
    hashes: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``hashes`` in a small, sorted ``vocabulary``.

    Returns the positions of the matches in ``hashes`` and their indices in ``vocabulary``.
    """
    low_bits_mask = np.uint64(2**18 - 1)
    prefilter = np.zeros(low_bits_mask + 1, bool)
    prefilter[vocabulary & low_bits_mask] = True
    positions = np.flatnonzero(prefilter[(hashes & low_bits_mask).view(np.int64)])
    vocab_indices = np.searchsorted(vocabulary[:-1], hashes[positions])
    is_match = vocabulary[vocab_indices] == hashes[positions]
    return positions[is_match], vocab_indices[is_match]
