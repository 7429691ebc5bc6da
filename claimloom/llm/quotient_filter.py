"""A counting quotient filter over 64-bit fingerprints, built and merged in bulk.

The layout follows Pandey et al., "A General-Purpose Counting Filter" (2017). A fingerprint's high
bits (the quotient) select its home slot, and only the remainder is stored. Remainders with the same
quotient form a sorted run that starts at the home slot or is shifted right by earlier runs. A count
above one is stored in the slot after its remainder, so a fingerprint uses at most two slots.
"""

import struct
from typing import NamedTuple

import numpy as np

from claimloom.llm.batches import concat_ranges, find_run_starts

_HEADER_FORMAT = "<BQ"
_MAX_LOAD_FACTOR = 0.95


class QuotientFilter(NamedTuple):
    """Counting quotient filter. The n-th ``occupied`` bit pairs with the n-th ``run_ends`` bit."""

    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    is_counter: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> "QuotientFilter":
        """Build a filter that counts the given unsigned fingerprints."""
        return cls._from_sorted(*np.unique(fingerprints, return_counts=True))

    @classmethod
    def merged(cls, filters: list["QuotientFilter"]) -> "QuotientFilter":
        """Losslessly merge ``filters`` of any size, summing their counts."""
        entries = zip(*(qf.entries() for qf in filters), strict=True)
        fingerprints, counts = map(np.concatenate, entries)
        # Each filter's entries are already sorted, and a stable sort merges presorted runs.
        order = np.argsort(fingerprints, kind="stable")
        starts = find_run_starts(fingerprints[order])
        return cls._from_sorted(
            fingerprints[order[starts]], np.add.reduceat(counts[order], starts)
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all fingerprints in ascending order, and their counts."""
        quotients = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_ends) + 1
        starts = np.maximum(quotients, np.concatenate([[0], ends])[:-1])
        used_slots = concat_ranges(starts, ends - starts)
        is_remainder = ~self.is_counter[used_slots]
        positions = used_slots[is_remainder]
        home_slots = np.repeat(quotients, ends - starts)[is_remainder].astype(np.uint64)
        counts = np.where(
            self.is_counter[positions + 1], self.slots[positions + 1], 1
        ).astype(np.int64)
        return (
            home_slots << np.uint64(self.remainder_bits) | self.slots[positions],
            counts,
        )

    def to_bytes(self) -> bytes:
        """Serialise the filter, using three flag bits and a fixed-width value per slot."""
        flags = np.packbits([self.occupied, self.run_ends, self.is_counter])
        slots = self.slots.astype("<u8").view(np.uint8).reshape(-1, 8)
        bytes_per_slot = (int(self.slots.max()).bit_length() + 7) // 8
        header = struct.pack(_HEADER_FORMAT, self.remainder_bits, len(slots))
        return header + flags.tobytes() + slots[:, :bytes_per_slot].tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "QuotientFilter":
        """Deserialise a filter written by ``to_bytes``."""
        remainder_bits, num_slots = struct.unpack_from(_HEADER_FORMAT, data)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        flags, slot_bytes = np.split(body, [(3 * num_slots + 7) // 8])
        slots = np.zeros((num_slots, 8), np.uint8)
        slots[:, : len(slot_bytes) // num_slots] = slot_bytes.reshape(num_slots, -1)
        bitmaps = (
            np.unpackbits(flags, count=3 * num_slots).view(bool).reshape(3, num_slots)
        )
        return cls(remainder_bits, *bitmaps, slots.view("<u8").ravel())

    @classmethod
    def _from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray
    ) -> "QuotientFilter":
        has_counter = counts > 1
        slots_per_entry = 1 + has_counter
        quotient_bits = max(
            1, int(slots_per_entry.sum() / _MAX_LOAD_FACTOR).bit_length()
        )
        remainder_bits = 64 - quotient_bits
        quotients = (fingerprints >> np.uint64(remainder_bits)).astype(np.int64)
        offsets = np.cumsum(slots_per_entry) - slots_per_entry
        positions = np.maximum.accumulate(quotients - offsets) + offsets

        num_slots = max(2**quotient_bits, positions.max(initial=0) + 2)
        occupied, run_ends, is_counter = np.zeros((3, num_slots), bool)
        slots = np.zeros(num_slots, np.uint64)
        occupied[quotients] = True
        run_ends[(positions + has_counter)[np.diff(quotients, append=-1) != 0]] = True
        slots[positions] = fingerprints & np.uint64(2**remainder_bits - 1)
        is_counter[positions[has_counter] + 1] = True
        slots[positions[has_counter] + 1] = counts[has_counter]
        return cls(remainder_bits, occupied, run_ends, is_counter, slots)
