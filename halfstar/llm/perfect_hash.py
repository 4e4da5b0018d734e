"""A minimal perfect hash of 128-bit digests using multilevel bit arrays (Limasset et al., 2017).

Each level hashes the remaining digests into a bit array and assigns those that do not collide.
A digest's slot is the rank of its bit among all set bits.
"""

import numpy as np

from halfstar.llm.batches import lengths_to_offsets
from halfstar.llm.words import mix64

WORD_BITS = 64
BITS_PER_DIGEST = 2
# Each level assigns about 60% of its digests, so only duplicates can remain after this many levels.
MAX_LEVELS = 64


class PerfectHash:
    """Maps n distinct digests, the rows of a two-column array, to unique slots from 0 to n - 1."""

    def __init__(self, digests: np.ndarray) -> None:
        levels, remaining = [], digests
        while len(remaining):
            if len(levels) == MAX_LEVELS:
                raise ValueError("The digests of a perfect hash must be distinct")
            n_bits = -(-BITS_PER_DIGEST * len(remaining) // WORD_BITS) * WORD_BITS
            positions = _bit_positions(remaining, len(levels), n_bits)
            is_unique = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            remaining = remaining[~is_unique[positions]]
        self._level_starts = WORD_BITS * lengths_to_offsets(
            [len(level) for level in levels]
        )
        self._words = np.concatenate([np.empty(0, np.uint64), *levels])
        self._ranks = lengths_to_offsets(np.bitwise_count(self._words).astype(np.int64))
        self._stored = np.empty_like(digests)
        self._stored[self._ranked(digests)] = digests

    def __len__(self) -> int:
        return len(self._stored)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return each digest's slot, raising ``KeyError`` if any digest is not in the table.

        An unknown digest may hash to an occupied slot, so each is checked against the stored one.
        """
        slots = self._ranked(digests)
        if (slots < 0).any() or (self._stored[slots] != digests).any():
            raise KeyError("A digest is not in the perfect hash")
        return slots

    def _ranked(self, digests: np.ndarray) -> np.ndarray:
        slots = np.full(len(digests), -1)
        remaining = np.arange(len(digests))
        for level, n_bits in enumerate(np.diff(self._level_starts).tolist()):
            positions = self._level_starts[level] + _bit_positions(
                digests[remaining], level, n_bits
            )
            word, bit = np.divmod(positions, WORD_BITS)
            mask = np.uint64(1) << bit.astype(np.uint64)
            is_set = self._words[word] & mask > 0
            ranks = self._ranks[word] + np.bitwise_count(self._words[word] & mask - 1)
            slots[remaining[is_set]] = ranks[is_set]
            remaining = remaining[~is_set]
        return slots


def _bit_positions(digests: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    high, low = digests.astype(np.uint64).T
    return (mix64(mix64(high + level) ^ low) % n_bits).astype(np.int64)
