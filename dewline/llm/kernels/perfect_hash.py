"""A minimal perfect hash function over 128-bit keys, using a few bits per key.

Based on Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017).
Each level is a bit array. A key that hashes to a unique position sets that bit, and colliding keys
move to the next level. A key's slot is the rank of its bit: the number of set bits before it.
"""

from typing import NamedTuple

import numpy as np

from dewline.llm.kernels.arrays import lengths_to_offsets
from dewline.llm.kernels.hashing import mix64

_BITS_PER_KEY = 2


class PerfectHash(NamedTuple):
    """The concatenated bit arrays of all levels, and the count of set bits before each word."""

    level_sizes: np.ndarray
    bits: np.ndarray
    ranks: np.ndarray


def build_perfect_hash(high: np.ndarray, low: np.ndarray) -> PerfectHash:
    """Build a perfect hash for one or more distinct keys, given as unsigned 64-bit halves."""
    levels = []
    while len(high):
        size = 64 * (_BITS_PER_KEY * len(high) // 64 + 1)
        positions = _hash_to_positions(high, low, len(levels), size)
        levels.append(np.bincount(positions, minlength=size) == 1)
        collided = ~levels[-1][positions]
        high, low = high[collided], low[collided]
    bits = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
    sizes = np.array([len(level) for level in levels])
    return PerfectHash(sizes, bits, lengths_to_offsets(np.bitwise_count(bits)))


def lookup_slots(
    perfect_hash: PerfectHash, high: np.ndarray, low: np.ndarray
) -> np.ndarray:
    """Return each key's 0-based slot. An unknown key gets either an arbitrary slot or -1."""
    slots = np.full(len(high), -1)
    pending = np.arange(len(high))
    level_start = 0
    for level, size in enumerate(perfect_hash.level_sizes.tolist()):
        positions = level_start + _hash_to_positions(
            high[pending], low[pending], level, size
        )
        words = perfect_hash.bits[positions >> 6]
        bit_mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        found = (words & bit_mask) != 0
        ranks = perfect_hash.ranks[positions >> 6] + np.bitwise_count(
            words & (bit_mask - 1)
        )
        slots[pending[found]] = ranks[found]
        pending = pending[~found]
        level_start = level_start + size
    return slots


def _hash_to_positions(
    high: np.ndarray, low: np.ndarray, level: int, size: int
) -> np.ndarray:
    return (mix64(high + mix64(low + level)) % size).astype(np.int64)
