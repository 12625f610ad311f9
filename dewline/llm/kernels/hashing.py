"""Word tokenization and 64-bit hashing of words and n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dewline.llm.kernels.arrays import from_binary, lengths_to_offsets, expand_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class Words(NamedTuple):
    """Tokenized texts, with words as byte ranges of ``data``. ``offsets`` are word indices."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at each offset from 0 to ``len(data)`` inclusive."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts on ASCII whitespace. A null text has no words."""
    raw = texts.cast(pa.binary()).fill_null(b"")
    data, text_offsets = from_binary(pc.binary_join_element_wise(raw, b"", b" "))
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    hashes = _hash_ranges(data, starts, ends - starts)
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets), hashes)


def compute_rolling_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` symbols in log(length) passes."""
    hashes = symbols.astype(np.uint64)
    hashed_length = 1
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        combined = hashes[:-step] * _GOLDEN_GAMMA
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes = combined
        hashed_length = hashed_length + step
    return mix64(hashes)


def hash_ngrams(
    symbols: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the hashes, offsets and start positions of the n-grams within each sequence."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    starts = expand_ranges(offsets[:-1], counts)
    return (
        compute_rolling_hashes(symbols, length)[starts],
        lengths_to_offsets(counts),
        starts,
    )


def _hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    chunks = sliding_uint64(data)
    first_chunk = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_chunk + lengths.astype(np.uint64) * _GOLDEN_GAMMA)
    pending = np.flatnonzero(lengths > 8)
    for byte_offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - byte_offset
        chunk = (
            chunks[starts[pending] + byte_offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] + chunk)
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes
