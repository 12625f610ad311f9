"""Suffix array construction by induced sorting (SA-IS) and permuted LCP arrays.

Based on Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array Construction"
(2011), and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).

A suffix is *S-type* if it is smaller than the next suffix and *L-type* if it is larger. An *LMS*
(leftmost S-type) suffix is an S-type suffix preceded by an L-type. The end of the text sorts first.
"""

from collections.abc import Callable

import numpy as np

from dewline.llm.kernels.arrays import (
    lengths_to_offsets,
    expand_ranges,
    find_run_starts,
)
from dewline.llm.kernels.hashing import sliding_uint64

_EMPTY = -1


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the suffix array for an array of small non-negative integers."""
    if len(text) < 2:
        return np.arange(len(text))
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_starts = np.flatnonzero(is_lms)
    induced_sort = _make_induced_sorter(text, is_s_type, lms_starts)

    order = induced_sort(lms_starts[_stable_sort(text[lms_starts])[1]])
    if len(lms_starts) < 2:
        return order
    sorted_lms = order.compress(is_lms[order])
    ranks = _rank_lms_substrings(text, lms_starts, (np.cumsum(is_lms) - 1)[sorted_lms])
    if ranks.max() + 1 < len(lms_starts):
        sorted_lms = lms_starts[build_suffix_array(ranks)]
    return induced_sort(sorted_lms)


def compute_permuted_lcp(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each suffix's common prefix length with its sorted predecessor, in text order.

    Each value is the previous value minus one, unless the bytes preceding the two suffixes
    differ. Only those positions need a direct byte comparison.
    """
    size = len(data)
    prev_suffix = np.empty(size, np.int64)
    prev_suffix[order] = np.append(size, order[:-1])
    prev_byte = np.concatenate([[-1], data[:-1], [-2]], dtype=np.int16)
    irreducible = np.flatnonzero(prev_byte[:size] != prev_byte[prev_suffix])

    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, prev_suffix[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. Suffixes in a run of one symbol have the same type."""
    run_starts = find_run_starts(text)
    symbols = text[run_starts]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], False),
        np.diff(run_starts, append=len(text)),
    )


def _make_induced_sorter(
    text: np.ndarray, is_s_type: np.ndarray, lms_starts: np.ndarray
) -> Callable:
    """Return a function that induces the order of all suffixes from ordered LMS suffixes."""
    size = len(text)
    bucket_sizes = np.bincount(text)
    l_counts = np.bincount(text.compress(~is_s_type), minlength=len(bucket_sizes))
    lms_counts = np.bincount(text[lms_starts], minlength=len(bucket_sizes))

    # In the ascending pass, each symbol's bucket holds L-type suffixes followed by LMS suffixes.
    # In the descending pass, it holds S-type suffixes followed by L-type suffixes.
    asc_heads = lengths_to_offsets(l_counts + lms_counts)[:-1]
    bucket_offsets = lengths_to_offsets(bucket_sizes)
    lms_slots = expand_ranges(asc_heads + l_counts, lms_counts)
    asc_slots = expand_ranges(asc_heads, l_counts)
    desc_slots = size - 1 - expand_ranges(bucket_offsets[:-1], l_counts)
    one_based_symbols = text[:-1].astype(np.min_scalar_type(-len(bucket_sizes) - 1)) + 1
    asc_buckets = np.insert(one_based_symbols * ~is_s_type[:-1] - 1, 0, _EMPTY)
    desc_buckets = np.insert(one_based_symbols * is_s_type[:-1] - 1, 0, _EMPTY)

    def induced_sort(sorted_lms: np.ndarray) -> np.ndarray:
        ascending = np.full(len(asc_slots) + len(lms_starts), _EMPTY)
        heads = asc_heads.copy()
        ascending[lms_slots] = sorted_lms
        ascending[heads[text[-1]]] = size - 1
        heads[text[-1]] += 1
        _induce_pass(ascending, heads, asc_buckets)

        descending = np.full(size, _EMPTY)
        descending[desc_slots] = ascending[asc_slots]
        _induce_pass(descending, size - bucket_offsets[1:], desc_buckets)
        return descending[::-1].copy()

    return induced_sort


def _induce_pass(
    slots: np.ndarray, heads: np.ndarray, predecessor_buckets: np.ndarray
) -> None:
    """For each scanned suffix ``i``, append suffix ``i - 1`` to its bucket, if it has one.

    All entries before the first empty slot are final, so they are processed as one batch.
    """
    cursor, window_size = 0, 256
    while cursor < len(slots):
        window = slots[cursor : cursor + window_size]
        gap = window.argmin()
        batch = window[:gap] if window[gap] == _EMPTY else window
        cursor = cursor + len(batch)
        window_size = 2 * len(batch) + 256

        buckets = predecessor_buckets[batch]
        (inducing,) = (buckets != _EMPTY).nonzero()
        buckets, order = _stable_sort(buckets[inducing])
        targets = (
            heads[buckets] + np.arange(len(buckets)) - buckets.searchsorted(buckets)
        )
        slots[targets] = batch[inducing[order]] - 1
        heads[buckets] = targets + 1


def _stable_sort(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stably sorted symbols and their original indices."""
    keys = (symbols.astype(np.int64) << 32) | np.arange(len(symbols))
    keys.sort()
    return keys >> 32, keys & 0xFFFFFFFF


def _rank_lms_substrings(
    text: np.ndarray, lms_starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the LMS substrings, given their sorted ``order``."""
    lengths = np.append(np.diff(lms_starts) + 1, 0)[order]
    starts = lms_starts[order]
    candidates = np.flatnonzero(lengths[1:] == lengths[:-1])
    left = starts[candidates]
    right = starts[candidates + 1]
    length = lengths[candidates]
    is_new, offset = np.ones(len(lms_starts), bool), 0
    while len(candidates):
        equal = text[left + offset] == text[right + offset]
        offset += 1
        is_new[candidates[equal & (length == offset)] + 1] = False
        (pending,) = (equal & (length > offset)).nonzero()
        candidates = candidates[pending]
        left = left[pending]
        right = right[pending]
        length = length[pending]
    ranks = np.empty(len(lms_starts), np.int32)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    chunks = sliding_uint64(data)
    max_lengths = len(data) - np.maximum(left, right)
    prefix_lengths = np.zeros(len(left), np.int64)
    pending, offset = np.flatnonzero(max_lengths), 0
    while len(pending):
        difference = chunks[left[pending] + offset] ^ chunks[right[pending] + offset]
        prefix_lengths[pending] += np.bitwise_count(~difference & (difference - 1)) >> 3
        offset += 8
        pending = pending[(difference == 0) & (max_lengths[pending] > offset)]
    return np.minimum(prefix_lengths, max_lengths)
