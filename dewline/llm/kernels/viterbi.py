"""Viterbi segmentation of text into the most probable tokens under a unigram model.

Based on Kudo, "Subword Regularization" (2018).
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from dewline.llm.kernels.arrays import (
    from_binary,
    from_lists,
    offsets_to_sequence_ids,
    expand_ranges,
    find_run_starts,
    to_binary,
    to_lists,
)
from dewline.llm.kernels.double_array import Trie, find_prefix_matches

_FALLBACK = -1
_NO_TOKEN = -1
_LATTICE_STARTS = 1 << 15
# With fewer edges per column (e.g. in a very long word), a loop is faster than array operations.
_MIN_VECTORIZED_WIDTH = 32


class Unigram(NamedTuple):
    """Vocabulary lookup tables used for segmentation."""

    trie: Trie
    scores: np.ndarray
    """Log score per token id. The last entry is the score of an out-of-vocabulary character."""
    byte_ids: np.ndarray
    """Fallback token id for each byte of an out-of-vocabulary character, or -1 if there is none."""
    joinable: np.ndarray
    """Entry ``256 * a + b`` is true if a token can contain byte ``a`` followed by byte ``b``."""


class _Edges(NamedTuple):
    """Candidate tokens, sorted by ``columns``: each token's start offset within its chunk."""

    columns: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


class _Paths(NamedTuple):
    """Score and last token of the best path ending at each byte position."""

    best: np.ndarray
    last_start: np.ndarray
    last_id: np.ndarray


def segment(
    model: Unigram, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Tokenize UTF-8 texts, returning the token ids and each text's offset into them.

    Two adjacent bytes that cannot share a token force a token boundary. Texts are split there
    into chunks, mostly words, and each distinct chunk is segmented only once.
    """
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.joinable.take(
        (data[:-1].astype(np.uint16) << 8) | data[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = to_binary(data, boundaries).dictionary_encode()
    chunk_tokens = to_lists(*_find_best_paths(model, *from_binary(chunks.dictionary)))
    ids, chunk_offsets = from_lists(chunk_tokens.take(chunks.indices))
    return ids, chunk_offsets[np.searchsorted(boundaries, offsets)]


def _find_best_paths(
    model: Unigram, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run the Viterbi algorithm on all chunks together, one column (byte offset) at a time."""
    is_char_start = (data & 0xC0) != 0x80
    is_char_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_char_start)
    char_ends = np.append(starts[1:], len(data))
    chunk_ids = offsets_to_sequence_ids(offsets)[starts]
    columns = starts - offsets[chunk_ids]
    column_order = np.sort((columns << 32) | np.arange(len(starts))) & 0xFFFFFFFF

    paths = _Paths(
        np.full(len(data) + 1, -np.inf), *np.zeros((2, len(data) + 1), np.int32)
    )
    for batch_start in range(0, len(starts), _LATTICE_STARTS):
        batch = column_order[batch_start : batch_start + _LATTICE_STARTS]
        limits = offsets[chunk_ids[batch] + 1]
        sources, ends, ids = _build_lattice(
            model, data, starts[batch], char_ends[batch], limits
        )
        sources = batch[sources]
        edges = _Edges(columns[sources], starts[sources], ends, ids, model.scores[ids])
        should_vectorize = len(ids) >= _MIN_VECTORIZED_WIDTH * len(
            find_run_starts(edges.columns)
        )
        (_extend_by_column if should_vectorize else _extend_by_edge)(paths, edges)
    return _trace_back(model, data, offsets, paths)


def _extend_by_column(paths: _Paths, edges: _Edges) -> None:
    (best, last_start, last_id), (columns, starts, ends, ids, scores) = paths, edges
    for low, high in pairwise([*find_run_starts(columns).tolist(), len(ids)]):
        totals = scores[low:high] + (best[starts[low:high]] if columns[low] else 0)
        (improved,) = (totals > best[ends[low:high]]).nonzero()
        edge_indices = low + improved
        targets = ends[edge_indices]
        best[targets] = totals[improved]
        last_start[targets], last_id[targets] = starts[edge_indices], ids[edge_indices]


def _extend_by_edge(paths: _Paths, edges: _Edges) -> None:
    best, last_start, last_id = map(memoryview, paths)
    for column, start, end, token_id, score in zip(
        *(array.tolist() for array in edges)
    ):
        total = score + best[start] if column else score
        if total > best[end]:
            best[end], last_start[end], last_id[end] = total, start, token_id


def _build_lattice(
    model: Unigram,
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    limits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the characters' outgoing edges as source index, end and token id, sorted by source."""
    sources, edge_ends, ids = find_prefix_matches(model.trie, data, starts, limits)
    in_vocab = np.zeros(len(starts), bool)
    in_vocab[sources[edge_ends == ends[sources]]] = True
    unknown = np.flatnonzero(~in_vocab)
    sources = np.append(sources, unknown)
    edge_ends = np.append(edge_ends, ends[unknown])
    ids = np.append(ids, np.full(len(unknown), _FALLBACK))
    order = np.argsort(sources, kind="stable")
    return sources[order], edge_ends[order], ids[order]


def _trace_back(
    model: Unigram, data: np.ndarray, offsets: np.ndarray, paths: _Paths
) -> tuple[np.ndarray, np.ndarray]:
    """Backtrack along the best path from the end of each chunk using pointer doubling."""
    on_path = np.zeros(len(data) + 1, bool)
    backpointers = paths.last_start
    on_path[offsets] = True
    while not on_path[reached := backpointers[on_path]].all():
        on_path[reached], backpointers = True, backpointers[backpointers]
    boundaries = np.flatnonzero(on_path)
    starts = boundaries[:-1]
    ids = paths.last_id[boundaries[1:]]

    token_at = np.full(len(data), _NO_TOKEN, np.int32)
    is_unknown = ids == _FALLBACK
    token_at[starts] = ids
    fallback_positions = expand_ranges(
        starts[is_unknown], np.diff(boundaries)[is_unknown]
    )
    token_at[fallback_positions] = model.byte_ids[data[fallback_positions]]
    token_positions = np.flatnonzero(token_at != _NO_TOKEN)
    return token_at[token_positions], np.searchsorted(token_positions, offsets)
