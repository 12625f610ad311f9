"""Deduplicate long byte substrings using suffix arrays, keeping the first occurrence.

The task is described in Lee et al., "Deduplicating Training Data Makes Language Models Better"
(2022). There is no global suffix array: :mod:`dewline.llm.fragments` co-locates all occurrences
of a substring in one small shard, and each shard builds its own array by induced sorting.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dewline.llm.blocks import Blocks
from dewline.llm.fragments import (
    SPANS_TYPE,
    WINDOW_RUNS_SCHEMA,
    SymbolSequences,
    WindowConfig,
    merge_runs_into_spans,
    find_candidate_fragments,
    map_shards,
    find_duplicate_run_edges,
    build_window_runs,
)
from dewline.llm.kernels.arrays import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    range_mask,
    find_run_starts,
    to_binary,
)
from dewline.llm.kernels.suffix_array import compute_permuted_lcp, build_suffix_array
from dewline.llm.staging import get_block_bytes
from dewline.sources.scratch import discarding_materialized

_RESULT_SCHEMA = (
    f"doc_id long, n_bytes long, n_removed long, spans {SPANS_TYPE}, kept binary"
)


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Occurrences are ordered by document id, then by offset. Substrings are contained in a single
    UTF-8 text, may overlap their earlier occurrence, and are matched on the original input.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` (0-based, end exclusive) and the ``kept`` bytes. A span may split a multi-byte
    character; use ``make_valid_utf8`` to convert ``kept`` to text. Null text is treated as empty.
    Null ids sort last and ties are broken by input order, so the second of two identical rows is
    the duplicate. Other columns are ignored.
    """
    spark = docs.sparkSession
    windowing = WindowConfig(
        bytes_of, min_bytes, shard_symbols=get_block_bytes(spark) // 2 + 1
    )
    blocks = Blocks.of(docs)
    with discarding_materialized(spark, keep_last=True):
        candidates = find_candidate_fragments(blocks, windowing)
        find_first = partial(_find_first_occurrences, window=min_bytes)
        repeats = find_duplicate_run_edges(
            candidates,
            map_shards(candidates, windowing, find_first, WINDOW_RUNS_SCHEMA),
        )
    return blocks.join(
        repeats, partial(_remove_duplicate_spans, window=min_bytes), _RESULT_SCHEMA
    )


def bytes_of(texts: pa.ChunkedArray) -> SymbolSequences:
    """Convert texts to sequences of UTF-8 bytes."""
    data, offsets = from_binary(texts)
    return SymbolSequences(data, offsets, data, lambda starts, ends: (starts, ends))


def _find_first_occurrences(shard: pa.Table, window: int) -> dict:
    """Find the first occurrence of each distinct window in a shard.

    Duplicates are adjacent in the suffix array and share a prefix of at least ``window`` bytes.
    """
    data, offsets = from_binary(
        pc.binary_join_element_wise(shard["text"], b"", b"\xff")
    )
    suffix_array = build_suffix_array(data)
    group_ids = np.cumsum(
        (compute_permuted_lcp(data, suffix_array) < window)[suffix_array]
    )
    valid_ranks = np.flatnonzero(
        range_mask(offsets[:-1], offsets[1:] - window, len(data))[suffix_array]
    )
    first_starts = np.minimum.reduceat(
        suffix_array[valid_ranks], find_run_starts(group_ids[valid_ranks])
    )
    return build_window_runs(shard, offsets, np.sort(first_starts))


def _remove_duplicate_spans(
    _: int, documents: pa.Table, repeats: pa.Table, window: int
) -> dict:
    data, offsets = from_binary(documents["text"])
    edges = from_lists(repeats["edges"])[0]
    starts, ends, removal_stats = merge_runs_into_spans(
        edges[::2], edges[1::2], offsets, window
    )
    kept_bytes = data[~range_mask(starts, ends, len(data))]
    return {
        "doc_id": documents["doc_id"],
        "n_bytes": np.diff(offsets),
        **removal_stats,
        "kept": to_binary(
            kept_bytes, offsets - lengths_to_offsets(removal_stats["n_removed"])
        ),
    }
