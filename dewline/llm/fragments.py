"""Partition a corpus into bounded shards so that all copies of a window land in the same shard.

Texts are sequences of symbols: bytes or words. Equal windows have equal anchors, so a window
can only be a duplicate if its anchor is. Fragments with duplicate anchors are the *candidates*.
Their distinct texts are sharded by anchor, and an exact string index over each shard finds the
windows to keep. Anchors are only partition keys: a collision adds work but never changes results.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.expressions import aliased_exprs
from dewline.llm.blocks import Blocks, make_arrow_table_builder
from dewline.llm.counting import get_counts_in_key_order, count_duplicate_keys
from dewline.llm.kernels.arrays import (
    lengths_to_offsets,
    iter_chunk_slices,
    expand_ranges,
    find_run_starts,
    to_binary,
    to_lists,
)
from dewline.llm.kernels.minimizers import MAX_WINDOW, Fragments, split_into_fragments
from dewline.llm.staging import materialize_to_parquet
from dewline.operators.joins import lookup_join

WINDOW_RUNS_SCHEMA = "block long, start long, windows long"
"""Runs of consecutive windows. ``start`` is the first window's symbol offset in its block."""

SPANS_TYPE = "array<struct<start: long, end: long>>"

_CANDIDATES_SCHEMA = (
    f"{WINDOW_RUNS_SCHEMA}, id_key long, anchor long, copies long, text binary"
)
_POSITION_COLUMNS = ["id_key", "block", "start"]
_BLOCKS_PER_COUNT_PARTITION = 8


class SymbolSequences(NamedTuple):
    """Texts encoded as sequences of symbols."""

    values: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    byte_range: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    """Maps symbol ranges, given as starts and ends, to byte ranges in ``data``."""

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes of each symbol range. The ranges must be non-empty."""
        byte_starts, byte_ends = self.byte_range(starts, ends)
        return to_binary(
            self.data[expand_ranges(byte_starts, byte_ends - byte_starts)],
            lengths_to_offsets(byte_ends - byte_starts),
        )


@dataclass(frozen=True)
class WindowConfig:
    """The tokenizer, window length and approximate maximum number of symbols per shard."""

    symbols_of: Callable[[pa.ChunkedArray], SymbolSequences]
    window: int
    shard_symbols: int

    def __post_init__(self):
        if not 1 <= self.window <= MAX_WINDOW:
            raise ValueError(f"the length of a repeat must be from 1 to {MAX_WINDOW}")

    def cut(self, symbols: SymbolSequences, anchor_fraction: float = 0.3) -> Fragments:
        """Split texts into fragments, using anchors that span ``anchor_fraction`` of a window."""
        ngram_size = max(1, int(anchor_fraction * self.window))
        return split_into_fragments(
            symbols.values, symbols.offsets, self.window, ngram_size
        )


def find_candidate_fragments(blocks: Blocks, config: WindowConfig) -> DataFrame:
    """Return the fragments whose anchor occurs more than once in the corpus.

    Among identical fragments in a block, only the earliest holds the ``text`` and ``copies`` count.
    """

    def extract_anchors(documents: pa.Table) -> np.ndarray:
        fragments = config.cut(config.symbols_of(documents["text"]))
        return np.repeat(fragments.anchors, fragments.places)

    def select_candidates(
        block: int, documents: pa.Table, block_counts: pa.Table
    ) -> dict:
        symbols = config.symbols_of(documents["text"])
        starts, windows, anchors, _ = config.cut(symbols)
        is_duplicate = (
            get_counts_in_key_order(block_counts)[
                np.unique(anchors, return_inverse=True)[1]
            ]
            > 0
        )
        starts = starts[is_duplicate]
        windows = windows[is_duplicate]
        anchors = anchors[is_duplicate]
        id_keys = documents["id_key"].to_numpy()[
            np.searchsorted(symbols.offsets, starts, "right") - 1
        ]

        order = np.argsort(id_keys, kind="stable")
        starts, windows = starts[order], windows[order]
        texts = symbols.excerpts(starts, starts + windows + config.window - 1)
        text_codes = texts.dictionary_encode().indices.to_numpy()
        _, first_indices, counts = np.unique(
            text_codes, return_index=True, return_counts=True
        )
        copies = np.zeros(len(text_codes), np.int64)
        copies[first_indices] = counts
        return {
            "block": np.full(len(starts), block),
            "start": starts,
            "windows": windows,
            "id_key": id_keys[order],
            "anchor": anchors[order].view(np.int64),
            "copies": copies,
            "text": pc.if_else(copies > 0, texts, None),
        }

    anchor_counts = count_duplicate_keys(
        blocks, extract_anchors, _BLOCKS_PER_COUNT_PARTITION
    )
    return materialize_to_parquet(
        blocks.join(anchor_counts, select_candidates, _CANDIDATES_SCHEMA)
    )


def map_shards(
    candidates: DataFrame,
    config: WindowConfig,
    func: Callable[[pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each shard of the deduplicated candidates.

    A shard has one row per ``text``, with its ``anchor``, its number of ``copies`` and the
    ``block`` and ``start`` of its first occurrence. Rows are sorted by first occurrence.
    """
    to_table = make_arrow_table_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, config):
            sorted_shard = shard.sort_by(
                [(name, "ascending") for name in _POSITION_COLUMNS]
            )
            yield from to_table(func(sorted_shard)).to_batches()

    # Each text appears at most once per block, so one shuffle can both deduplicate and shard.
    by_anchor = _split_skewed_anchors(
        candidates.filter("copies > 0"), config
    ).repartition("anchor")
    return (
        _deduplicate_fragments(by_anchor)
        .sortWithinPartitions("anchor")
        .mapInArrow(process_partition, schema)
    )


def build_window_runs(
    shard: pa.Table, offsets: np.ndarray, positions: np.ndarray
) -> dict:
    """Convert sorted window ``positions`` in a shard to ``WINDOW_RUNS_SCHEMA`` columns.

    ``offsets`` gives the start of each row's text in the flattened shard.
    """
    rows = np.searchsorted(offsets, positions, "right") - 1
    run_starts = find_run_starts(positions - np.arange(len(positions)), rows)
    rows = rows[run_starts]
    return {
        "block": shard["block"].to_numpy()[rows],
        "start": shard["start"].to_numpy()[rows]
        + positions[run_starts]
        - offsets[rows],
        "windows": np.diff(run_starts, append=len(positions)),
    }


def find_duplicate_run_edges(
    candidates: DataFrame, retained_runs: DataFrame
) -> DataFrame:
    """Return, per block, the sorted ``edges`` of the candidate runs minus the retained runs.

    Retained runs lie within candidate runs, so an edge of the difference is a position where
    an odd number of runs of either kind start or end.
    """

    def compute_edges(runs):
        starts = runs["start"].to_numpy()
        positions = np.append(starts, starts + runs["windows"].to_numpy())
        positions, counts = np.unique(positions, return_counts=True)
        return pa.table(
            {"block": runs["block"][:1], "edges": [positions[counts % 2 == 1]]}
        )

    runs = candidates.select(retained_runs.columns).union(retained_runs)
    return materialize_to_parquet(
        runs.groupBy("block").applyInArrow(
            compute_edges, "block long, edges array<long>"
        )
    )


def merge_runs_into_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, dict]:
    """Merge sorted runs of windows into the maximal spans of symbols that they cover.

    Returns the span starts, the span ends, and the ``spans`` and ``n_removed`` columns per text.
    """
    ends = ends + window - 1
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (text_ids[1:] != text_ids[:-1])
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    text_ids = text_ids[is_boundary[:-1]]

    span_offsets = np.searchsorted(text_ids, np.arange(len(offsets)))
    relative_bounds = [starts - offsets[text_ids], ends - offsets[text_ids]]
    spans = to_lists(
        pa.StructArray.from_arrays(relative_bounds, ["start", "end"]), span_offsets
    )
    return (
        starts,
        ends,
        {
            "spans": spans,
            "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        },
    )


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Keep the first occurrence of each text, with ``copies`` summed over its duplicates."""
    earliest = F.min(F.struct(*_POSITION_COLUMNS, "windows")).alias("earliest")
    deduplicated = fragments.groupBy("anchor", "text").agg(
        F.sum("copies").alias("copies"), earliest
    )
    return deduplicated.select("anchor", "text", "copies", "earliest.*")


def _split_skewed_anchors(fragments: DataFrame, config: WindowConfig) -> DataFrame:
    """Re-anchor the fragments of any anchor whose distinct text exceeds the shard size.

    This skew comes from a common phrase appearing in many different contexts. A longer anchor
    includes some of that context, and a full-window anchor groups only identical windows.
    """
    non_skewed_parts = []
    for anchor_fraction in (0.75, 1.0):
        skewed_anchors = materialize_to_parquet(
            fragments.selectExpr("anchor", "windows", "xxhash64(text)")
            .distinct()
            .groupBy("anchor")
            .agg(*aliased_exprs(symbols=f"sum(windows + {config.window - 1})"))
            .filter(f"symbols > {config.shard_symbols}")
            .select("anchor")
        )
        if skewed_anchors.isEmpty():
            break
        non_skewed_parts.append(
            lookup_join(
                fragments, skewed_anchors, ["anchor"], "left_anti", spread_by="block"
            )
        )
        skewed_fragments = lookup_join(
            fragments, skewed_anchors, ["anchor"], "left_semi", spread_by="block"
        )
        fragments = materialize_to_parquet(
            _deduplicate_fragments(
                _reanchor_fragments(skewed_fragments, config, anchor_fraction)
            )
        )
    return reduce(DataFrame.unionByName, non_skewed_parts, fragments)


def _reanchor_fragments(
    fragments: DataFrame, config: WindowConfig, anchor_fraction: float
) -> DataFrame:
    to_table = make_arrow_table_builder(_CANDIDATES_SCHEMA)

    def reanchor_batch(batch: pa.RecordBatch) -> dict:
        symbols = config.symbols_of(batch["text"])
        starts, windows, anchors, _ = config.cut(symbols, anchor_fraction)
        source_rows = np.searchsorted(symbols.offsets, starts, "right") - 1
        return {
            **{
                name: batch[name].take(source_rows)
                for name in ("block", "id_key", "copies")
            },
            "start": batch["start"].to_numpy()[source_rows]
            + starts
            - symbols.offsets[source_rows],
            "windows": windows,
            "anchor": anchors.view(np.int64),
            "text": symbols.excerpts(starts, starts + windows + config.window - 1),
        }

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            max_symbols = batch["windows"].to_numpy() * config.window
            for chunk in iter_chunk_slices(max_symbols, config.shard_symbols):
                yield from to_table(reanchor_batch(batch[chunk])).to_batches()

    return fragments.mapInArrow(process_partition, _CANDIDATES_SCHEMA)


def _iter_shards(
    batches: Iterator[pa.RecordBatch], config: WindowConfig
) -> Iterator[pa.Table]:
    """Regroup rows sorted by anchor into shards, keeping each anchor's rows in one shard."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        anchor_starts = find_run_starts(table["anchor"].to_numpy())
        sizes = np.add.reduceat(
            table["windows"].to_numpy() + config.window - 1, anchor_starts
        )
        *full_chunks, last_chunk = iter_chunk_slices(sizes, config.shard_symbols)
        yield from (
            table[anchor_starts[chunk.start] : anchor_starts[chunk.stop]]
            for chunk in full_chunks
        )
        buffered = table[anchor_starts[last_chunk.start] :].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)
