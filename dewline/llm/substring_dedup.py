"""Remove all occurrences of long repeated word sequences using suffix automata.

:mod:`dewline.llm.fragments` partitions candidate fragments into shards, and a suffix automaton is
built for each shard. Text is streamed through the automata to compute matching statistics: for
each word, the longest sequence ending there that occurs at least twice.

Automata within the broadcast threshold are broadcast, and documents are matched without a shuffle.
Duplicate text grows with the corpus, so above the threshold each fragment is matched in the task
that built its automaton, and only the match results are joined back to the documents.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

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
    find,
    from_lists,
    lengths_to_offsets,
    range_mask,
    expand_ranges,
    to_binary,
)
from dewline.llm.kernels.hashing import Words, split_words
from dewline.llm.kernels.suffix_automaton import (
    Automaton,
    build_automaton,
    find_longest_repeats,
)
from dewline.llm.staging import get_block_bytes, get_broadcast_row_limit
from dewline.sources.scratch import discarding_materialized

_RESULT_SCHEMA = (
    f"doc_id long, n_words long, n_removed long, spans {SPANS_TYPE}, text binary"
)
_AUTOMATON_DTYPES = Automaton(
    np.uint64, np.int64, np.int32, np.int32, np.int32, np.int32
)
_AUTOMATA_SCHEMA = ", ".join(f"{name} binary" for name in Automaton._fields)
_BLOCK_BYTES_PER_SHARD_WORD = 16


def remove_repeated_words(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that occurs more than once.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalization.
    Occurrences may be in the same document and may overlap. Duplicates are detected on the
    original input, so all occurrences are removed.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the maximal removed
    ``spans`` (0-based word offsets, end exclusive) and the remaining words as ``text``, joined by
    single spaces. Null text is treated as empty. Each row is a separate document, even if its id
    is null or repeated, so two identical rows count as duplicates. Other columns are ignored.
    """
    spark = docs.sparkSession
    shard_words = get_block_bytes(spark) // _BLOCK_BYTES_PER_SHARD_WORD + 1
    windowing = WindowConfig(
        lambda texts: _words_to_symbols(split_words(texts)), min_words, shard_words
    )
    blocks = Blocks.of(docs)
    with discarding_materialized(spark, keep_last=True):
        candidates = find_candidate_fragments(blocks, windowing)
        num_words = F.sum(F.col("windows") + min_words - 1)
        can_broadcast = (
            candidates.filter("copies > 0").agg(num_words).first()[0] or 0
        ) <= get_broadcast_row_limit(spark)
        deduplicated = (_match_broadcast if can_broadcast else _match_sharded)(
            blocks, candidates, windowing
        )
    return deduplicated.withColumn("text", F.col("text").cast("string"))


def _match_broadcast(
    blocks: Blocks, suspects: DataFrame, windowing: WindowConfig
) -> DataFrame:
    """Match documents against broadcast automata, which use under 70 bytes per indexed word."""

    def build_serialized_automaton(shard: pa.Table) -> dict:
        arrays = _build_shard_automaton(shard, split_words(shard["text"]))._asdict()
        return {name: [array.tobytes()] for name, array in arrays.items()}

    rows = map_shards(
        suspects, windowing, build_serialized_automaton, _AUTOMATA_SCHEMA
    ).collect()
    automata = [tuple(map(np.frombuffer, row, _AUTOMATON_DTYPES)) for row in rows]
    anchors = suspects.select("anchor").distinct().toArrow()["anchor"].to_numpy()
    sc = suspects.sparkSession.sparkContext
    index_broadcast = sc.broadcast((np.sort(anchors.view(np.uint64)), automata))

    def deduplicate_block(_: int, documents: pa.Table) -> dict:
        (candidate_anchors, automata), window = index_broadcast.value, windowing.window
        words = split_words(documents["text"])
        fragments = windowing.cut(_words_to_symbols(words))
        is_candidate = find(candidate_anchors, fragments.anchors) >= 0
        sizes = fragments.windows[is_candidate] + window - 1
        positions = expand_ranges(fragments.starts[is_candidate], sizes)
        is_duplicate = np.zeros(len(positions), bool)
        for arrays in automata:
            is_duplicate |= (
                find_longest_repeats(Automaton(*arrays), words.hashes[positions], sizes)
                >= window
            )
        starts = positions[is_duplicate] - window + 1
        return _remove_duplicate_spans(documents, words, starts, starts + 1, window)

    return blocks.map(deduplicate_block, _RESULT_SCHEMA)


def _match_sharded(
    blocks: Blocks, suspects: DataFrame, windowing: WindowConfig
) -> DataFrame:
    """Match each distinct fragment against its own shard's automaton."""
    window = windowing.window

    def find_unique_windows(shard: pa.Table) -> dict:
        words = split_words(shard["text"])
        sizes = np.diff(words.offsets)
        match_lengths = find_longest_repeats(
            _build_shard_automaton(shard, words), words.hashes, sizes
        )
        starts = expand_ranges(words.offsets[:-1], sizes - window + 1)
        return build_window_runs(
            shard, words.offsets, starts[match_lengths[starts + window - 1] < window]
        )

    def deduplicate_block(
        _: int, documents: pa.Table, duplicate_runs: pa.Table
    ) -> dict:
        edges = from_lists(duplicate_runs["edges"])[0]
        return _remove_duplicate_spans(
            documents, split_words(documents["text"]), edges[::2], edges[1::2], window
        )

    unique_runs = map_shards(
        suspects, windowing, find_unique_windows, WINDOW_RUNS_SCHEMA
    )
    return blocks.join(
        find_duplicate_run_edges(suspects, unique_runs),
        deduplicate_block,
        _RESULT_SCHEMA,
    )


def _words_to_symbols(words: Words) -> SymbolSequences:
    def to_byte_ranges(
        starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return words.starts[starts], words.ends[ends - 1]

    return SymbolSequences(words.hashes, words.offsets, words.data, to_byte_ranges)


def _build_shard_automaton(shard: pa.Table, words: Words) -> Automaton:
    return build_automaton(words.hashes, words.offsets, shard["copies"].to_numpy())


def _remove_duplicate_spans(
    documents: pa.Table, words: Words, starts: np.ndarray, ends: np.ndarray, window: int
) -> dict:
    """Remove the given runs of duplicate windows from a block and return the result columns."""
    starts, ends, removal_stats = merge_runs_into_spans(
        starts, ends, words.offsets, window
    )
    kept_indices = np.flatnonzero(~range_mask(starts, ends, len(words.hashes)))
    kept_offsets = words.offsets - lengths_to_offsets(removal_stats["n_removed"])

    # Reuse the byte after each kept word as a space separator, except after a text's last word.
    data = words.data.copy()
    is_first = np.zeros(len(kept_indices) + 1, bool)
    data[words.ends], is_first[kept_offsets] = ord(" "), True
    byte_starts = words.starts[kept_indices]
    byte_ends = words.ends[kept_indices] + ~is_first[1:]
    kept_bytes = data[range_mask(byte_starts, byte_ends, len(data))]
    return {
        "doc_id": documents["doc_id"],
        "n_words": np.diff(words.offsets),
        **removal_stats,
        "text": to_binary(
            kept_bytes, lengths_to_offsets(byte_ends - byte_starts)[kept_offsets]
        ),
    }
