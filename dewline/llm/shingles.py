"""Word shingle sets for a corpus, pruned to what a similarity join needs.

Shingles are counted across the whole corpus. A shingle unique to one document cannot be in any
intersection, so each set stores only its size and its shared shingles, rarest first. Most
documents share too few shingles to reach the similarity threshold, so none are stored for them.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from dewline.llm.blocks import Blocks
from dewline.llm.counting import get_counts_in_key_order, count_duplicate_keys
from dewline.llm.kernels.arrays import (
    lengths_to_offsets,
    offsets_to_sequence_ids,
    find_run_starts,
    to_lists,
)
from dewline.llm.kernels.hashing import hash_ngrams, split_words
from dewline.llm.staging import materialize_to_parquet
from dewline.sources.scratch import discarding_materialized

_SHINGLE_SETS_SCHEMA = (
    "doc_id long, id_key long, text_key long, size long, "
    "twins binary, shared array<long>, centrality double"
)


def build_shingle_sets(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Return one row per document with its id, ``DOC_KEY_COLUMNS`` and shingle set ``size``.

    ``twins`` is null if no other set can reach ``percent`` similarity. Otherwise it is a group key
    for documents that match each other and are equally similar to all others, such as exact
    duplicates. At least one row per group holds the ``shared`` shingles. ``centrality`` increases
    with shingle frequency, so it is highest for the near-duplicate closest to the common source.
    """

    def extract_keys(documents: pa.Table) -> np.ndarray:
        shingles, shingle_indices, _ = _extract_block_shingles(documents, shingle_words)
        return shingles[shingle_indices]

    with discarding_materialized(docs.sparkSession, keep_last=True):
        blocks = Blocks.of(docs)
        counts = materialize_to_parquet(count_duplicate_keys(blocks, extract_keys))
        summarize_sets = partial(
            _summarize_shingle_sets, shingle_words=shingle_words, percent=percent
        )
        return materialize_to_parquet(
            blocks.join(counts, summarize_sets, _SHINGLE_SETS_SCHEMA)
        )


def _extract_block_shingles(
    documents: pa.Table, shingle_words: int
) -> tuple[np.ndarray, ...]:
    """Return a block's sorted distinct shingles, each set's indices into them, and set offsets."""
    words = split_words(pc.ascii_lower(documents["text"]))
    word_counts = np.diff(words.offsets)
    padding = np.where(word_counts > 0, np.maximum(shingle_words - word_counts, 0), 0)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0)
    hashes, offsets, _ = hash_ngrams(
        padded, lengths_to_offsets(word_counts + padding), shingle_words
    )

    shingles, shingle_indices = np.unique(hashes, return_inverse=True)
    pairs = np.sort((offsets_to_sequence_ids(offsets) << 32) | shingle_indices)
    pairs = pairs[find_run_starts(pairs)]
    return (
        shingles,
        pairs & 0xFFFFFFFF,
        np.searchsorted(pairs, np.arange(len(offsets)) << 32),
    )


def _summarize_shingle_sets(
    block: int, documents: pa.Table, joined: pa.Table, shingle_words: int, percent: int
) -> dict:
    shingles, shingle_indices, offsets = _extract_block_shingles(
        documents, shingle_words
    )
    counts = get_counts_in_key_order(joined)[shingle_indices]
    sizes = np.diff(offsets)
    num_shared = np.diff(lengths_to_offsets(counts > 0)[offsets])
    is_candidate = (sizes > 0) & (100 * num_shared >= percent * sizes)
    can_group = 100 * num_shared >= percent * (2 * sizes - num_shared)

    group_keys = [None] * len(sizes)
    representatives = {}
    for row in np.flatnonzero(is_candidate).tolist():
        doc_slice = slice(offsets[row], offsets[row + 1])
        rarest_first = np.argsort(counts[doc_slice], kind="stable")[-num_shared[row] :]
        shared = shingles[shingle_indices[doc_slice][rarest_first]].view(np.int64)
        signature = (
            np.append(shared, sizes[row]) if can_group[row] else np.array([block, row])
        )
        group_keys[row] = xxhash.xxh3_128_digest(signature)
        representatives.setdefault(group_keys[row], (row, shared))

    lengths = np.zeros(len(sizes), np.int64)
    for row, shared in representatives.values():
        lengths[row] = len(shared)
    values = np.concatenate(
        [np.empty(0, np.int64), *(shared for _, shared in representatives.values())]
    )
    log_count_sums = np.bincount(
        offsets_to_sequence_ids(offsets), np.log1p(counts), len(sizes)
    )
    return {
        **{name: documents[name] for name in ("doc_id", "id_key", "text_key")},
        "size": sizes,
        "twins": pa.array(group_keys, pa.binary()),
        "shared": to_lists(values, lengths_to_offsets(lengths)),
        "centrality": log_count_sums / np.maximum(sizes, 1),
    }
