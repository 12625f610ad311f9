"""Count hashed keys, such as n-grams, across a corpus and join the counts back to each block.

Equivalent to ``explode``, ``GROUP BY key`` and ``JOIN ... USING (key)``, range-partitioned by hash.
One Spark row per key would be several times the size of the corpus, so each row packs all keys
for one block and partition. A block shuffles each distinct key once, regardless of frequency,
and receives the counts in sorted key order.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dewline.llm.blocks import Blocks
from dewline.llm.kernels.arrays import find, from_binary, find_run_starts, to_binary

KeyExtractor = Callable[[pa.Table], np.ndarray]
"""Extracts uniformly distributed uint64 keys from documents, one per occurrence to be counted."""


def explode_keys(
    blocks: Blocks, extract_keys: KeyExtractor, num_partitions: int
) -> DataFrame:
    """Return each block's distinct keys and their counts, one row per block and hash partition."""

    def count_block_keys(block_id: int, documents: pa.Table) -> dict:
        keys, counts = np.unique(extract_keys(documents), return_counts=True)
        partition_ids = ((keys >> 32) * num_partitions) >> 32
        run_starts = find_run_starts(partition_ids)
        offsets = np.append(run_starts, len(keys))
        return {
            "part": partition_ids[run_starts],
            "block": np.full(len(run_starts), block_id),
            "keys": to_binary(keys, offsets),
            "counts": to_binary(counts.astype(np.uint32), offsets),
        }

    return blocks.map(
        count_block_keys, "part int, block long, keys binary, counts binary"
    )


def build_count_table(exploded: DataFrame, min_count: int) -> DataFrame:
    """Return sorted keys and counts per hash partition, for keys seen at least ``min_count`` times."""

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.empty(0, np.uint64)
        counts = np.empty(0, np.int64)
        for batch in batches:
            keys = np.append(keys, from_binary(batch["keys"], np.uint64)[0])
            counts = np.append(counts, from_binary(batch["counts"], np.uint32)[0])
            order = np.argsort(keys)
            run_starts = find_run_starts(keys := keys[order])
            keys = keys[run_starts]
            counts = np.add.reduceat(counts[order], run_starts)
        is_frequent = counts >= min_count
        arrays = {
            "keys": [keys[is_frequent].tobytes()],
            "counts": [counts[is_frequent].tobytes()],
        }
        yield pa.record_batch({"part": batch["part"][:1], **arrays})

    return exploded.groupBy("part").applyInArrow(
        sum_counts, "part int, keys binary, counts binary"
    )


def join_counts(exploded: DataFrame, count_table: DataFrame) -> DataFrame:
    """Replace each exploded key with its count from ``count_table``, or 0 if it is missing."""

    def lookup_counts(key_rows, count_rows):
        keys, offsets = from_binary(key_rows["keys"], np.uint64)
        counts = np.append(from_binary(count_rows["counts"], np.int64)[0], 0)
        key_counts = counts[find(from_binary(count_rows["keys"], np.uint64)[0], keys)]
        return key_rows.select(["part", "block"]).append_column(
            "counts", to_binary(key_counts, offsets)
        )

    cogrouped = exploded.groupBy("part").cogroup(count_table.groupBy("part"))
    return cogrouped.applyInArrow(lookup_counts, "part int, block long, counts binary")


def count_duplicate_keys(
    blocks: Blocks, extract_keys: KeyExtractor, blocks_per_partition: int = 2
) -> DataFrame:
    """Return corpus-wide counts for each block's keys. Keys that occur only once get 0."""
    exploded = explode_keys(
        blocks, extract_keys, blocks.count // blocks_per_partition + 1
    )
    return join_counts(exploded, build_count_table(exploded, min_count=2))


def get_counts_in_key_order(joined: pa.Table) -> np.ndarray:
    """Return the count of each distinct key from one block's joined rows, in sorted key order."""
    return from_binary(joined.sort_by("part")["counts"], np.int64)[0]
