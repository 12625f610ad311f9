"""Deduplicate lines shared across documents, such as menus, footers and cookie notices.

Duplicate lines are indexed by a sharded minimal perfect hash, whose slots address three compact
arrays: a fingerprint to reject unindexed lines, a document count, and the id of the document
that keeps the line. The index takes 21 bytes per line. Documents probe these arrays by hash, so
line text is never shuffled for comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline import tuning
from dewline.functions.expressions import aliased_exprs
from dewline.llm.blocks import make_arrow_table_builder
from dewline.llm.documents import (
    DOC_KEY_COLUMNS,
    make_chunked_udf,
    iter_column_chunks,
    unwrap_documents,
    attach_findings,
    wrap_documents,
)
from dewline.llm.kernels.arrays import (
    from_lists,
    lengths_to_offsets,
    offsets_to_sequence_ids,
    to_lists,
)
from dewline.llm.kernels.perfect_hash import (
    PerfectHash,
    build_perfect_hash,
    lookup_slots,
)
from dewline.llm.staging import (
    get_block_bytes,
    get_broadcast_row_limit,
    materialize_to_parquet,
)
from dewline.operators.joins import lookup_join
from dewline.sources.scratch import discarding_materialized

_SHARD_DTYPES = {
    "level_sizes": np.int64,
    "bits": np.uint64,
    "ranks": np.int64,
    "fingerprints": np.int64,
    "counts": np.uint32,
    "keepers": np.int64,
}
_SHARDS_SCHEMA = "shard long, " + ", ".join(f"{name} binary" for name in _SHARD_DTYPES)
_HASHED_LINES_SCHEMA = (
    "id_key long, text_key long, line int, high long, low long, first_in_row boolean"
)
_CLEANED_SCHEMA = "text string, n_lines long, n_dropped long"


@dataclass(frozen=True)
class LineIndex:
    """Index of lines found in at least two documents, stored as one row of arrays per shard."""

    shards: DataFrame
    shard_count: int
    line_count: int
    min_length: int


class _HashedLines(NamedTuple):
    """Row index, line number and 64-bit hash halves of each line that meets the minimum length."""

    rows: np.ndarray
    numbers: np.ndarray
    high: np.ndarray
    low: np.ndarray


def remove_repeated_lines(
    docs: DataFrame, min_length: int = 10, min_documents: int = 2
) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents from all but the lowest-id one.

    Text is split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing
    A-Z, and are always kept if the result is shorter than ``min_length`` code points.

    Returns every row with the remaining lines as ``text``, and adds or overwrites ``n_lines`` and
    ``n_dropped``. A null text becomes one empty line. Null ids sort last. All rows tied for the
    lowest id, such as duplicate rows, keep the line.
    """
    return drop_indexed_lines(docs, index_lines(docs, min_length), min_documents)


def index_lines(docs: DataFrame, min_length: int = 10) -> LineIndex:
    """Count lines across all documents and index those that appear in more than one row."""
    spark = docs.sparkSession
    to_table = make_arrow_table_builder(_SHARDS_SCHEMA)
    with discarding_materialized(spark, keep_last=True):
        duplicates_df = materialize_to_parquet(
            _explode_line_hashes(wrap_documents(docs), min_length)
            .filter("first_in_row")
            .groupBy("high", "low")
            .agg(*aliased_exprs(documents="count(*)", keeper="min(id_key)"))
            .filter("documents > 1")
        )
        line_count = duplicates_df.count()
        shard_count = line_count // tuning.group_rows(spark) + 1
        by_shard = duplicates_df.withColumn(
            "shard", F.pmod("high", F.lit(shard_count))
        ).groupBy("shard")
        shards_df = by_shard.applyInArrow(
            lambda lines: to_table(_build_shard(lines)), _SHARDS_SCHEMA
        )
        return LineIndex(
            materialize_to_parquet(shards_df), shard_count, line_count, min_length
        )


def drop_indexed_lines(
    docs: DataFrame, index: LineIndex, min_documents: int = 2
) -> DataFrame:
    """Drop lines as in :func:`remove_repeated_lines`, using an index of these or other documents.

    An index within the broadcast limit is broadcast to avoid shuffling the documents. Otherwise,
    line hashes are shuffled to the shards and the line numbers to drop are joined back.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    can_broadcast = index.line_count <= get_broadcast_row_limit(docs.sparkSession)
    cleaned_df = (_probe_broadcast if can_broadcast else _probe_sharded)(
        wrap_documents(docs), index, min_documents
    )
    return unwrap_documents(
        cleaned_df.select("row", "cleaned.*"), "text", "n_lines", "n_dropped"
    )


def _probe_broadcast(
    rows: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    spark = rows.sparkSession
    shard_count = index.shard_count
    min_length = index.min_length
    broadcast_shards = spark.sparkContext.broadcast(index.shards.toArrow().to_pylist())

    def clean_documents(documents: pa.StructArray) -> pa.StructArray:
        doc_lines = pc.split_pattern(documents.field("text"), "\n")
        lines = _hash_lines(doc_lines, min_length)
        doc_ids = documents.field("id_key").to_numpy()
        drop_mask = np.zeros(len(lines.rows), bool)
        for shard in broadcast_shards.value:
            in_shard = lines.high % shard_count == shard["shard"]
            probe_args = (
                lines.high[in_shard],
                lines.low[in_shard],
                doc_ids[lines.rows[in_shard]],
            )
            drop_mask[in_shard] = _probe(shard, *probe_args, min_documents)
        return _drop_lines(doc_lines, lines.rows[drop_mask], lines.numbers[drop_mask])

    clean_udf = make_chunked_udf(
        clean_documents, _CLEANED_SCHEMA, get_block_bytes(spark)
    )
    return rows.withColumn("cleaned", clean_udf(F.struct("text", "id_key")))


def _probe_sharded(rows: DataFrame, index: LineIndex, min_documents: int) -> DataFrame:
    """Probe the index, salting each shard by its probe count to avoid skew from common lines."""
    spark = rows.sparkSession

    def probe_shard(lines, shards):
        probe_args = [lines[name].to_numpy() for name in ("high", "low", "id_key")]
        drop_mask = np.zeros(len(lines), bool)
        for shard in shards.to_pylist():
            drop_mask = _probe(shard, *probe_args, min_documents)
        return lines.select([*DOC_KEY_COLUMNS, "line"]).filter(drop_mask)

    def clean_documents(documents: pa.StructArray) -> pa.StructArray:
        line_numbers, offsets = from_lists(documents.field("line"))
        doc_lines = pc.split_pattern(documents.field("text"), "\n")
        return _drop_lines(doc_lines, offsets_to_sequence_ids(offsets), line_numbers)

    with discarding_materialized(spark, keep_last=True):
        lines_df = materialize_to_parquet(
            _explode_line_hashes(rows, index.min_length)
            .selectExpr(
                *DOC_KEY_COLUMNS,
                "line",
                "high",
                "low",
                f"pmod(high, {index.shard_count}) AS shard",
            )
            .withColumn("probe", F.monotonically_increasing_id())
        )
        task_count_expr = f"ceil(count(*) / {tuning.group_rows(spark)})"
        task_counts_df = materialize_to_parquet(
            lines_df.groupBy("shard").agg(*aliased_exprs(tasks=task_count_expr))
        )
        probes_df = lookup_join(
            lines_df, task_counts_df, ["shard"], "inner", spread_by="probe"
        ).selectExpr(
            *DOC_KEY_COLUMNS,
            "line",
            "high",
            "low",
            "shard",
            "pmod(xxhash64(probe), tasks) AS task",
        )
        replicas_df = index.shards.join(task_counts_df, "shard").selectExpr(
            *_SHARD_DTYPES, "shard", "explode(sequence(0, tasks - 1)) AS task"
        )
        cogrouped = probes_df.groupBy("shard", "task").cogroup(
            replicas_df.groupBy("shard", "task")
        )
        dropped_lines_df = cogrouped.applyInArrow(
            probe_shard, "id_key long, text_key long, line int"
        )
        annotated_df = attach_findings(rows, dropped_lines_df, "line")
    clean_udf = make_chunked_udf(
        clean_documents, _CLEANED_SCHEMA, get_block_bytes(spark)
    )
    return annotated_df.withColumn("cleaned", clean_udf(F.struct("text", "line")))


def _explode_line_hashes(rows: DataFrame, min_length: int) -> DataFrame:
    to_table = make_arrow_table_builder(_HASHED_LINES_SCHEMA)
    max_bytes = get_block_bytes(rows.sparkSession)

    def hash_lines(documents: pa.RecordBatch) -> dict:
        lines = _hash_lines(pc.split_pattern(documents["text"], "\n"), min_length)
        first_in_row = np.zeros(len(lines.rows), bool)
        first_in_row[np.unique(lines.low + lines.rows, return_index=True)[1]] = True
        return {
            **{name: documents[name].take(lines.rows) for name in DOC_KEY_COLUMNS},
            "line": lines.numbers,
            "high": lines.high,
            "low": lines.low,
            "first_in_row": first_in_row,
        }

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_column_chunks(batch["text"], max_bytes):
                yield from to_table(hash_lines(batch[chunk])).to_batches()

    return rows.select(*DOC_KEY_COLUMNS, "text").mapInArrow(
        hash_batches, _HASHED_LINES_SCHEMA
    )


def _hash_lines(doc_lines: pa.ListArray, min_length: int) -> _HashedLines:
    normalized = pc.ascii_lower(pc.ascii_trim_whitespace(doc_lines.flatten()))
    positions = np.flatnonzero(pc.utf8_length(normalized).to_numpy() >= min_length)
    digests = map(
        xxhash.xxh3_128_digest,
        normalized.take(positions).cast(pa.binary()).to_numpy(False),
    )
    high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T.copy()
    offsets = lengths_to_offsets(doc_lines.value_lengths().to_numpy())
    rows = offsets_to_sequence_ids(offsets)[positions]
    return _HashedLines(rows, positions - offsets[rows], high, low)


def _build_shard(lines: pa.Table) -> dict:
    high, low = (lines[name].to_numpy().view(np.uint64) for name in ("high", "low"))
    perfect_hash = build_perfect_hash(high, low)
    by_slot = lines.take(np.argsort(lookup_slots(perfect_hash, high, low)))
    counts = np.minimum(by_slot["documents"].to_numpy(), np.iinfo(np.uint32).max)
    arrays = (
        *perfect_hash,
        by_slot["low"].to_numpy(),
        counts,
        by_slot["keeper"].to_numpy(),
    )
    serialized = {
        name: [array.astype(dtype).tobytes()]
        for (name, dtype), array in zip(_SHARD_DTYPES.items(), arrays)
    }
    return {"shard": lines["shard"][:1], **serialized}


def _probe(
    shard: dict,
    high: np.ndarray,
    low: np.ndarray,
    doc_ids: np.ndarray,
    min_documents: int,
) -> np.ndarray:
    """Return a mask of the lines to drop, given their hashes and document ids."""
    arrays = (
        np.frombuffer(shard[name], dtype) for name, dtype in _SHARD_DTYPES.items()
    )
    *hash_arrays, fingerprints, counts, canonical_ids = arrays
    slots = lookup_slots(
        PerfectHash(*hash_arrays), high.view(np.uint64), low.view(np.uint64)
    )
    is_indexed = (slots >= 0) & (fingerprints[slots] == low)
    return (
        is_indexed
        & (counts[slots] >= min_documents)
        & (canonical_ids[slots] != doc_ids)
    )


def _drop_lines(
    doc_lines: pa.ListArray, rows: np.ndarray, line_numbers: np.ndarray
) -> pa.StructArray:
    n_lines = doc_lines.value_lengths().to_numpy().astype(np.int64)
    n_dropped = np.bincount(rows, minlength=len(doc_lines))
    offsets = lengths_to_offsets(n_lines)
    keep_mask = np.ones(offsets[-1], bool)
    keep_mask[offsets[rows] + line_numbers] = False
    remaining_lines = to_lists(
        doc_lines.flatten().filter(keep_mask), lengths_to_offsets(n_lines - n_dropped)
    )
    columns = [
        pc.binary_join(
            remaining_lines, pa.scalar("\n", remaining_lines.type.value_type)
        ),
        n_lines,
        n_dropped,
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_lines", "n_dropped"])
