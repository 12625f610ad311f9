"""Store a corpus as compressed, evenly sized blocks for multi-pass jobs.

These jobs compute corpus-wide results and join them back to each document. Blocks allow map-side
aggregation before a shuffle, prevent task skew from frequent ids or texts, and preserve each
row's position even if its id is null or duplicated.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dewline.llm.documents import keys, iter_column_chunks, text
from dewline.llm.staging import get_block_bytes, materialize_to_parquet

# Keep row groups small because readers load an entire row group at a time.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.block.size": str(1 << 20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class Blocks:
    """A corpus as rows of a ``block`` id, increasing in input order, and serialized ``documents``.

    Callbacks receive the block id and an Arrow table of ``doc_id``, ``DOC_KEY_COLUMNS`` and
    ``text``. They return a dictionary of columns matching the given schema.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Blocks":
        """Write the documents to shared storage as blocks, without a shuffle."""
        block_bytes = get_block_bytes(docs.sparkSession)

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in iter_column_chunks(batch["text"], block_bytes):
                    yield pa.record_batch(
                        {"documents": [_serialize_documents(batch[chunk])]}
                    )

        keyed_docs = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), *keys(), text()
        )
        serialized = keyed_docs.mapInArrow(serialize_blocks, "documents binary")
        with_block_ids = serialized.withColumn("block", F.monotonically_increasing_id())
        blocks_df = materialize_to_parquet(with_block_ids, **_PARQUET_OPTIONS)
        return cls(blocks_df, blocks_df.count())

    def map(self, func: Callable[[int, pa.Table], dict], schema: str) -> DataFrame:
        """Apply ``func`` to each block."""
        to_table = make_arrow_table_builder(schema)

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, documents in zip(
                    batch["block"].to_pylist(), batch["documents"]
                ):
                    yield from to_table(
                        func(block_id, _deserialize_documents(documents))
                    ).to_batches()

        return self.rows.mapInArrow(process_batches, schema)

    def join(
        self,
        other: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], dict],
        schema: str,
    ) -> DataFrame:
        """Cogroup with ``other`` on ``block`` and apply ``func`` to each block and its matches."""
        to_table = make_arrow_table_builder(schema)

        def process_cogroup(block_rows, other_rows):
            documents = _deserialize_documents(block_rows["documents"][0])
            return to_table(func(block_rows["block"][0].as_py(), documents, other_rows))

        cogrouped = self.rows.groupBy("block").cogroup(other.groupBy("block"))
        return cogrouped.applyInArrow(process_cogroup, schema)


def make_arrow_table_builder(schema: str) -> Callable[[dict], pa.Table]:
    """Return an executor-side converter from named arrays to an Arrow table of a Spark schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return (
        lambda columns: pa.table(columns).select(arrow_schema.names).cast(arrow_schema)
    )


def _serialize_documents(documents: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, documents.schema, options=options) as writer:
        writer.write_batch(documents)
    return sink.getvalue().to_pybytes()


def _deserialize_documents(documents: pa.Scalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(documents.as_buffer(), options=options).read_all()
