"""Attach results to documents that may have arbitrary extra columns and duplicate ids."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.expressions import aliased_exprs
from dewline.llm.kernels.arrays import iter_chunk_slices
from dewline.llm.staging import get_broadcast_row_limit, materialize_to_parquet

MAX_ID = (1 << 63) - 1
"""Sentinel that replaces a null ``doc_id`` in id comparisons."""

DOC_KEY_COLUMNS = ["id_key", "text_key"]
"""Non-null join key columns, equal for rows with the same id and text."""

# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
_ROW_BYTES = 64


def keys() -> list[Column]:
    """Return the expressions that compute a document's ``DOC_KEY_COLUMNS``."""
    return aliased_exprs(
        id_key=f"coalesce(bigint(doc_id), {MAX_ID}L)",
        text_key="xxhash64(bigint(doc_id), string(text))",
    )


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.expr("coalesce(string(text), '') AS text")


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Nest the original columns in a ``row`` struct and add ``DOC_KEY_COLUMNS`` and ``text``."""
    return docs.select(F.struct("*").alias("row"), *keys(), text())


def unwrap_documents(wrapped_docs: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the original columns and append ``result_columns``, replacing any of the same name."""
    original_columns = [
        name
        for name in wrapped_docs.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return wrapped_docs.select(
        *(F.col("row").getField(name).alias(name) for name in original_columns),
        *result_columns,
    )


def attach_findings(
    wrapped_docs: DataFrame, findings: DataFrame, col_name: str
) -> DataFrame:
    """Join each wrapped document to a sorted array of its distinct ``col_name`` values.

    ``findings`` contains narrow rows keyed by ``DOC_KEY_COLUMNS``. If its row count is within the
    broadcast limit, the arrays are broadcast to avoid shuffling the document text.
    """
    findings = materialize_to_parquet(findings.select(*DOC_KEY_COLUMNS, col_name))
    findings_by_doc = findings.groupBy(*DOC_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(col_name)).alias(col_name)
    )
    if findings.count() <= get_broadcast_row_limit(wrapped_docs.sparkSession):
        findings_by_doc = F.broadcast(findings_by_doc)
    return wrapped_docs.join(findings_by_doc, DOC_KEY_COLUMNS, "left").withColumn(
        col_name, F.coalesce(col_name, F.array())
    )


def iter_column_chunks(column: pa.Array, chunk_size: int) -> Iterator[slice]:
    """Yield slices of a string or list column, each of about ``chunk_size`` bytes or elements."""
    sizes = (
        column.value_lengths()
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    return iter_chunk_slices(sizes.fill_null(0).to_numpy() + _ROW_BYTES, chunk_size)


def make_chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, chunk_size: int
) -> Callable:
    """Create an Arrow UDF that calls ``func`` on about ``chunk_size`` bytes or elements at a time.

    The input column must be a string, a list, or a struct whose first field is one of those.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizing_column = batch.field(0) if pa.types.is_struct(batch.type) else batch
            for chunk in iter_column_chunks(sizing_column, chunk_size):
                yield func(batch[chunk])

    # Mark as nondeterministic so the optimizer does not re-evaluate it for each filter or field.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()
