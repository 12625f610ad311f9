"""Exact top-k maximum inner product search.

Queries and vectors are partitioned into blocks of bounded size. Each task runs branch and bound
on one query block and one vector block, and emits at most ``k`` rows per query.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.expressions import aliased_exprs
from dewline.llm.kernels.arrays import from_lists
from dewline.llm.kernels.branch_and_bound import find_top_k_products, to_column_matrix
from dewline.llm.staging import get_block_bytes, materialize_to_parquet

# Smaller blocks rarely find high-scoring vectors early enough to prune the rest.
_MIN_BLOCK_ROWS = 2048


def quantize_vector(vector_col: str, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite values become null."""
    component_expr = (
        f"if(abs(double(x)) < double('inf'), floor({scale} * double(x)), NULL)"
    )
    return F.expr(f"transform(`{vector_col}`, x -> {component_expr})")


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query, excluding the query's own id.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``; other columns are
    ignored. Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties are broken
    by ascending id.

    Rows with a null id, vector or component are dropped, and identical rows are deduplicated.
    Different queries with the same id share one ranking. Shorter vectors are zero-padded, and
    scores are clamped to the range of a long.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    queries, num_queries, query_dimensions = _prepare_vectors(queries)
    vectors, num_vectors, dimensions = _prepare_vectors(vectors)
    dimensions = max(dimensions, query_dimensions, 1)

    rows_per_block = get_block_bytes(spark) // dimensions + 1
    num_query_blocks = num_queries // rows_per_block + 1
    cores_per_query_block = math.ceil(
        spark.sparkContext.defaultParallelism / num_query_blocks
    )
    num_blocks = max(
        num_vectors // rows_per_block + 1,
        min(cores_per_query_block, num_vectors // _MIN_BLOCK_ROWS),
    )

    def search_block(query_block, vector_block):
        vector_block = vector_block.sort_by("vec_id")
        query_ids = query_block["vec_id"].to_numpy()
        vector_ids = vector_block["vec_id"].to_numpy()
        if not len(query_ids) or not len(vector_ids):
            return pa.table(
                dict.fromkeys(["query_id", "vec_id", "score"], vector_ids[:0])
            )
        query_matrix = to_column_matrix(*from_lists(query_block["vector"]), dimensions)
        vector_matrix = to_column_matrix(
            *from_lists(vector_block["vector"]), dimensions
        )
        query_idx, vector_idx, scores = find_top_k_products(
            query_matrix, query_ids, vector_matrix, vector_ids, k
        )
        return pa.table(
            {
                "query_id": query_ids[query_idx],
                "vec_id": vector_ids[vector_idx],
                "score": scores,
            }
        )

    def hash_to_block(count: int) -> str:
        return f"int(pmod(xxhash64(vec_id, vector), {count}))"

    def replicate(count: int) -> str:
        return f"explode(sequence(0, {count - 1}))"

    query_blocks = queries.select(
        "*",
        *aliased_exprs(
            query_block=hash_to_block(num_query_blocks), block=replicate(num_blocks)
        ),
    )
    vector_blocks = vectors.select(
        "*",
        *aliased_exprs(
            query_block=replicate(num_query_blocks), block=hash_to_block(num_blocks)
        ),
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return (
        query_blocks.groupBy("query_block", "block")
        .cogroup(vector_blocks.groupBy("query_block", "block"))
        .applyInArrow(search_block, "query_id long, vec_id long, score long")
        .selectExpr("query_id", rank_expr, "vec_id", "score")
        .filter(f"rank <= {k}")
    )


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the deduplicated valid rows, their count and the maximum vector length."""
    valid_vectors = materialize_to_parquet(
        vectors.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
        )
        .filter("vec_id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
        .distinct()
    )
    num_vectors, dimensions = valid_vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 0)"
    ).first()
    return valid_vectors, num_vectors, dimensions
