"""Test exact top-k inner product search against a brute-force all-pairs comparison."""

import math
from operator import mul

import numpy as np

from dewline.llm.top_k import quantize_vector, top_inner_products
from tests.samples import make_df, sorted_rows


def make_vectors_df(spark, rows):
    embeddings_df = make_df(spark, "vec_id long, embedding array<double>", rows)
    return embeddings_df.selectExpr("*", "1 AS block", "1 AS score").withColumn(
        "vector", quantize_vector("embedding")
    )


def test_top_k_matches_brute_force_with_ties_and_invalid_vectors(session):
    rng = np.random.default_rng(0)
    rows = list(enumerate(rng.normal(scale=0.1, size=(600, 30)).tolist()))
    rows += [(n, rows[0][1]) for n in range(600, 900)]
    valid = [*rows, (900, []), (903, [0.5]), (906, [-3e9, 1e9])]
    invalid = [
        (None, [9.0]),
        (909, None),
        (912, [9.0, None]),
        (915, [math.nan]),
        (1, [math.inf]),
    ]
    df = make_vectors_df(session, [*valid, *invalid, rows[3]])

    quantized = {n: [math.floor(256 * x) for x in vector] for n, vector in valid}
    expected = []
    for query in range(0, 907, 3):
        scores = {
            n: sum(map(mul, quantized[query], v))
            for n, v in quantized.items()
            if n != query
        }
        top_ids = sorted(scores, key=lambda n: (-scores[n], n))[:5]
        expected += [(query, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]
    assert sorted_rows(top_inner_products(df.filter("vec_id % 3 = 0"), df)) == expected


def test_returns_all_neighbors_when_fewer_than_k(spark):
    df = make_vectors_df(spark, [(0, [1.0]), (1, [-0.001])])
    empty_df = make_vectors_df(spark, [])
    assert sorted_rows(top_inner_products(df, df)) == [(0, 1, 1, -256), (1, 1, 0, -256)]
    assert (
        top_inner_products(df, empty_df).collect()
        == top_inner_products(empty_df, df).collect()
        == []
    )
