"""Test corpus queries against SQL or brute-force references, and the pipeline end to end."""

from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dewline.llm import queries
from dewline.llm.statements import get_sql_statements
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, found, sort_by_repr

QUERIES_WITH_SQL = {
    "base_license_phrases": queries.license_labels,
    "benchmark_overlap": queries.benchmark_overlap,
    "near_duplicates": queries.near_duplicates,
    "nearest_embeddings": queries.nearest_embeddings,
    "repeated_lines": queries.repeated_lines,
    "repeated_passages": queries.repeated_passages,
}


def read_rows(data_dir, table, *columns):
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_fleet, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{sample_fleet()}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(get_sql_statements()[name]).to_arrow_table()
    result = QUERIES_WITH_SQL[name](spark, sample_fleet()).toArrow()
    assert_same_rows(result.select(range(expected.num_columns)), expected)


def test_repeated_bytes_match_brute_force(spark, sample_fleet):
    rows = read_rows(sample_fleet(), "documents", "doc_id", "text")
    assert found(queries.repeated_bytes(spark, sample_fleet()), "*") == sort_by_repr(
        (doc_id, size, n_removed, len(spans), sha256(deduplicated).hexdigest())
        for doc_id, size, n_removed, spans, deduplicated in brute_force.repeated_bytes(
            rows, 100
        )
    )


def test_each_pipeline_stage_consumes_previous_output(spark, sample_fleet, tmp_path):
    data_dir = sample_fleet()
    predictions = dict(
        found(queries.quality_scores(spark, data_dir), "doc_id", "predicted")
    )
    rows = [
        row
        for row in read_rows(data_dir, "documents", "doc_id", "text")
        if predictions[row[0]]
    ]
    rows = [(doc_id, text) for doc_id, _, _, text in brute_force.repeated_lines(rows)]
    clusters = brute_force.near_duplicates(rows, 5, 80)
    rows = [
        row
        for row, (doc_id, _, canonical_id) in zip(rows, clusters)
        if doc_id == canonical_id
    ]
    leaks = brute_force.leaks(
        rows, read_rows(data_dir, "benchmark", "item_id", "text"), 10
    )
    rows = [row for row, (_, _, n_hit, _) in zip(rows, leaks) if not n_hit]

    corpus_pipeline.main([data_dir, output_path := str(tmp_path / "tokens")])
    result = found(
        spark.read.parquet(output_path), "doc_id", "text", "n_chars", "round_trip"
    )
    assert result == sort_by_repr(
        (doc_id, text, len(text), True) for doc_id, text in rows
    )
    assert len(predictions) / 2 < len(result) < sum(predictions.values())


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(
    spark, sample_fleet, odd_corpus, name, stage
):
    docs_df = documents(spark, odd_corpus[-25:]).selectExpr(
        "*", "bigint(NULL) AS n_chars"
    )
    result_df = stage(spark, docs_df, sample_fleet())
    assert 0 < len(result_df.collect()) <= 25
    assert name == "sentencepiece" or result_df.dtypes == docs_df.dtypes
    assert stage(spark, docs_df.limit(0), sample_fleet()).collect() == []
