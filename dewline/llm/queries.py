"""Queries that run the corpus operators on a folder of tables. Each takes (spark, folder).

The folder contains ``documents`` and, for some queries, ``labels``, ``benchmark`` or ``embeddings``.
Queries return digests instead of full texts, so two runs are cheap to compare.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from dewline.llm import pieces
from dewline.llm.decontamination import find_leaks
from dewline.llm.jaccard import near_duplicate_groups
from dewline.llm.language_model import compute_backoff_scores
from dewline.llm.license_templates import BASE_PHRASES
from dewline.llm.licenses import scan_licenses
from dewline.llm.line_dedup import remove_repeated_lines
from dewline.llm.quality import QualityModel, fit_quality, score_quality
from dewline.llm.substring_dedup import remove_repeated_words
from dewline.llm.suffix_dedup import remove_repeated_bytes
from dewline.llm.top_k import quantize_vector, top_inner_products
from dewline.operators.joins import estimated_bytes

MIN_QUALITY = 0.3
"""Minimum score to classify a document as high quality. Set low to keep borderline documents."""

_IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"

# Spark's default minimum split size for a scan task.
_MIN_SCAN_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(posixpath.join(folder, f"{table}.parquet"))


def train_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality classifier on the folder's labels, holding out 20% for evaluation."""
    train_labels = read_table(spark, folder, "labels").filter(f"NOT {_IS_HELD_OUT}")
    return fit_quality(_read_documents(spark, folder), train_labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    return score_quality(
        _read_documents(spark, folder), train_quality_model(spark, folder)
    ).selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY}D) AS predicted",
    )


def piece_round_trip(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    vocabulary = pieces.Vocabulary.load(model_file)
    return pieces.round_trip(_read_documents(spark, folder), vocabulary).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "sha2(decoded, 256) AS decoded_sha256",
        "decoded = coalesce(text, '') AS round_trip",
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document stats after keeping each shared line only in its first document."""
    return remove_repeated_lines(_read_documents(spark, folder)).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of base phrase matches."""
    base_matches_expr = (
        f"filter(licenses, found -> found.template < {len(BASE_PHRASES)}) AS base"
    )
    return (
        scan_licenses(_read_documents(spark, folder))
        .selectExpr("*", base_matches_expr)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.start) AS first_word",
            "array_max(base.start) AS last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
            "array_join(sort_array(array_distinct(licenses.label)), ',') AS labels",
            "coalesce(array_max(licenses.score), 0) AS score",
        )
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document stats after deduplicating 100-byte substrings, keeping the first."""
    return remove_repeated_bytes(_read_documents(spark, folder)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contaminated word count and a summary of matched benchmark items."""
    item_ids_expr = "array_compact(CAST(leaks.item_id AS array<string>))"
    return (
        find_leaks(
            _read_documents(spark, folder), read_table(spark, folder, "benchmark")
        )
        .selectExpr("*", f"sort_array(array_distinct({item_ids_expr})) AS items")
        .selectExpr(
            "doc_id",
            "n_words",
            "n_hit",
            "bigint(size(items)) AS n_items",
            "sha2(array_join(items, ','), 256) AS items_sha256",
            "n_hit > 0 AS contaminated",
        )
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document stats after removing all occurrences of repeated 35-word sequences."""
    return remove_repeated_words(_read_documents(spark, folder)).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th embedding, return the top five others by quantized inner product."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantize_vector("embedding").alias("vector"))
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the near-duplicate group of each document."""
    return near_duplicate_groups(_read_documents(spark, folder))


def trigram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram language model built from all other documents."""
    return compute_backoff_scores(_read_documents(spark, folder))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read document ids and texts, repartitioning if the scan is too small to use every core."""
    docs = read_table(spark, folder, "documents")
    texts = docs.select("doc_id", "text")
    parallelism = spark.sparkContext.defaultParallelism
    is_small = estimated_bytes(docs) < parallelism * _MIN_SCAN_BYTES
    return texts.repartition(parallelism, "doc_id") if is_small else texts
