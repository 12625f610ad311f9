"""Score documents with an n-gram language model using stupid backoff.

Based on Brants et al., "Large Language Models in Machine Translation" (2007). The model is fully
distributed: for each order, the n-grams are exploded, aggregated into a hash-partitioned count
table, and joined to that table. Word scores are then summed per document.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.llm.blocks import Blocks
from dewline.llm.counting import (
    build_count_table,
    get_counts_in_key_order,
    explode_keys,
    join_counts,
    count_duplicate_keys,
)
from dewline.llm.kernels.arrays import offsets_to_sequence_ids
from dewline.llm.kernels.hashing import hash_ngrams, split_words
from dewline.llm.staging import materialize_to_parquet
from dewline.sources.scratch import discarding_materialized

_SCORE_SUMS_SCHEMA = "doc_id long, n_words long, n_unknown long, n_without_context long, log10_sum double"


def compute_backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Score each document using n-gram counts from ``corpus`` (default: all other documents).

    Text is split on ASCII whitespace, with A-Z lowercased. A word's score is the count of the
    longest known n-gram ending at it, divided by the count of that n-gram's context, and multiplied
    by ``backoff`` for each longer, unknown n-gram. The empty context's count is the model's total
    word count (at least 1). An unknown word's count is 1. N-grams are identified by 64-bit hashes.

    Returns ``doc_id``, ``n_words``, ``n_unknown``, ``log10_score`` (summed over words) and
    ``perplexity`` for every row. Null and empty texts score 0 with a null perplexity. Each row
    is a separate document, including duplicates and rows with null ids. Other columns are ignored.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")

    with discarding_materialized(docs.sparkSession, keep_last=True):
        blocks = Blocks.of(docs)
        corpus_blocks = None if corpus is None else Blocks.of(corpus)
        # Materialize each order in turn so only one order's shuffle files are on disk at a time.
        count_dfs = [
            materialize_to_parquet(_join_ngram_counts(blocks, corpus_blocks, n))
            for n in range(order, 0, -1)
        ]
        score_block = partial(
            _sum_scores, order=order, backoff=backoff, leave_out=corpus is None
        )
        sums_df = materialize_to_parquet(
            blocks.join(
                reduce(DataFrame.union, count_dfs), score_block, _SCORE_SUMS_SCHEMA
            )
        )
        word_counts_df = (
            sums_df
            if corpus_blocks is None
            else corpus_blocks.map(_count_words, "n_words long")
        )
        total_words = word_counts_df.agg(F.sum("n_words")).first()[0] or 0

    corpus_size_expr = (
        f"{total_words}L - n_words" if corpus is None else f"{total_words}L"
    )
    return sums_df.selectExpr(
        "doc_id",
        "n_words",
        "n_unknown",
        f"log10_sum - n_without_context * log10(greatest({corpus_size_expr}, 1)) AS log10_score",
    ).withColumn("perplexity", F.expr("pow(10, try_divide(-log10_score, n_words))"))


def _join_ngram_counts(
    blocks: Blocks, corpus_blocks: Blocks | None, length: int
) -> DataFrame:
    def extract_keys(documents: pa.Table) -> np.ndarray:
        words = split_words(pc.ascii_lower(documents["text"]))
        return hash_ngrams(words.hashes, words.offsets, length)[0]

    if corpus_blocks is None:
        joined_df = count_duplicate_keys(blocks, extract_keys)
    else:
        n_partitions = max(blocks.count, corpus_blocks.count) // 2 + 1
        count_table = build_count_table(
            explode_keys(corpus_blocks, extract_keys, n_partitions), min_count=1
        )
        joined_df = join_counts(
            explode_keys(blocks, extract_keys, n_partitions), count_table
        )
    return joined_df.withColumn("length", F.lit(length))


def _count_words(_: int, documents: pa.Table) -> dict:
    return {"n_words": [len(split_words(documents["text"]).hashes)]}


def _sum_scores(
    _: int,
    documents: pa.Table,
    joined: pa.Table,
    order: int,
    backoff: float,
    leave_out: bool,
) -> dict:
    """Sum word log scores per document, without normalizing by the empty context's count."""
    words = split_words(pc.ascii_lower(documents["text"]))
    doc_indices = offsets_to_sequence_ids(words.offsets)
    positions = np.arange(len(words.hashes))

    # counts[n, i] is the count of the n-gram ending at word i.
    counts = np.zeros((order + 1, len(positions)), np.int64)
    counts[0] = 1
    for length in range(1, order + 1):
        hashes, _, starts = hash_ngrams(words.hashes, words.offsets, length)
        ngram_ids = np.unique(hashes, return_inverse=True)[1]
        ngram_counts = get_counts_in_key_order(
            joined.filter(pc.equal(joined["length"], length))
        )[ngram_ids]
        if leave_out:
            ngram_doc_keys = ngram_ids * len(documents) + doc_indices[starts]
            _, inverse, in_doc_counts = np.unique(
                ngram_doc_keys, return_inverse=True, return_counts=True
            )
            ngram_counts = np.maximum(ngram_counts - in_doc_counts[inverse], 0)
        counts[length, starts + length - 1] = ngram_counts

    match_lengths = np.count_nonzero(counts[1:], axis=0)
    backoff_steps = (
        np.minimum(positions - words.offsets[doc_indices] + 1, order) - match_lengths
    )
    context_counts = counts[np.maximum(match_lengths - 1, 0), positions - 1]
    ratios = np.maximum(counts[match_lengths, positions], 1) / np.maximum(
        context_counts, 1
    )
    scores = np.log10(ratios) + backoff_steps * np.log10(backoff)
    return {
        "doc_id": documents["doc_id"],
        "n_words": np.diff(words.offsets),
        "n_unknown": np.bincount(
            doc_indices[match_lengths == 0], minlength=len(documents)
        ),
        "n_without_context": np.bincount(
            doc_indices[match_lengths <= 1], minlength=len(documents)
        ),
        "log10_sum": np.bincount(doc_indices, scores, len(documents)),
    }
