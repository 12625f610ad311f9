"""Test the four deduplication operators against brute-force references on an edge-case corpus."""

import random

import pytest
from pyspark.sql import functions as F

from dewline.llm import fragments
from dewline.llm.blocks import Blocks
from dewline.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from dewline.llm.line_dedup import (
    drop_indexed_lines,
    index_lines,
    remove_repeated_lines,
)
from dewline.llm.substring_dedup import remove_repeated_words
from dewline.llm.suffix_dedup import bytes_of, remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    found,
    sort_by_repr,
    random_words,
)

LINE_COLUMNS = "doc_id", "n_lines", "n_dropped", "text"
GROUP_COLUMNS = "doc_id", "n_shingles", "component_id"


def test_line_dedup_keeps_shared_line_only_in_first_document(session, odd_corpus):
    cleaned = remove_repeated_lines(documents(session, odd_corpus))
    assert found(cleaned, *LINE_COLUMNS) == sort_by_repr(
        brute_force.repeated_lines(odd_corpus)
    )
    assert {"line", "row", "cleaned", "dotted.name"} < set(cleaned.columns)


def test_line_dedup_keeps_lines_below_min_documents(spark, odd_corpus):
    docs = documents(spark, odd_corpus)
    cleaned = drop_indexed_lines(docs, index_lines(docs), min_documents=3)
    assert found(cleaned, *LINE_COLUMNS) == sort_by_repr(
        brute_force.repeated_lines(odd_corpus, 3)
    )


def test_byte_dedup_removes_later_occurrences_of_long_substrings(session, odd_corpus):
    cleaned = remove_repeated_bytes(documents(session, odd_corpus))
    assert found(cleaned, "*") == sort_by_repr(
        brute_force.repeated_bytes(odd_corpus, 100)
    )


def test_word_dedup_removes_all_occurrences_of_long_repeats(session, odd_corpus):
    cleaned = remove_repeated_words(documents(session, odd_corpus))
    assert found(cleaned, "*") == sort_by_repr(
        brute_force.repeated_words(odd_corpus, 35)
    )


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (remove_repeated_bytes, brute_force.repeated_bytes),
        (remove_repeated_words, brute_force.repeated_words),
    ],
)
def test_min_length_matches_do_not_cross_document_boundaries(
    cramped, operator, expected
):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices("abcdefghé  ", k=rng.randrange(12))))
        for n in range(90, 0, -1)
    ]
    assert found(operator(documents(cramped, rows), 2), "*") == sort_by_repr(
        expected(rows, 2)
    )


def test_phrase_in_every_document_does_not_skew_shards(spark):
    rng = random.Random(2)
    phrase = random_words(rng, 16)
    rows = [
        (n, " ".join(random_words(rng, 20) + phrase + random_words(rng, 20)))
        for n in range(400)
    ]
    window_config = fragments.WindowConfig(bytes_of, window=100, shard_symbols=3000)
    candidates = fragments.find_candidate_fragments(
        Blocks.of(documents(spark, rows)), window_config
    )

    def compute_shard_size(shard):
        return {"size": [sum(len(text) for text in shard["text"].to_pylist())]}

    sizes = fragments.map_shards(
        candidates, window_config, compute_shard_size, "size long"
    )
    assert sizes.agg(F.max("size")).first()[0] <= 2 * window_config.shard_symbols


def test_near_duplicate_groups_match_all_pairs_comparison(session, odd_corpus):
    groups = near_duplicate_groups(documents(session, odd_corpus))
    assert found(groups, *GROUP_COLUMNS) == sort_by_repr(
        brute_force.near_duplicates(odd_corpus, 5, 80)
    )


@pytest.mark.parametrize(
    ("boundary", "percent"), [(None, 80), (0, 80), (12, 60), (1000, 51)]
)
def test_finds_all_near_duplicates_for_any_set_size_boundary(spark, boundary, percent):
    rng = random.Random(percent)
    texts = []
    for _ in range(60):
        words = random_words(rng, rng.randint(1, 30), vocabulary=40)
        for _ in range(rng.randint(1, 6)):
            texts.append(" ".join(words))
            words = apply_random_edits(rng, words, rng.randint(1, 3)) or words
    rows = list(enumerate(rng.sample(texts, len(texts))))
    groups = near_duplicate_groups(documents(spark, rows), 1, percent, boundary)
    assert found(groups, *GROUP_COLUMNS) == sort_by_repr(
        brute_force.near_duplicates(rows, 1, percent)
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(spark):
    nine_words = "a b c d e f g h i"
    other_text = "q r s t u v w x y"
    rows = [
        (None, nine_words),
        (7, nine_words.upper()),
        (5, nine_words[:-2]),
        (5, nine_words[:-2]),
    ]
    rows += [
        (8, other_text),
        (9, other_text[:-4]),
        (1, None),
        (2, None),
        (None, "alone"),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert found(deduplicated, "doc_id", "text") == sort_by_repr(rows[3:])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
@pytest.mark.parametrize(
    "operator",
    [
        remove_repeated_lines,
        remove_repeated_bytes,
        remove_repeated_words,
        near_duplicate_groups,
    ],
)
def test_empty_corpus_preserves_rows(spark, operator, rows):
    assert found(operator(documents(spark, rows)), "doc_id") == [
        (doc_id,) for doc_id, _ in rows
    ]
