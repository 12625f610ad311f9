"""Test the quality classifier and the n-gram language model."""

import random

import numpy as np
import pytest

from dewline.llm import queries
from dewline.llm.language_model import compute_backoff_scores
from dewline.llm.quality import fit_quality, score_quality
from tests.llm import brute_force
from tests.llm.corpora import documents, found, sort_by_repr, random_words
from tests.samples import make_df


def labels(spark, rows):
    return make_df(spark, "doc_id long, quality int", rows).selectExpr(
        "*", "'extra' AS text"
    )


def test_classifier_predicts_held_out_labels(spark, sample_fleet):
    data_dir = sample_fleet("sf0.01")
    scores_df = queries.quality_scores(spark, data_dir).where("held_out")
    labeled_pdf = scores_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert (
        len(labeled_pdf) > 50
        and (labeled_pdf.predicted == labeled_pdf.quality).mean() >= 0.95
    )
    positives, negatives = (
        labeled_pdf.score[labeled_pdf.quality == label].to_numpy() for label in (1, 0)
    )
    assert (positives[:, None] > negatives).mean() >= 0.98


def test_classifier_learns_from_capped_sample_with_noisy_labels(session, odd_corpus):
    rng = random.Random(5)
    texts = [(" " if n % 2 else "!! ").join(random_words(rng, 40)) for n in range(200)]
    rows = list(enumerate(texts, 5000))
    clean_labels = [(doc_id, doc_id % 2) for doc_id, _ in rows[:150]]
    noisy_labels = [
        (None, 1),
        (5000, 0),
        (5001, 0),
        (5002, None),
        (5003, 7),
        (9999, 1),
        (2000, 1),
    ]
    docs_df = documents(session, rows + odd_corpus)
    model = fit_quality(
        docs_df, labels(session, clean_labels + noisy_labels), max_fit_rows=60
    )

    scores = found(score_quality(docs_df, model), "text", "score")
    assert len(scores) == len(rows + odd_corpus) and all(
        0 <= score <= 1 for _, score in scores
    )
    score_by_text = dict(scores)
    assert (
        len(score_by_text) == len(set(scores))
        and score_by_text[None] == score_by_text[""]
    )
    assert [score_by_text[text] > 0.5 for text in texts[150:]] == [False, True] * 25


@pytest.mark.parametrize(
    ("known", "expected"), [([], 1 / 2), ([(1, 1)], 2 / 3), ([(1, 0)], 1 / 3)]
)
def test_falls_back_to_smoothed_prior_with_too_few_labels(spark, known, expected):
    docs_df = documents(spark, [(1, "one text"), (2, None)])
    model = fit_quality(docs_df, labels(spark, known))
    assert np.allclose(found(score_quality(docs_df, model), "score"), expected)
    assert score_quality(documents(spark, []), model).collect() == []


def test_falls_back_to_uniform_prior_with_empty_training_sample(spark):
    docs_df = documents(spark, [(1, "one text"), (2, None)])
    model = fit_quality(docs_df, labels(spark, [(1, 1), (2, 0)]), max_fit_ngrams=0)
    assert found(score_quality(docs_df, model), "score") == [(0.5,), (0.5,)]


def assert_scores(scores_df, expected):
    actual = found(scores_df, "doc_id", "n_words", "round(log10_score, 5) + 0D")
    assert actual == sort_by_repr(
        (doc_id, len(brute_force.split_on_whitespace(text)), round(score, 5) + 0.0)
        for doc_id, text, score in expected
    )


def test_backoff_scores_use_leave_one_out_counts(session, odd_corpus):
    counts = brute_force.ngram_counts((text for _, text in odd_corpus), 3)

    def score(text):
        doc_counts = brute_force.ngram_counts([text], 3)
        return brute_force.backoff_score(
            text, lambda ngram: counts[ngram] - doc_counts[ngram], 3, 0.4
        )

    scores_df = compute_backoff_scores(documents(session, odd_corpus))
    assert_scores(
        scores_df, [(doc_id, text, score(text)) for doc_id, text in odd_corpus]
    )


def test_backoff_scores_use_reference_corpus_counts(cramped, odd_corpus):
    corpus = odd_corpus[::2]
    held_out = odd_corpus[1::2]
    get_count = brute_force.ngram_counts((text for _, text in corpus), 4).__getitem__
    scores_df = compute_backoff_scores(
        documents(cramped, held_out), documents(cramped, corpus), 4, 0.5
    )
    assert_scores(
        scores_df,
        [
            (n, text, brute_force.backoff_score(text, get_count, 4, 0.5))
            for n, text in held_out
        ],
    )


def test_all_words_are_unknown_without_reference_counts(spark):
    scores_df = compute_backoff_scores(
        documents(spark, [(1, "alone"), (2, None)]), order=1
    )
    assert found(scores_df, "n_unknown", "round(perplexity, 9)") == [
        (0, None),
        (1, 2.5),
    ]
    assert compute_backoff_scores(documents(spark, []), order=1).collect() == []
