"""Test license scanning and benchmark decontamination. All benchmark items are synthetic."""

import random

import pytest

from dewline.llm.decontamination import find_leaks
from dewline.llm.license_templates import LICENSE_NOTICES, Template
from dewline.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.corpora import documents, found, sort_by_repr, random_words
from tests.samples import make_df

LEAK_COLUMNS = "doc_id", "n_words", "n_hit", "leaks"
NOTICE_WORDS = {
    notice.label: brute_force.normalized_words(notice.text)
    for notice in LICENSE_NOTICES
}


def benchmark(spark, items):
    return make_df(spark, "item_id long, text string", items).selectExpr(
        "*", "1 AS words"
    )


def test_finds_exact_and_fuzzy_license_matches(session):
    mit = NOTICE_WORDS["mit"]
    lgpl = NOTICE_WORDS["lgpl"]
    cases = {
        "Released UNDER\tthe (MIT)-license.": [("mit", 1, 5, 1)],
        "cc by nc_CC BY\x00NC cc by": [("cc-by-nc", 0, 3, 1), ("cc-by-nc", 3, 6, 1)],
        "word " * 30_000
        + "Apache License, Version 2.0": [("apache-2", 30_000, 30_004, 1)],
        "Apache License, Version 1.1; under the MIT licenseé; ÉCC BY NC": [],
        " ".join([*mit[:6], "two", "more", *mit[6:15], *mit[16:]]): [
            ("mit", 0, len(mit) + 1, 1 - 3 / len(mit))
        ],
        " ".join(mit[:14]): [],
        " ".join(mit[14:] + mit[:14]): [],
        " ".join(lgpl): [("lgpl", 0, len(lgpl), 1), ("lgpl", 18, 23, 1)],
        "": [],
        None: [],
    }
    rows = [(doc_id, text) for text in cases for doc_id in (1, 1, None)]
    scanned_df = scan_licenses(documents(session, rows))
    results = scanned_df.select("text", "n_words", "licenses", "words").collect()
    assert len(results) == len(rows)
    for text, n_words, licenses, passthrough in results:
        assert (n_words, passthrough) == (
            len(brute_force.normalized_words(text)),
            "extra",
        )
        assert [
            (hit.label, hit.start, hit.end, hit.score) for hit in licenses
        ] == cases[text]


def edit_distances_by_end(template, words, free_start):
    """Return the edit distance between ``template`` and ``words`` at each end position."""
    row = [0 if free_start else end for end in range(len(words) + 1)]
    for target in template:
        prev_row, row = row, [row[0] + 1]
        for end, word in enumerate(words):
            row.append(
                min(
                    prev_row[end] + (word != target), prev_row[end + 1] + 1, row[-1] + 1
                )
            )
    return row


def test_edit_near_notice_boundary_counts_once(spark):
    # The corrupted notices are synthetic test data.
    mpl = NOTICE_WORDS["mpl-2"]
    cases = [
        ([*mpl[:2], "x", *mpl[3:9], "x", *mpl[10:]], 0, 17, 2),
        (["a", *mpl[:14], "x", *mpl[15:], "b"], 1, 18, 1),
        (["a", *mpl[:2], *mpl[3:14], *mpl[15:], "b"], 1, 16, 2),
        (["a", *mpl[:2], "x", *mpl[2:15], "x", *mpl[15:], "b"], 1, 20, 2),
        (mpl[1:-1], 0, 15, 2),
        ([*mpl[:3] * 40, *mpl[:9], "x", *mpl[10:]], 120, 137, 1),
    ]
    docs_df = documents(spark, [(n, " ".join(case[0])) for n, case in enumerate(cases)])
    results = scan_licenses(docs_df, LICENSE_NOTICES).orderBy("doc_id").collect()
    assert [
        [(hit.start, hit.end, hit.score) for hit in row.licenses] for row in results
    ] == [[(start, end, 1 - edits / 17)] for _, start, end, edits in cases]


@pytest.mark.parametrize("label", ["mpl-2", "apache-2"])
def test_license_scores_use_minimum_substring_edit_distance(spark, label):
    # The corrupted notices are synthetic test data.
    rng = random.Random(6)
    notice = NOTICE_WORDS[label]
    texts = []
    for _ in range(400):
        words = list(notice)
        for _ in range(rng.randint(1, 7)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                ["x", *notice], k=rng.randint(0, 1)
            )
        prefix, suffix = (
            rng.choices(["x", *notice], k=rng.randint(0, 6)) for _ in range(2)
        )
        texts.append([*prefix, *words, *suffix])

    docs_df = documents(spark, [(n, " ".join(words)) for n, words in enumerate(texts)])
    mismatched_ids = []
    for row in scan_licenses(docs_df, [Template(label, " ".join(notice))]).collect():
        words = texts[row.doc_id]
        best_score = 1 - min(
            edit_distances_by_end(notice, words, free_start=True)
        ) / len(notice)
        if [hit.score for hit in row.licenses] != (
            [best_score] if best_score >= 0.8 else []
        ):
            mismatched_ids.append(row.doc_id)
        for hit in row.licenses:
            edits = edit_distances_by_end(
                notice, words[hit.start : hit.end], free_start=False
            )[-1]
            assert hit.score == 1 - edits / len(notice)
    assert not mismatched_ids, f"{len(mismatched_ids)} of {len(texts)} differ"


def test_rejects_template_below_minimum_length(spark):
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(documents(spark, []), [Template("short", "two words")])


def test_leaks_match_brute_force_for_long_and_short_items(session, odd_corpus):
    rng = random.Random(3)
    texts = [
        text.split(" ") for _, text in odd_corpus if text and 200 < len(text) < 2000
    ]
    items = [
        (1, None),
        (2, "?!"),
        (3, "to fro " * 6),
        (4, "AGAIN"),
        (None, "our newsletter"),
    ]
    for item_id, length in enumerate((3, 4, 9, 10, 11, 25, 40, 40), 5):
        words = rng.choice(texts)[-length:]
        if length > 20:
            words[12] = "changed"
        items += [(item_id, ", ".join(words))] * 2
    leaks_df = find_leaks(documents(session, odd_corpus), benchmark(session, items))
    assert found(leaks_df, *LEAK_COLUMNS) == sort_by_repr(
        brute_force.leaks(odd_corpus, items, 10)
    )


def test_winnowing_finds_all_leaks_when_most_hashes_tie(spark):
    rng = random.Random(4)
    rows = [(n, " ".join(random_words(rng, 300, vocabulary=1))) for n in range(30)]
    items = [
        (n, " ".join(random_words(rng, rng.randint(10, 14), vocabulary=1)))
        for n in range(1, 9)
    ]
    leaks_df = find_leaks(documents(spark, rows), benchmark(spark, items))
    assert found(leaks_df, *LEAK_COLUMNS) == sort_by_repr(
        brute_force.leaks(rows, items, 10)
    )


def test_empty_inputs_produce_no_matches(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "some words")])
    assert scan_licenses(empty_df).collect() == []
    assert find_leaks(empty_df, benchmark(spark, [(1, "some words")])).collect() == []
    assert found(find_leaks(single_doc_df, benchmark(spark, [])), *LEAK_COLUMNS) == [
        (1, 2, 0, [])
    ]
