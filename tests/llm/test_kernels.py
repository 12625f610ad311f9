"""Test executor-side kernels against brute-force references on small random inputs."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dewline.llm.kernels.arrays import lengths_to_offsets, expand_ranges
from dewline.llm.kernels.branch_and_bound import find_top_k_products, to_column_matrix
from dewline.llm.kernels.double_array import build_trie, find_prefix_matches
from dewline.llm.kernels.hashing import split_words
from dewline.llm.kernels.minimizers import split_into_fragments
from dewline.llm.kernels.perfect_hash import build_perfect_hash, lookup_slots
from dewline.llm.kernels.suffix_array import compute_permuted_lcp, build_suffix_array
from dewline.llm.kernels.suffix_automaton import build_automaton, find_longest_repeats
from dewline.llm.kernels.svm import fit_linear_svm, fit_sigmoid, sigmoid
from tests.llm.brute_force import split_on_whitespace, windows

thorough_settings = settings(max_examples=150, deadline=None, database=None)
small_alphabet_lists = st.lists(st.sampled_from([0, 1, 2, 255]), max_size=80)


def flatten_with_offsets(sequences, dtype):
    values = np.array([value for sequence in sequences for value in sequence], dtype)
    return values, lengths_to_offsets(
        np.array([len(sequence) for sequence in sequences])
    )


@thorough_settings
@given(small_alphabet_lists.filter(len), st.integers(1, 4))
def test_suffix_array_and_lcp_match_brute_force(symbols, repeats):
    text = bytes(symbols) * repeats
    data = np.frombuffer(text, np.uint8)
    order = build_suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(order, order[1:])
    ]
    assert compute_permuted_lcp(data, order)[order].tolist() == [0, *lcp]


@thorough_settings
@given(
    st.lists(
        st.tuples(small_alphabet_lists.filter(len), st.integers(1, 2)), min_size=1
    ),
    small_alphabet_lists,
)
def test_suffix_automaton_finds_longest_repeated_suffix(weighted_sequences, prefix):
    sequences, weights = zip(*weighted_sequences)
    counts = Counter()
    for sequence, weight in weighted_sequences:
        for length in range(1, len(sequence) + 1):
            counts.update(windows(sequence, length) * weight)

    queries = [sequences[0], [*prefix, 7, *sequences[-1]]]
    automaton = build_automaton(
        *flatten_with_offsets(sequences, np.uint64), np.array(weights)
    )
    symbols, offsets = flatten_with_offsets(queries, np.uint64)
    assert find_longest_repeats(automaton, symbols, np.diff(offsets)).tolist() == [
        sum(counts[tuple(sequence[start:end])] > 1 for start in range(end))
        for sequence in queries
        for end in range(1, len(sequence) + 1)
    ]


@thorough_settings
@given(st.lists(small_alphabet_lists, min_size=1), st.integers(1, 4), st.integers(0, 5))
def test_fragments_partition_windows_with_consistent_anchors(
    sequences, ngram_size, extra_length
):
    symbols, offsets = flatten_with_offsets(sequences, np.uint8)
    window_size = ngram_size + extra_length
    fragments = split_into_fragments(symbols, offsets, window_size, ngram_size)
    starts = expand_ranges(fragments.starts, fragments.windows)
    expected_starts = expand_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
    )
    assert starts.tolist() == expected_starts.tolist()

    counts = Counter(np.repeat(fragments.anchors, fragments.places).tolist())
    anchors = {}
    for start, anchor in zip(
        starts, np.repeat(fragments.anchors, fragments.windows).tolist()
    ):
        content = symbols[start : start + window_size].tobytes()
        assert content not in anchors or (
            anchors[content] == anchor and counts[anchor] > 1
        )
        anchors[content] = anchor


def test_long_text_anchors_are_independent_of_offset():
    text = np.random.default_rng(0).integers(0, 256, 40_000, np.uint8)
    fragments = split_into_fragments(
        np.tile(text, 2), np.array([0, 40_000, 80_000]), 100, 30
    )
    first, second = np.split(np.repeat(fragments.anchors, fragments.windows), 2)
    assert (first == second).all() and (fragments.places == 1).all()


@thorough_settings
@given(
    st.lists(st.none() | st.text("ab \n\x0b\x00\x1cé"), min_size=1),
    st.sampled_from([1, 9, 40]),
)
def test_word_hashes_are_consistent_and_collision_free(texts, repeats):
    texts = [text and text.replace("a", "a" * repeats) for text in texts]
    words = split_words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_on_whitespace(text)]
    assert np.diff(words.offsets).tolist() == [
        len(split_on_whitespace(text)) for text in texts
    ]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_perfect_hash_is_minimal_and_compact():
    high, low = np.random.default_rng(0).integers(0, 2**64, (2, 50_000), np.uint64)
    high[:1000] = 1
    perfect_hash = build_perfect_hash(high, low)
    assert np.sort(lookup_slots(perfect_hash, high, low)).tolist() == list(
        range(len(high))
    )
    assert 64 * len(perfect_hash.bits) < 3.5 * len(high)
    assert lookup_slots(perfect_hash, low, high).max() < len(high)


@thorough_settings
@given(
    st.sets(small_alphabet_lists.map(lambda key: bytes(key[:4])).filter(len)),
    small_alphabet_lists.filter(len),
)
def test_trie_finds_all_prefix_matches(keys, text):
    values, text = {key: value for value, key in enumerate(keys)}, bytes(text)
    starts = np.arange(len(text))
    limits = np.full(len(text), len(text))
    matches = find_prefix_matches(
        build_trie(values), np.frombuffer(text, np.uint8), starts, limits
    )
    assert sorted(zip(*matches)) == sorted(
        (start, start + len(key), value)
        for start in starts
        for key, value in values.items()
        if text.startswith(key, start)
    )


@thorough_settings
@given(
    st.integers(0, 99),
    st.integers(1, 300),
    st.integers(1, 20),
    st.sampled_from([1, 99, 2**29]),
)
def test_pruned_top_k_products_match_brute_force(seed, count, dimensions, magnitude):
    vectors = np.random.default_rng(seed).integers(
        -magnitude, magnitude + 1, (count, dimensions)
    )
    columns = to_column_matrix(*flatten_with_offsets(vectors, np.int64), dimensions)
    ids = np.arange(count)
    top_k = find_top_k_products(columns[:, :70], ids[:70], columns, ids, 3)
    scores = (vectors[:70] @ vectors.T).tolist()
    assert top_k.T.tolist() == [
        [query, neighbor, query_scores[neighbor]]
        for query, query_scores in enumerate(scores)
        for neighbor in sorted(
            np.delete(ids, query).tolist(), key=lambda i: -query_scores[i]
        )[:3]
    ]


def test_linear_svm_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 5))
    labels = features @ rng.normal(size=5) + rng.normal(size=200) > 0
    weights = fit_linear_svm(
        [(np.arange(5), row) for row in features], labels, 5, cost=0.1
    )

    def objective(candidate):
        margins = np.where(labels, 1, -1) * (features @ candidate)
        return candidate @ candidate / 2 + 0.1 * np.maximum(1 - margins, 0).sum()

    perturbed_weights = weights + rng.normal(scale=0.05, size=(500, 5))
    assert objective(weights) < 1.002 * min(map(objective, perturbed_weights))


def test_fit_sigmoid_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = rng.random(len(margins)) < sigmoid(3 * margins - 1)
    assert np.allclose(fit_sigmoid(margins, labels), (3, -1), atol=0.15)
