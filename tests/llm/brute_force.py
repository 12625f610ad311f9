"""Brute-force reference implementations of the corpus operators in pure Python."""

import math
import re
from collections import Counter
from itertools import combinations, groupby

WHITESPACE = " \t\n\x0b\x0c\r"


def lower(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def windows(symbols, length):
    return [
        tuple(symbols[start : start + length])
        for start in range(len(symbols) - length + 1)
    ]


def rank(doc_id):
    return math.inf if doc_id is None else doc_id


def spans(positions):
    """Merge consecutive positions into half-open spans."""
    runs = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [
        {"start": run[0][1], "end": run[-1][1] + 1}
        for run in (list(run) for _, run in runs)
    ]


def repeated_lines(rows, min_documents=2):
    def normalize(line):
        return lower(line.strip(WHITESPACE))

    doc_ranks_by_line = {}
    for doc_id, text in rows:
        for line in set(map(normalize, (text or "").split("\n"))):
            doc_ranks_by_line.setdefault(line, []).append(rank(doc_id))
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10
            or len(doc_ranks_by_line[normalize(line)]) < min_documents
            or min(doc_ranks_by_line[normalize(line)]) == rank(doc_id)
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def repeated_bytes(rows, length):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        data, removed = (text or "").encode(), set()
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed.update(range(start, start + length))
            seen.add(data[start : start + length])
        cleaned_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        )
        yield doc_id, len(data), len(removed), spans(removed), cleaned_bytes


def repeated_words(rows, length):
    counts = Counter(
        ngram
        for _, text in rows
        for ngram in windows(split_on_whitespace(text), length)
    )
    for doc_id, text in rows:
        words, removed = split_on_whitespace(text), set()
        for start, ngram in enumerate(windows(words, length)):
            if counts[ngram] > 1:
                removed.update(range(start, start + length))
        cleaned_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), len(removed), spans(removed), cleaned_text


def leaks(rows, benchmark_items, length):
    ngram_index = {}
    for item_id, text in benchmark_items:
        words = normalized_words(text)
        for ngram in windows(words, min(length, len(words))) if words else []:
            ngram_index.setdefault(ngram, set()).add(item_id)
    for doc_id, text in rows:
        words, matches = normalized_words(text), {}
        for size in set(map(len, ngram_index)):
            for start, ngram in enumerate(windows(words, size)):
                for item_id in ngram_index.get(ngram, ()):
                    matches.setdefault(item_id, set()).update(
                        range(start, start + size)
                    )
        leak_spans = [
            {**span, "item_id": item}
            for item, positions in matches.items()
            for span in spans(positions)
        ]
        leak_spans.sort(
            key=lambda leak: (leak["start"], leak["end"], leak["item_id"] or 0)
        )
        yield doc_id, len(words), len(set().union(*matches.values())), leak_spans


def near_duplicates(rows, length, percent):
    word_lists = [split_on_whitespace(lower(text)) for _, text in rows]
    shingle_sets = [
        set(windows(words, min(length, len(words)))) - {()} for words in word_lists
    ]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingles, doc_label in zip(rows, shingle_sets, labels):
        members = [row[0] for row, label in zip(rows, labels) if label == doc_label]
        yield doc_id, len(shingles), min(members, key=rank)


def ngram_counts(texts, order):
    counts = Counter()
    for text in texts:
        words = split_on_whitespace(lower(text))
        counts[()] += len(words)
        counts.update(
            ngram for length in range(1, order + 1) for ngram in windows(words, length)
        )
    return counts


def backoff_score(text, get_count, order, backoff):
    def score(ngram):
        if not ngram:
            return 1 / max(get_count(()), 1)
        return (
            get_count(ngram) / get_count(ngram[:-1])
            if get_count(ngram)
            else backoff * score(ngram[1:])
        )

    words = tuple(split_on_whitespace(lower(text)))
    ends = range(1, len(words) + 1)
    return sum(math.log10(score(words[max(end - order, 0) : end])) for end in ends)


def best_segmentation(text, scores, unknown_score):
    """Return the Viterbi segmentation of a text into keys of ``scores`` and unknown characters."""
    best = {0: (0.0, None)}
    for start in range(len(text)):
        for end in range(start + 1, min(start + 20, len(text)) + 1):
            score = scores.get(
                text[start:end], unknown_score if end == start + 1 else -math.inf
            )
            if best[start][0] + score > best.get(end, [-math.inf])[0]:
                best[end] = best[start][0] + score, start
    pieces, end = [], len(text)
    while end:
        pieces.append(text[best[end][1] : end])
        end = best[end][1]
    return pieces[::-1]
