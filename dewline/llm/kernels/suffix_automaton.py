"""Generalized suffix automaton construction and matching statistics.

Based on Blumer et al., "Complete Inverted Files for Efficient Text Retrieval and Analysis" (1987).
"""

from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np

from dewline.llm.kernels.arrays import find, lengths_to_offsets


class Automaton(NamedTuple):
    """Suffix automaton that accepts every substring of its sequences, starting from state 0."""

    alphabet: np.ndarray
    """Sorted symbols. Edge labels are indices into this array."""
    edges: np.ndarray
    """Sorted edge keys, encoded as ``state * 2**32 + label``."""
    targets: np.ndarray
    links: np.ndarray
    """Suffix link of each state: the state of its longest suffix with more end positions."""
    lengths: np.ndarray
    """Length of each state's longest string."""
    repeat_lengths: np.ndarray
    """Length of each state's longest suffix that occurs at least twice."""


def build_automaton(
    symbols: np.ndarray, offsets: np.ndarray, counts: np.ndarray
) -> Automaton:
    """Build a suffix automaton from sequences and their occurrence ``counts``."""
    alphabet, labels = np.unique(symbols, return_inverse=True)
    transitions, links, lengths, visited = _extend(labels.tolist(), offsets.tolist())
    links = np.array(links, np.int32)
    lengths = np.array(lengths, np.int32)

    sources = np.repeat(
        np.arange(len(transitions)), np.fromiter(map(len, transitions), np.int64)
    )
    edges = (sources << 32) + np.fromiter(chain.from_iterable(transitions), np.int64)
    targets = np.fromiter(chain.from_iterable(map(dict.values, transitions)), np.int32)
    order = np.argsort(edges)

    # A state's strings occur once per visit and at least once per incoming suffix link.
    min_occurrences = np.bincount(
        visited, np.repeat(counts, np.diff(offsets)), len(transitions)
    )
    min_occurrences += np.bincount(links[1:], minlength=len(transitions))
    repeat_lengths = np.where(
        min_occurrences >= 2, lengths, lengths[np.maximum(links, 0)]
    )
    return Automaton(
        alphabet, edges[order], targets[order], links, lengths, repeat_lengths
    )


def find_longest_repeats(
    automaton: Automaton, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the length of the longest repeat ending at each symbol.

    A repeat is a substring that occurs at least twice in the automaton's sequences.
    ``symbols`` concatenates sequences of the given ``lengths``, which are matched in lockstep.
    """
    labels = find(automaton.alphabet, symbols)
    starts = lengths_to_offsets(lengths)[:-1]
    states, match_lengths = np.zeros((2, len(lengths)), np.int64)
    statistics = np.zeros(len(symbols), np.int64)
    for position in range(lengths.max(initial=0)):
        pending = active = np.flatnonzero(lengths > position)
        while len(pending):
            edge = find(
                automaton.edges,
                (states[pending] << 32) + labels[starts[pending] + position],
            )
            matched = pending[edge >= 0]
            unmatched = pending[edge < 0]
            states[matched] = automaton.targets[edge[edge >= 0]]
            match_lengths[matched] += 1
            pending = unmatched[states[unmatched] > 0]
            states[pending] = automaton.links[states[pending]]
            match_lengths[pending] = automaton.lengths[states[pending]]
        repeat_lengths = automaton.repeat_lengths[states[active]]
        statistics[starts[active] + position] = np.minimum(
            match_lengths[active], repeat_lengths
        )
    return statistics


def _extend(labels: list[int], offsets: list[int]) -> tuple[list, ...]:
    """Build the automaton incrementally, recording the state reached after each label."""
    transitions = [{}]
    links = [-1]
    lengths = [0]
    visited = []

    def get_or_clone_target(state: int, label: int) -> int:
        """Return an edge's target state, cloning it if it also represents longer strings."""
        target = transitions[state][label]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        lengths.append(lengths[state] + 1)
        links.append(links[target])
        links[target] = clone
        while state >= 0 and transitions[state][label] == target:
            transitions[state][label] = clone
            state = links[state]
        return clone

    for start, end in pairwise(offsets):
        last = 0
        for label in labels[start:end]:
            if label in transitions[last]:
                last = get_or_clone_target(last, label)
            else:
                state, last = last, len(transitions)
                transitions.append({})
                lengths.append(lengths[state] + 1)
                links.append(0)
                while state >= 0 and label not in transitions[state]:
                    transitions[state][label] = last
                    state = links[state]
                if state >= 0:
                    links[last] = get_or_clone_target(state, label)
            visited.append(last)
    return transitions, links, lengths, visited
