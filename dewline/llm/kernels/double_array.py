"""A double-array trie of byte strings.

Based on Aoe, "An Efficient Digital Search Algorithm by Using a Double-Array Structure" (1989).
"""

from collections.abc import Mapping
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np


class Trie(NamedTuple):
    """Byte ``b`` transitions from ``node`` to ``t = base[node] + b`` if ``check[t] == node``."""

    base: np.ndarray
    check: np.ndarray
    values: np.ndarray
    """The value of the key that ends at each node, or -1 for non-terminal nodes."""


def build_trie(values: Mapping[bytes, int]) -> Trie:
    """Build a trie from non-empty keys with non-negative values. The root is node 0."""
    occupied = bytearray(b"\1" * 256 + bytes(256))
    bases, parents, terminal_values = {}, {}, {}
    stack = [(0, 0, sorted(values))]
    while stack:
        node, depth, keys = stack.pop()
        if keys and len(keys[0]) == depth:
            terminal_values[node], keys = values[keys[0]], keys[1:]
        branches = {
            byte: list(group) for byte, group in groupby(keys, itemgetter(depth))
        }
        if branches:
            bases[node] = _allocate_base(occupied, list(branches))
        for byte, group in branches.items():
            parents[bases[node] + byte] = node
            stack.append((bases[node] + byte, depth + 1, group))

    def to_dense_array(entries: dict[int, int], default: int) -> np.ndarray:
        array = np.full(len(occupied), default, np.int32)
        array[list(entries)] = list(entries.values())
        return array

    return Trie(
        to_dense_array(bases, 0),
        to_dense_array(parents, -1),
        to_dense_array(terminal_values, -1),
    )


def find_prefix_matches(
    trie: Trie, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find all keys that are a prefix of one of the given ranges of ``data``.

    Returns the range index, end position and value of each match. Requires at least one range,
    and all ranges must be non-empty.
    """
    range_ids = np.arange(len(starts))
    nodes = np.zeros(len(starts), np.int64)
    ends = starts
    matches = []
    while len(range_ids):
        children = np.add(trie.base[nodes], data[ends], dtype=np.int64)
        (valid,) = (trie.check[children] == nodes).nonzero()
        range_ids = range_ids[valid]
        nodes = children[valid]
        ends = ends[valid] + 1
        values = trie.values[nodes]
        (terminal,) = (values >= 0).nonzero()
        matches.append((range_ids[terminal], ends[terminal], values[terminal]))
        (in_bounds,) = (ends < limits[range_ids]).nonzero()
        range_ids = range_ids[in_bounds]
        nodes = nodes[in_bounds]
        ends = ends[in_bounds]
    return tuple(map(np.concatenate, zip(*matches)))


def _allocate_base(occupied: bytearray, labels: list[int]) -> int:
    """Find the first base with a free slot for each of the sorted labels, and reserve the slots."""
    free_slot = occupied.find(0)
    while True:
        base = free_slot - labels[0]
        occupied.extend(bytes(max(0, free_slot + 257 - len(occupied))))
        if not any(occupied[base + label] for label in labels):
            break
        free_slot = occupied.find(0, free_slot + 1)
    for label in labels:
        occupied[base + label] = 1
    return base
