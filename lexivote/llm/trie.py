"""A double-array trie (Aoe, 1989) with vectorised matching from every position of a text."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np

_N_LABELS = 256


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie where byte ``b`` leads from node ``n`` to ``base[n] + b`` if ``check`` is ``n`` there.

    The root is node 0. ``values`` is -1 at non-terminal nodes.
    """

    base: np.ndarray
    check: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, mapping: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build the trie, placing each node's children at the first offset where they all fit."""
        base, check, values = {}, {}, {}
        occupied = bytearray(3 * _N_LABELS)
        first_free = _N_LABELS
        stack = [(0, 0, sorted(mapping))] if mapping else []
        while stack:
            node, depth, subtree_keys = stack.pop()
            if len(subtree_keys[0]) == depth:
                values[node] = mapping[subtree_keys.pop(0)]
            branches = {
                label: list(group)
                for label, group in groupby(subtree_keys, itemgetter(depth))
            }
            if not branches:
                continue
            slot = first_free = occupied.find(0, first_free)
            min_label = min(branches)
            while any(occupied[slot - min_label + label] for label in branches):
                slot = occupied.find(0, slot + 1)
            occupied.extend(bytes(max(slot + 2 * _N_LABELS + 1 - len(occupied), 0)))
            base[node] = slot - min_label
            for label, group in branches.items():
                child = base[node] + label
                occupied[child], check[child] = 1, node
                stack.append((child, depth + 1, group))

        def to_dense(entries: dict[int, int], fill_value: int) -> np.ndarray:
            return np.array(
                [entries.get(slot, fill_value) for slot in range(len(occupied))],
                np.int32,
            )

        return cls(to_dense(base, 0), to_dense(check, -1), to_dense(values, -1))

    def find_all(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and value of every match within a segment, shortest first."""
        ends = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        can_extend = np.ones(len(data) + 1, bool)
        can_extend[offsets] = False
        matches = [(ends[:0], ends[:0], nodes[:0])]
        while len(ends):
            children = self.base[nodes] + data[ends]
            valid = np.flatnonzero(self.check[children] == nodes)
            nodes, ends = children[valid], ends[valid] + 1
            values = self.values[nodes]
            terminal = np.flatnonzero(values >= 0)
            matches.append(
                (ends[terminal] - len(matches), ends[terminal], values[terminal])
            )
            active = np.flatnonzero(can_extend[ends])
            nodes, ends = nodes[active], ends[active]
        return tuple(map(np.concatenate, zip(*matches)))
