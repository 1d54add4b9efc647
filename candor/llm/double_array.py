"""A double-array trie of byte strings, with vectorized matching from many text offsets at once."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from itertools import groupby

import numpy as np

_ALPHABET_SIZE = 256
_NONE = -1


class DoubleArrayTrie:
    """A trie where the child of node `n` for byte `b` is `base[n] + b`, provided that `check[base[n] + b] == n`."""

    def __init__(self, values: Mapping[bytes, int]):
        """Build the trie from a mapping. Keys must be non-empty and values non-negative."""
        bases, parents, terminal_values = {}, {}, {}
        occupied = bytearray([1]) + bytes(2 * _ALPHABET_SIZE)
        search_from = _ALPHABET_SIZE
        queue = deque([(0, 0, sorted(values))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                terminal_values[node], keys = values[keys[0]], keys[1:]
            children = [
                (byte, list(child_keys))
                for byte, child_keys in groupby(
                    keys, lambda key, index=depth: key[index]
                )
            ]
            if not children:
                continue
            # A single child takes the first free slot; for multiple children, search only near the end of the array.
            min_byte = children[0][0]
            search_from = occupied.find(0, search_from)
            slot = (
                search_from
                if len(children) == 1
                else max(search_from, len(occupied) - 3 * _ALPHABET_SIZE)
            )
            while any(occupied[slot - min_byte + byte] for byte, _ in children):
                slot = occupied.find(0, slot + 1)
            bases[node] = slot - min_byte
            for byte, child_keys in children:
                child = bases[node] + byte
                occupied[child], parents[child] = 1, node
                queue.append((child, depth + 1, child_keys))
            occupied.extend(
                bytes(max(0, child + 2 * _ALPHABET_SIZE + 1 - len(occupied)))
            )

        self._base, self._check, self._value = (
            np.full(len(occupied), fill, np.int32) for fill in (0, _NONE, _NONE)
        )
        for array, entries in (
            (self._base, bases),
            (self._check, parents),
            (self._value, terminal_values),
        ):
            array[list(entries)] = list(entries.values())

    def occurrences(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Find all keys that begin at one of `starts` and end within its limit. Return three rows: start, stop, value."""
        matches = [np.zeros((3, 0), np.int32)]
        nodes = np.zeros(len(starts), np.int32)
        stops = starts
        while len(nodes):
            children = self._base[nodes] + data[stops]
            stops = stops + 1
            has_child = self._check[children] == nodes
            values = self._value[children]
            is_match = has_child & (values != _NONE)
            matches.append(
                np.stack(
                    [starts[is_match], stops[is_match], values[is_match]],
                    dtype=np.int32,
                )
            )
            is_active = has_child & (stops < limits)
            nodes = children[is_active]
            starts = starts[is_active]
            stops = stops[is_active]
            limits = limits[is_active]
        return np.concatenate(matches, axis=1)
