"""A Patricia trie: a radix trie over byte strings with branch nodes only where keys diverge."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np


@dataclass(slots=True)
class _Terminal:
    key: bytes
    value: Any


@dataclass(slots=True)
class _Branch:
    """A node whose keys share a `depth`-byte prefix. Children are indexed by the next byte (empty at end of key)."""

    depth: int
    children: dict[bytes, _Branch | _Terminal]

    def edge(self, key: bytes) -> bytes:
        return key[self.depth : self.depth + 1]


def _common_prefix_length(left: bytes, right: bytes) -> int:
    min_length = min(len(left), len(right))
    mismatches = (
        np.frombuffer(left, np.uint8)[:min_length]
        != np.frombuffer(right, np.uint8)[:min_length]
    )
    return int(np.append(mismatches, True).argmax())


class PatriciaTrie:
    """Maps byte strings to values. A lookup tests one byte per branch and then compares one whole key."""

    def __init__(self) -> None:
        self._root = _Branch(0, {})
        self.n_bytes = 0

    def setdefault(self, key: bytes, value: Any) -> Any:
        """Return the value for `key`, inserting `value` first if the key is missing."""
        depth, nearest = 0, self._nearest(key)
        if nearest is not None:
            if nearest.key == key:
                return nearest.value
            depth = _common_prefix_length(key, nearest.key)

        parent = self._root
        while (
            isinstance(child := parent.children.get(parent.edge(key)), _Branch)
            and child.depth <= depth
        ):
            parent = child
        if parent.depth < depth:
            branch = _Branch(depth, {nearest.key[depth : depth + 1]: child})
            parent.children[parent.edge(key)] = branch
            parent = branch
        parent.children[parent.edge(key)] = _Terminal(key, value)
        self.n_bytes += len(key)
        return value

    def drain(self) -> Iterator[tuple[bytes, Any]]:
        """Empty the trie one subtree at a time, yielding (key, value) pairs in ascending key order."""
        stack, self._root, self.n_bytes = [self._root], _Branch(0, {}), 0
        while stack:
            node = stack.pop()
            if isinstance(node, _Terminal):
                yield node.key, node.value
            else:
                stack.extend(
                    node.children[edge] for edge in sorted(node.children, reverse=True)
                )

    def _nearest(self, key: bytes) -> _Terminal | None:
        """Return a terminal node sharing the longest prefix with `key`, or None if the trie is empty."""
        node = self._root
        while isinstance(node, _Branch):
            node = node.children.get(node.edge(key)) or next(
                iter(node.children.values()), None
            )
        return node
