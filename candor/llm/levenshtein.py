"""Fuzzy term lookup using the Levenshtein automata of all terms, intersected with a trie of the terms.

An NFA state is a trie node and the number of edits used to reach it. Terms with a common prefix share
NFA states, and a state is pruned as soon as no term below its node allows that many edits.
Sets of NFA states become the states of a DFA, which is built lazily as words are looked up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

MAX_STATES = 100_000

_DEAD, _START = 0, 1


class Match(NamedTuple):
    edits: int
    term: str


class _NfaState(NamedTuple):
    node: int
    edits: int
    # The character that must come next to complete a transposition, if one is in progress.
    awaits: str = ""


class FuzzyLexicon:
    """Terms with per-term edit distance limits, counting insertions, deletions, substitutions and transpositions."""

    def __init__(self, max_edits: Mapping[str, int], max_states: int = MAX_STATES):
        self._max_edits = dict(max_edits)
        self._max_states = max_states
        self._children: list[dict[str, int]] = [{}]
        self._terms: dict[int, str] = {}
        self._tolerance = [max(max_edits.values(), default=0)]
        for term, edits in max_edits.items():
            node = 0
            for char in term:
                node = self._children[node].setdefault(char, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._tolerance.append(0)
                self._tolerance[node] = max(self._tolerance[node], edits)
            self._terms[node] = term
        self._forget_states()

    def match(self, word: str) -> Match | None:
        """Return the closest term within its edit limit of `word`, or None. Ties are broken lexicographically."""
        if len(self._states) > self._max_states:
            self._forget_states()
        state, transitions = _START, self._moves
        for char in word:
            next_state = transitions[state].get(char)
            if next_state is None:
                next_state = transitions[state][char] = self._state_of(
                    self._read(self._states[state], char)
                )
            if next_state == _DEAD:
                return None
            state = next_state
        return self._matches[state]

    def _forget_states(self) -> None:
        self._numbers: dict[frozenset[_NfaState], int] = {}
        self._states: list[frozenset[_NfaState]] = []
        self._moves: list[dict[str, int]] = []
        self._matches: list[Match | None] = []
        self._state_of([])
        self._state_of([_NfaState(0, 0)])

    def _read(self, nfa_states: Iterable[_NfaState], char: str) -> Iterator[_NfaState]:
        for node, edits, awaits in nfa_states:
            if awaits:
                if awaits == char:
                    yield _NfaState(node, edits)
                continue
            yield _NfaState(node, edits + 1)
            for expected, child in self._children[node].items():
                yield _NfaState(child, edits + (expected != char))
                if char in self._children[child]:
                    yield _NfaState(self._children[child][char], edits + 1, expected)

    def _state_of(self, nfa_states: Iterable[_NfaState]) -> int:
        """Return the DFA state ID for the viable NFA states and their epsilon closure (skipped term characters)."""
        min_edits: dict[tuple[int, str], int] = {}
        stack = list(nfa_states)
        while stack:
            node, edits, awaits = stack.pop()
            if edits < min_edits.get((node, awaits), self._tolerance[node] + 1):
                min_edits[node, awaits] = edits
                if not awaits:
                    stack.extend(
                        _NfaState(child, edits + 1)
                        for child in self._children[node].values()
                    )

        state = frozenset(
            _NfaState(node, edits, awaits)
            for (node, awaits), edits in min_edits.items()
        )
        if state not in self._numbers:
            hits = [
                Match(edits, self._terms[idx])
                for idx, edits, awaits in state
                if idx in self._terms and not awaits
            ]
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._moves.append({})
            self._matches.append(
                min(
                    (hit for hit in hits if hit.edits <= self._max_edits[hit.term]),
                    default=None,
                )
            )
        return self._numbers[state]
