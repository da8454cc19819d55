"""Fuzzy matching of words against a lexicon, based on edit distance."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

# A term with this suffix is a stem, which matches any word that has it as a prefix.
STEM_MARKER = "-"


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for a term or stem. Very short ones must match exactly."""
    return min(len(term.removesuffix(STEM_MARKER)) // 4, 2)


def _closest_term(
    candidates: Iterable[tuple[int, str | None]],
) -> tuple[int, str] | None:
    """Return the smallest (distance, term) within the term's edit limit, skipping missing terms."""
    matches = (
        (dist, term)
        for dist, term in candidates
        if term and dist <= max_edit_distance(term)
    )
    return min(matches, default=None)


@dataclass(eq=False)
class _TrieNode:
    """A trie node. `budget` is the maximum edit distance allowed by any term in its subtree."""

    children: dict[str, _TrieNode] = field(default_factory=dict)
    budget: int = 0
    term: str | None = None
    stem: str | None = None


@dataclass(eq=False)
class _AutomatonState:
    """The trie nodes reachable from the input so far, each with its minimum edit distance."""

    edits: dict[_TrieNode, int]
    stem: tuple[int, str] | None
    nearest: tuple[int, str] | None
    moves: dict[str, _AutomatonState] = field(default_factory=dict)


class TermMatcher:
    """Fuzzy matcher that intersects a Levenshtein automaton with a trie of the terms.

    States are built lazily and cached, so matching costs one lookup per character regardless of
    lexicon size. Most words are rejected after a few characters.
    """

    def __init__(self, terms: Iterable[str]) -> None:
        root = _TrieNode()
        for term in terms:
            path = [root]
            for char in term.removesuffix(STEM_MARKER):
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            for node in path:
                node.budget = max(node.budget, max_edit_distance(term))
            if term.endswith(STEM_MARKER):
                path[-1].stem = term
            else:
                path[-1].term = term
        self._states: dict[frozenset, _AutomatonState] = {}
        self._start = self._state([(root, 0)])

    def _state(self, frontier: list[tuple[_TrieNode, int]]) -> _AutomatonState:
        """Get or create the state for these (node, distance) pairs, expanded over deletions."""
        edits: dict[_TrieNode, int] = {}
        while frontier:
            node, dist = frontier.pop()
            if dist < edits.get(node, node.budget + 1):
                edits[node] = dist
                if dist < node.budget:
                    frontier.extend(
                        (child, dist + 1) for child in node.children.values()
                    )
        key = frozenset(edits.items())
        if key not in self._states:
            stem_match = _closest_term(
                (dist, node.stem) for node, dist in edits.items()
            )
            word_match = _closest_term(
                (dist, node.term) for node, dist in edits.items()
            )
            self._states[key] = _AutomatonState(edits, stem_match, word_match)
        return self._states[key]

    def _move(self, state: _AutomatonState, char: str) -> _AutomatonState:
        """Compute and cache the transition on `char` as an insertion, match or substitution."""
        frontier = []
        for node, dist in state.edits.items():
            frontier.append((node, dist + 1))
            frontier.extend(
                (child, dist + (edge != char)) for edge, child in node.children.items()
            )
        state.moves[char] = self._state(frontier)
        return state.moves[char]

    def match(self, word: str) -> tuple[int, str] | None:
        """Return the closest match as (distance, term), or None. Whole words win ties over stems."""
        state, stem_match = self._start, None
        for char in word:
            state = state.moves.get(char) or self._move(state, char)
            if state.stem and (not stem_match or state.stem[0] < stem_match[0]):
                stem_match = state.stem
            if not state.edits:
                return stem_match
        word_match = state.nearest
        return (
            word_match
            if word_match and (not stem_match or word_match[0] <= stem_match[0])
            else stem_match
        )
