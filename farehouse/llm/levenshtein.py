"""Fuzzy word lookup using the Levenshtein automata of all terms, intersected with their trie."""

from collections.abc import Sequence
from dataclasses import dataclass, field

MAX_EDITS = 2

# Maximum number of prefixes across all cached states before the cache is cleared and rebuilt.
_MAX_CACHE_ENTRIES = 2**19


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance, which is lower for short terms to avoid false positives."""
    return 0 if len(term) < 5 else 1 if len(term) < 8 else MAX_EDITS


@dataclass(eq=False, slots=True)
class _Node:
    """A trie node. `budget` is the largest edit distance allowed by any term with this prefix."""

    children: dict[str, "_Node"] = field(default_factory=dict)
    budget: int = 0
    term: int | None = None


@dataclass(eq=False, slots=True)
class _State:
    """An automaton state: the prefixes within budget of the input so far, with their edit distances."""

    distances: dict[_Node, int]
    nearest: tuple[int, int] | None
    after: dict[str, "_State"] = field(default_factory=dict)


class FuzzyLexicon:
    """A deterministic automaton for fuzzy word matching, with lazily built states.

    Once its states are cached, a lookup takes one transition per character regardless of lexicon
    size. It stops early when no term can match.
    """

    def __init__(self, terms: Sequence[str], max_edits: int = MAX_EDITS) -> None:
        self._terms, self._root = terms, _Node()
        for term_id, term in enumerate(terms):
            path = [self._root]
            for character in term:
                path.append(path[-1].children.setdefault(character, _Node()))
            path[-1].term = term_id
            for node in path:
                node.budget = max(node.budget, min(allowed_edits(term), max_edits))
        self._dead = _State({}, None)
        self._restart()

    def nearest(self, word: str) -> tuple[int, int] | None:
        """Return (edit distance, term index) of the best match, or None. Ties go to the first term."""
        state = self._start
        for character in word:
            state = state.after.get(character) or self._extend(state, character)
            if state is self._dead:
                break
        return state.nearest

    def _restart(self) -> None:
        self._entries = 0
        self._start = self._state([(self._root, 0)])

    def _extend(self, state: _State, character: str) -> _State:
        frontier = []
        for node, edits in state.distances.items():
            if character in node.children:
                frontier.append((node.children[character], edits))
            if edits < node.budget:
                frontier += [
                    (target, edits + 1) for target in (node, *node.children.values())
                ]
        state.after[character] = next_state = self._state(frontier)
        self._entries += 1 + len(next_state.distances)
        if self._entries > _MAX_CACHE_ENTRIES:
            self._restart()
        return next_state

    def _state(self, frontier: list[tuple[_Node, int]]) -> _State:
        """Build a state from `frontier` and its epsilon closure (the nodes reachable by deletions)."""
        distances: dict[_Node, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < distances.get(node, node.budget + 1):
                distances[node] = edits
                if edits < node.budget:
                    frontier += [(child, edits + 1) for child in node.children.values()]
        matches = (
            (edits, node.term)
            for node, edits in distances.items()
            if node.term is not None and edits <= allowed_edits(self._terms[node.term])
        )
        return (
            _State(distances, min(matches, default=None)) if distances else self._dead
        )
