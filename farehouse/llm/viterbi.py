"""Segment a character stream into vocabulary pieces with a sliding-window Viterbi search."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import pairwise

# The best path to a boundary as (score, last piece). The piece's length is the backpointer.
Path = tuple[float, str]

# Number of state transitions and piece-pair checks to cache before the cache is cleared.
_MAX_CACHE_SIZE = 2**19

# SentencePiece scores an out-of-vocabulary character this far below the rarest piece.
_UNKNOWN_PENALTY = 10.0


@dataclass(slots=True)
class _Piece:
    """A vocabulary piece, its start offset in the window, and its cached predecessor checks."""

    text: str
    score: float
    start: int
    may_follow: dict[str, bool] = field(default_factory=dict)


@dataclass(slots=True)
class _Tail:
    """An automaton state: the longest suffix that is a piece prefix, and the pieces ending here."""

    text: str
    pieces: list[_Piece]
    after: dict[str, "_Tail"] = field(default_factory=dict)


class StreamingViterbi(ABC):
    """A decoder that tracks the best path per boundary and emits pieces once they are final."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._longest = max(map(len, scores), default=1)
        self._beginnings = {
            piece[: end + 1] for piece in scores for end in range(len(piece))
        }
        self._tails = {"": _Tail("", [])}
        self._remembered = 0

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces on the best path. An out-of-vocabulary character is its own piece.

        A later piece can only start within the current state's suffix, which is no longer than the
        longest piece. Once the paths to all those boundaries converge on an earlier boundary,
        everything before it is emitted and removed from the window.
        """
        window = [(0.0, "")]
        state = self._tails[""]
        next_check = self._longest
        for character in characters:
            state = state.after.get(character) or self._step(state, character)
            window.append(self._best_path(window, state.pieces))
            if len(window) > next_check:
                convergence_point = _find_convergence_point(window, len(state.text) + 1)
                yield from _backtrack(window, convergence_point)
                del window[:convergence_point]
                next_check = max(self._longest, 2 * len(window))
        yield from _backtrack(window, len(window) - 1)

    @abstractmethod
    def _best_path(self, window: list[Path], pieces: list[_Piece]) -> Path:
        """Return the best path to the next boundary, given pieces ending there (longest first)."""

    def _step(self, state: _Tail, character: str) -> _Tail:
        self._make_room()
        return state.after.setdefault(character, self._tail_of(state.text + character))

    def _tail_of(self, text: str) -> _Tail:
        while len(text) > 1 and text not in self._beginnings:
            text = text[1:]
        if text not in self._tails:
            piece = _Piece(
                text, self._scores.get(text, self._unknown_score), -len(text)
            )
            exact_matches = [piece] if text in self._scores or len(text) == 1 else []
            self._tails[text] = _Tail(
                text, exact_matches + self._tail_of(text[1:]).pieces
            )
        return self._tails[text]

    def _make_room(self) -> None:
        self._remembered += 1
        if self._remembered % _MAX_CACHE_SIZE == 0:
            for state in self._tails.values():
                state.after.clear()
            self._tails = {"": _Tail("", [])}


class UnigramViterbi(StreamingViterbi):
    """A decoder for unigram models that maximises the sum of piece scores."""

    def _best_path(self, window: list[Path], pieces: list[_Piece]) -> Path:
        paths = ((window[piece.start][0] + piece.score, piece.text) for piece in pieces)
        return max(paths, key=lambda path: path[0])


class PairViterbi(StreamingViterbi):
    """A decoder for byte-pair encoding (BPE), whose scores are merge priorities and not additive.

    A segmentation is the BPE of its text if and only if every pair of adjacent pieces is the BPE
    of their concatenation. Each transition is therefore either valid or invalid, and exactly one
    path reaches each boundary.
    """

    def _best_path(self, window: list[Path], pieces: list[_Piece]) -> Path:
        for piece in pieces:
            previous = window[piece.start][1]
            is_valid = piece.start == -1 or piece.may_follow.get(previous)
            if is_valid or (is_valid is None and self._judge(previous, piece)):
                break
        return 0.0, piece.text

    def _judge(self, previous: str, piece: _Piece) -> bool:
        self._make_room()
        symbols = list(previous + piece.text)
        while merges := [
            (-self._scores[left + right], index)
            for index, (left, right) in enumerate(pairwise(symbols))
            if left + right in self._scores
        ]:
            index = min(merges)[1]
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return piece.may_follow.setdefault(previous, symbols[-1] == piece.text)


def _find_convergence_point(window: list[Path], n_active: int) -> int:
    """Return the latest boundary shared by the paths to the last `n_active` boundaries."""
    heads = set(range(len(window) - n_active, len(window)))
    while len(heads) > 1:
        heads.remove(furthest := max(heads))
        heads.add(furthest - len(window[furthest][1]))
    return heads.pop()


def _backtrack(window: list[Path], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(piece := window[boundary][1])
        boundary -= len(piece)
    return pieces[::-1]
