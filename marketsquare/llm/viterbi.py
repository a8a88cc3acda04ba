"""Viterbi segmentation of text into the pieces of a SentencePiece vocabulary.

The best path to a boundary is the best path to one of the few preceding boundaries, plus one piece. The search
therefore only needs a sliding window as long as the longest piece, and a piece can be emitted as soon as the paths
to all boundaries that can still be extended pass through its end.

In a unigram model, a path's score is the sum of its pieces' scores. BPE scores are merge priorities, so summing
them is meaningless. However, a path is the BPE tokenization if and only if every pair of adjacent pieces is the BPE
tokenization of its own text (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). For BPE, each
transition therefore scores either 0 or -inf.
"""

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

NO_PIECE_ID = -1
_MEMO_BITS = 20
_LANES = 1 << 14


class _MemoCache:
    """Bounded memoization cache for a function of two small integers, with scalar and vectorized lookups."""

    def __init__(self, function: Callable[[int, int], int]):
        self._function, self._known = function, {}
        self._keys = np.full(1 << _MEMO_BITS, -1)
        self._values = np.zeros(1 << _MEMO_BITS, np.int32)

    def __call__(self, left: int, right: int) -> int:
        if (value := self._known.get(key := left << 32 | right)) is None:
            if len(self._known) >= 1 << _MEMO_BITS:
                self._known.clear()
            value = self._known[key] = self._function(left, right)
        return value

    def many(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = keys * 0x5851F42D4C957F2D >> 63 - _MEMO_BITS & (1 << _MEMO_BITS) - 1
        values = self._values[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            values[misses] = np.array(
                [self._function(*divmod(key, 1 << 32)) for key in new_keys.tolist()]
            )[inverse]
            self._keys[slots[misses]], self._values[slots[misses]] = (
                keys[misses],
                values[misses],
            )
        return values


@dataclass(slots=True)
class _Boundary:
    """End node of a best path. ``before`` is its backpointer, set to None once the path up to here is committed."""

    position: int
    score: float
    piece: int
    before: "_Boundary | None"


class Segmenter:
    """Viterbi segmenter for ``ids``, a piece-to-ID mapping. Out-of-vocabulary characters map to ``unknown``."""

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Sequence[float],
        unknown: int,
        is_bpe: bool,
    ):
        self.unknown = unknown
        self.window = max(map(len, ids))
        self._ids, self._is_bpe = ids, is_bpe
        self._texts = {piece_id: piece for piece, piece_id in ids.items()}
        self._scores = list(scores)
        self._scores[unknown] = min(scores[piece_id] for piece_id in ids.values()) - 10

        # The matching automaton's state is the longest suffix of the input so far that is a prefix of some piece.
        self._prefixes = sorted(
            {piece[:length] for piece in ids for length in range(len(piece) + 1)}
        )
        self._states = {prefix: state for state, prefix in enumerate(self._prefixes)}
        self._longest = [self._longest_piece(prefix) for prefix in self._prefixes]
        self._lengths = [
            len(self._texts.get(piece_id, "?")) for piece_id in range(len(scores))
        ]
        self._shorter = [
            (
                self._longest_piece(self._texts[piece_id][1:])
                if length > 1
                else NO_PIECE_ID
            )
            for piece_id, length in enumerate(self._lengths)
        ]
        self._arrays = [
            np.array(table)
            for table in (self._longest, self._shorter, self._lengths, self._scores)
        ]
        self._advance, self._may_follow = _MemoCache(self._next_state), _MemoCache(
            self._stays_apart
        )

    def _longest_piece(self, text: str) -> int:
        return next(
            (self._ids[text[i:]] for i in range(len(text)) if text[i:] in self._ids),
            self.unknown,
        )

    def _next_state(self, state: int, code_point: int) -> int:
        text = self._prefixes[state] + chr(code_point)
        while text not in self._states:
            text = text[1:]
        return self._states[text]

    def _stays_apart(self, left_id: int, right_id: int) -> bool:
        """Return whether applying BPE merges to the concatenation of two pieces reproduces exactly those pieces."""
        pieces = [
            self._texts[piece_id]
            for piece_id in (left_id, right_id)
            if piece_id != self.unknown
        ]
        symbols = list("".join(pieces))
        ids = self._ids
        scores = self._scores
        while True:
            pair_ids = map(ids.get, map(str.__add__, symbols, symbols[1:]))
            merges = [
                (-scores[merged_id], i)
                for i, merged_id in enumerate(pair_ids)
                if merged_id is not None
            ]
            if not merges:
                return symbols == pieces
            _, i = min(merges)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]

    def stream(self, code_points: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Segment a text of any length, yielding ``(piece_id, end_position)`` as each piece becomes final."""
        window = deque([_Boundary(0, 0.0, self.unknown, None)], self.window + 1)
        state, next_check = 0, self.window
        for position, code_point in enumerate(code_points, 1):
            state = self._advance(state, code_point)
            best = _Boundary(position, -math.inf, NO_PIECE_ID, None)
            piece_id = self._longest[state]
            while piece_id != NO_PIECE_ID:
                previous = window[-self._lengths[piece_id]]
                if not self._is_bpe:
                    if (score := previous.score + self._scores[piece_id]) > best.score:
                        best = _Boundary(position, score, piece_id, previous)
                elif self._may_follow(previous.piece, piece_id):
                    best = _Boundary(position, 0.0, piece_id, previous)
                    break
                piece_id = self._shorter[piece_id]
            window.append(best)
            if position >= next_check:
                # Only boundaries that start a partially matched piece can still be extended.
                convergence_point = _find_convergence_point(
                    list(window)[-1 - len(self._prefixes[state]) :]
                )
                yield from _commit_path(convergence_point)
                next_check = position + max(
                    self.window, position - convergence_point.position
                )
        yield from _commit_path(window[-1])

    def segment(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Segment concatenated texts, returning the ID of the piece ending at each character, or ``NO_PIECE_ID``.

        Texts that fit in the window need no early commit, so they are processed in vectorized batches.
        """
        piece_ids = np.full(len(code_points), NO_PIECE_ID, np.int32)
        lengths = np.diff(offsets)
        for text_idx in np.flatnonzero(lengths > self.window):
            for piece_id, end in self.stream(
                code_points[offsets[text_idx] : offsets[text_idx + 1]].tolist()
            ):
                piece_ids[offsets[text_idx] + end - 1] = piece_id
        short_indices = np.flatnonzero(lengths <= self.window)
        for batch_start in range(0, len(short_indices), _LANES):
            lanes = short_indices[batch_start : batch_start + _LANES]
            self._segment_side_by_side(
                code_points, offsets[lanes], lengths[lanes], piece_ids
            )
        return piece_ids

    def _segment_side_by_side(
        self,
        code_points: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        out: np.ndarray,
    ) -> None:
        longest, shorter, lengths, scores = self._arrays
        count = len(starts)
        best = np.full((self.window + 1) * count, -np.inf)
        last_ids = np.full((self.window + 1) * count, self.unknown)
        best[:count], states = 0, np.zeros(count, np.int64)
        for position in range(1, sizes.max() + 1):
            lanes = np.flatnonzero(sizes >= position)
            states[lanes] = self._advance.many(
                states[lanes], code_points[starts[lanes] + position - 1]
            )
            current = position * count + lanes
            piece_ids = longest[states[lanes]]
            while len(current):
                previous = current - lengths[piece_ids] * count
                if self._is_bpe:
                    is_better = self._may_follow.many(last_ids[previous], piece_ids) > 0
                else:
                    is_better = (score := best[previous] + scores[piece_ids]) > best[
                        current
                    ]
                    best[current[is_better]] = score[is_better]
                last_ids[current[is_better]] = piece_ids[is_better]
                is_active = (shorter[piece_ids] != NO_PIECE_ID) & ~(
                    is_better & self._is_bpe
                )
                current = current[is_active]
                piece_ids = shorter[piece_ids[is_active]]
        lanes = np.arange(count)
        while len(lanes := lanes[sizes > 0]):
            sizes = sizes[sizes > 0]
            out[starts[lanes] + sizes - 1] = piece_ids = last_ids[sizes * count + lanes]
            sizes = sizes - lengths[piece_ids]


def _find_convergence_point(survivors: list[_Boundary]) -> _Boundary:
    """Return the latest boundary shared by all survivor paths."""
    paths = {boundary.position: boundary for boundary in survivors}
    while len(paths) > 1:
        previous = paths.pop(max(paths)).before
        paths[previous.position] = previous
    return paths.popitem()[1]


def _commit_path(boundary: _Boundary) -> Iterator[tuple[int, int]]:
    """Return the uncommitted pieces on the path to ``boundary`` and clear their backpointers."""
    path = []
    while (previous := boundary.before) is not None:
        path.append((boundary.piece, boundary.position))
        boundary.before, boundary = None, previous
    return reversed(path)
