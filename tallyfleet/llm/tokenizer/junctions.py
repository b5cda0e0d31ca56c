"""Determine which pieces can be adjacent in a valid BPE tokenization.

Each piece is produced by a fixed merge history. The merges of two adjacent pieces are applied in
score order, with ties going to the left piece. The pair is valid unless, at some step, a merge
of the two symbols on either side of the boundary takes priority.
"""

import math
from itertools import pairwise

import numpy as np
import pandas as pd

from tallyfleet.llm.support.arrays import HASH_MULTIPLIERS

NO_PIECE = UNTRACED = -1
NO_MERGE = -math.inf
MEMO_BITS = 20


class Junctions:
    """Validates pairs of adjacent labels.

    A label is a piece id, or the vocabulary size plus the code point of an unknown character.
    """

    def __init__(self, vocab: dict[str, int], scores: list[float]):
        self._labels = vocab
        self._scores = scores
        self._size = len(scores)
        self._spellings = {label: piece for piece, label in vocab.items()}
        merges = {
            left << 32 | right: scores[label]
            for piece, label in vocab.items()
            for split in range(1, len(piece))
            if (left := self._label(piece[:split])) != NO_PIECE
            and (right := self._label(piece[split:])) != NO_PIECE
        }
        self._merges = pd.Index(list(merges), np.int64)
        self._merge_scores = np.array([*merges.values(), NO_MERGE])
        # Steps of all merge histories traced so far, and each label's offset into them. Step 0 and
        # the last per-label entry are sentinels for labels with no merge history.
        self._steps = [(NO_PIECE, NO_PIECE, NO_MERGE)]
        self._first_parts, self._last_parts, self._next_scores = map(
            np.array, zip(*self._steps)
        )
        self._rows = np.zeros(self._size + 1, np.int64)
        self._rows[list(self._spellings)] = UNTRACED
        self._comes_about = self._rows == 0
        # Hash-indexed cache of recent pairs, with the result in the low bit. Allocated in the task.
        self._memo = None

    def allowed(self, left: np.ndarray | int, right: np.ndarray) -> np.ndarray:
        """Return whether BPE reproduces each pair from its characters. `left` may be NO_PIECE."""
        if self._memo is None:
            self._memo = np.full(2**MEMO_BITS, np.iinfo(np.int64).min)
        pairs = np.int64(left) << 32 | right
        slots = (
            pairs.view(np.uint64) * HASH_MULTIPLIERS[0] >> np.uint64(64 - MEMO_BITS)
        ).view(np.int64)
        entries = self._memo[slots]
        cache_misses = np.flatnonzero(entries >> 1 != pairs)
        entries[cache_misses] = pairs[cache_misses] << 1 | self._survive(
            pairs[cache_misses]
        )
        self._memo[slots[cache_misses]] = entries[cache_misses]
        return (entries & 1) > 0

    def allows(self, left: int, right: int) -> bool:
        """Scalar version of `allowed` that runs BPE directly on the pair's characters."""
        pieces = [
            self._spellings.get(label) or chr(label - self._size)
            for label in (left, right)
        ]
        return self._history("".join(pieces))[-1][0] == pieces

    def _survive(self, pairs: np.ndarray) -> np.ndarray:
        inverse_indices, pairs = pd.factorize(pairs)
        left, right = pairs >> 32, pairs & 0xFFFFFFFF
        left_rows = np.minimum(left, self._size)
        right_rows = np.minimum(right, self._size)
        self._trace(pd.unique(np.append(left_rows, right_rows)))
        allowed = self._comes_about[right_rows]
        active_pairs = np.arange(len(pairs))
        left_steps = self._rows[left_rows]
        right_steps = self._rows[right_rows]
        while len(active_pairs):
            left_symbol = np.where(
                left >= self._size, left, self._last_parts.take(left_steps)
            )
            right_symbol = np.where(
                right >= self._size, right, self._first_parts.take(right_steps)
            )
            boundary_score = self._merge_scores[
                self._merges.get_indexer(left_symbol << 32 | right_symbol)
            ]
            left_score, right_score = self._next_scores.take([left_steps, right_steps])
            is_boundary_merge = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            allowed[active_pairs[is_boundary_merge]] = False
            left_steps += left_score >= right_score
            right_steps += left_score < right_score
            remaining = np.flatnonzero(
                ~is_boundary_merge & (np.maximum(left_score, right_score) > NO_MERGE)
            )
            state = active_pairs, left, right, left_steps, right_steps
            active_pairs, left, right, left_steps, right_steps = (
                column[remaining] for column in state
            )
        return allowed[inverse_indices]

    def _label(self, piece: str) -> int:
        fallback_label = self._size + ord(piece) if len(piece) == 1 else NO_PIECE
        return self._labels.get(piece, fallback_label)

    def _trace(self, labels: np.ndarray) -> None:
        """Record the first symbol, last symbol and next merge score at each merge history step."""
        for label in labels[self._rows[labels] == UNTRACED].tolist():
            history = self._history(self._spellings[label])
            self._rows[label], self._comes_about[label] = (
                len(self._steps),
                len(history[-1][0]) == 1,
            )
            self._steps += [
                (self._label(symbols[0]), self._label(symbols[-1]), score)
                for symbols, score in history
            ]
        if len(self._steps) > len(self._next_scores):
            new_steps = zip(*self._steps[len(self._next_scores) :])
            tables = map(
                np.append,
                (self._first_parts, self._last_parts, self._next_scores),
                new_steps,
            )
            self._first_parts, self._last_parts, self._next_scores = tables

    def _history(self, text: str) -> list[tuple[list[str], float]]:
        """Run BPE on a short text, returning (symbols, score) before each merge and at the end."""
        symbols, history = list(text), []
        while True:
            candidates = (
                self._labels.get(left + right) for left, right in pairwise(symbols)
            )
            scores = [
                NO_MERGE if label is None else self._scores[label]
                for label in candidates
            ]
            history.append((symbols, max(scores, default=NO_MERGE)))
            if history[-1][1] == NO_MERGE:
                return history
            pos = scores.index(history[-1][1])
            symbols = [
                *symbols[:pos],
                symbols[pos] + symbols[pos + 1],
                *symbols[pos + 2 :],
            ]
