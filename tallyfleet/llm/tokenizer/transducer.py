"""Weighted finite-state transducer that maps normalised characters to piece ids.

Pieces are stored in a trie whose final states emit an id and return to the root. An
out-of-vocabulary character takes a fallback arc, which emits its bytes. Composing the transducer
with a text gives a lattice of all segmentations. The encoding is the shortest path in the
tropical semiring, i.e. the path with the lowest total weight.

In a unigram model, a piece's weight is its negative log probability. BPE scores are merge ranks
and cannot be meaningfully summed. However, a sequence of pieces is the BPE encoding if and only
if every adjacent pair is the result of merging that pair's characters. The state therefore
tracks the previous piece, and a junction that fails this check gets infinite weight.

In a unigram model, a user-defined piece gets a bonus instead of a weight. In a BPE model it is
never merged, so all arcs that overlap its leftmost-longest matches are pruned from the lattice.
"""

from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyfleet.llm.support.arrays import (
    counts_to_offsets,
    code_points,
    range_mask,
    to_list_array,
)
from tallyfleet.llm.tokenizer.junctions import NO_PIECE, Junctions
from tallyfleet.llm.tokenizer.model import (
    BLANK,
    BYTE,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)

CHARACTER_BITS = 21
# End-of-text sentinel. It is not a valid code point, so no piece can span it.
END = 2**CHARACTER_BITS - 1
# Added to the maximum piece weight to get the weight of an unknown character.
UNKNOWN_PENALTY = 10.0
# Bonus for each byte of a user-defined piece after the first.
USER_DEFINED_BONUS = 0.1
MIN_ARCS_PER_STEP = 64
ARCS_PER_LIST = 2**20

# Arc start positions and labels, grouped by arc length: one character, two, and so on.
Lattice = list[tuple[np.ndarray, np.ndarray]]


class _BestPaths(NamedTuple):
    """The weight and last arc of the best path up to and including each character."""

    weights: np.ndarray
    last_labels: np.ndarray
    last_starts: np.ndarray


class PieceTransducer:
    """A compiled vocabulary. Labels are piece ids, or vocabulary size + code point if unknown."""

    def __init__(self, model: PieceModel):
        self._model, self._size = model, len(model.pieces)
        labels = _spellings(model, NORMAL)
        user_labels = _spellings(model, USER_DEFINED)
        transitions, final_labels = {}, {}
        for piece_text, label in (labels | user_labels).items():
            state = 0
            for character in piece_text:
                key = state << CHARACTER_BITS | ord(character)
                state = transitions.setdefault(key, len(transitions) + 1)
            final_labels[state] = label
        self._transitions = pd.Index(list(transitions), np.int64)
        self._outputs = np.full(len(transitions) + 1, -1, np.int32)
        self._outputs[list(final_labels)] = list(final_labels.values())
        unknown_weight = UNKNOWN_PENALTY - min(
            model.scores[label] for label in labels.values()
        )
        weights = np.append(-np.array(model.scores), unknown_weight)
        for piece, label in model.pieces_of(USER_DEFINED).items():
            weights[label] = -USER_DEFINED_BONUS * (len(piece.encode()) - 1)
        self._unmerged = list(user_labels.values()) if model.is_bpe else []
        self._weights = np.ones_like(weights) if model.is_bpe else weights
        self._byte_ids = np.zeros(256, np.int32)
        for label in np.flatnonzero(np.equal(model.kinds, BYTE)):
            self._byte_ids[int(model.pieces[label][1:-1], 16)] = label
        self._junctions = Junctions(labels, model.scores) if model.is_bpe else None
        self.parts_at_blanks = not any(" " in piece.lstrip(" ") for piece in labels)

    def transduce(self, texts: pa.Array) -> pa.ListArray:
        """Encode normalised texts as piece ids, advancing the batch one character per step."""
        characters, bounds = code_points(texts)
        symbols = np.insert(characters.astype(np.int32), bounds[1:], END)
        lattice = self._compose(symbols)
        if self._unmerged:
            lattice = _force_arcs(lattice, self._unmerged, len(symbols))
        return self._spell_out(self._shortest_path(lattice, len(symbols)))

    def _compose(self, symbols: np.ndarray) -> Lattice:
        """Build the lattice of all segmentations of the symbols."""
        lattice = []
        starts = np.arange(len(symbols))
        states = np.int64(0)
        while len(starts) or not lattice:
            keys = states << CHARACTER_BITS | symbols[len(lattice) :][starts]
            states = self._transitions.get_indexer(keys) + 1
            labels = self._outputs[states]
            if not lattice:
                labels = np.where(labels < 0, self._size + symbols, labels)
            accepted = np.flatnonzero(labels >= 0)
            active = np.flatnonzero(states)
            lattice.append((starts[accepted], labels[accepted]))
            starts, states = starts[active], states[active]
        return lattice

    def _shortest_path(self, lattice: Lattice, length: int) -> np.ndarray:
        """Return the labels on the shortest path, solving disconnected sections as one batch."""
        positions = np.arange(length)
        furthest_ends = positions.copy()
        for arc_length, (starts, _) in enumerate(lattice, 1):
            furthest_ends[starts] = starts + arc_length
        section_ends = np.flatnonzero(
            np.maximum.accumulate(furthest_ends) == positions + 1
        )
        section_lengths = np.diff(section_ends, prepend=-1)
        depths = positions - np.repeat(
            section_ends + 1 - section_lengths, section_lengths
        )
        depths = depths.astype(np.min_scalar_type(section_lengths.max(initial=0)))

        starts, labels = map(np.concatenate, zip(*lattice))
        ends = np.concatenate(
            [arc_starts + offset for offset, (arc_starts, _) in enumerate(lattice)]
        )
        arc_depths = depths[starts]
        arcs_by_depth = arc_depths.argsort(kind="stable")
        cursor = 0
        paths = _BestPaths(
            np.full(len(positions), np.inf), *np.zeros((2, len(positions)), np.int64)
        )
        for depth, count in enumerate(np.bincount(arc_depths)):
            if depth and count < MIN_ARCS_PER_STEP:
                break
            arcs = arcs_by_depth[cursor : cursor + count]
            cursor = cursor + count
            self._extend_together(
                paths, starts[arcs], labels[arcs], ends[arcs], depth == 0
            )
        for batch_start in range(cursor, len(arcs_by_depth), ARCS_PER_LIST):
            arcs = arcs_by_depth[batch_start : batch_start + ARCS_PER_LIST]
            self._extend_in_turn(paths, starts[arcs], labels[arcs], ends[arcs])

        on_path = np.zeros(len(positions), bool)
        end = section_ends
        while len(end):
            on_path[end] = True
            start = paths.last_starts[end]
            end = start[depths[start] > 0] - 1
        return paths.last_labels[on_path]

    def _extend_together(
        self, paths: _BestPaths, starts, labels, ends, is_initial: bool
    ) -> None:
        """Relax arcs in one vectorised step. They have equal depth, so they never share an end."""
        totals = self._weights.take(labels, mode="clip")
        if not is_initial:
            totals += paths.weights[starts - 1]
        if self._junctions:
            previous_labels = NO_PIECE if is_initial else paths.last_labels[starts - 1]
            totals = np.where(
                self._junctions.allowed(previous_labels, labels), totals, np.inf
            )
        improved = np.flatnonzero(totals < paths.weights[ends])
        for best, candidate in zip(paths, (totals, labels, starts)):
            best[ends[improved]] = candidate[improved]

    def _extend_in_turn(self, paths: _BestPaths, starts, labels, ends) -> None:
        """Relax arcs sequentially, which is much faster when only a few long sections remain."""
        weights, last_labels, last_starts = map(memoryview, paths)
        is_allowed = self._junctions and cache(self._junctions.allows)
        arc_weights = self._weights.take(labels, mode="clip")
        for start, label, end, weight in zip(
            *map(memoryview, (starts, labels, ends, arc_weights))
        ):
            total = weights[start - 1] + weight
            if total < weights[end] and (
                not is_allowed or is_allowed(last_labels[start - 1], label)
            ):
                weights[end], last_labels[end], last_starts[end] = total, label, start

    def _spell_out(self, labels: np.ndarray) -> pa.ListArray:
        """Expand fallback labels into byte pieces, or collapse each run into the unknown piece."""
        characters = labels - self._size
        is_end = characters == END
        is_unknown = (characters >= 0) & ~is_end
        counts = (~is_end).astype(np.int64)
        if self._model.byte_fallback:
            unknown_chars = np.where(
                characters[is_unknown] == 32, ord(BLANK), characters[is_unknown]
            )
            counts[is_unknown] = 1 + np.searchsorted(
                [0x80, 0x800, 0x10000], unknown_chars, side="right"
            )
            encoded = unknown_chars.astype("<u4").tobytes().decode("utf-32-le").encode()
            fallback = self._byte_ids[np.frombuffer(encoded, np.uint8)]
        else:
            counts[1:][is_unknown[1:] & is_unknown[:-1]] = 0
            fallback = self._model.kinds.index(UNKNOWN)
        ids = np.repeat(labels.astype(np.int32), counts)
        ids[np.repeat(is_unknown, counts)] = fallback
        return to_list_array(ids, np.append(0, counts_to_offsets(counts)[1:][is_end]))


def _spellings(model: PieceModel, kind: int) -> dict[str, int]:
    """Map normalised piece text to ids, skipping pieces with a literal space, which never match."""
    pieces = model.pieces_of(kind).items()
    return {
        piece.replace(BLANK, " "): label for piece, label in pieces if " " not in piece
    }


def _force_arcs(lattice: Lattice, forced_labels: list[int], length: int) -> Lattice:
    """Select the leftmost-longest arcs with `forced_labels` and prune all overlapping arcs."""
    match_lengths = np.zeros(length, np.int64)
    for arc_length, (starts, labels) in enumerate(lattice, 1):
        match_lengths[starts[np.isin(labels, forced_labels)]] = arc_length
    previous_end = 0
    for start in np.flatnonzero(match_lengths).tolist():
        if start < previous_end:
            match_lengths[start] = 0
        else:
            previous_end = start + match_lengths[start]
    match_starts = np.flatnonzero(match_lengths)
    covered_before = counts_to_offsets(
        range_mask(match_starts, match_starts + match_lengths[match_starts], length)
    )
    pruned = []
    for arc_length, (starts, labels) in enumerate(lattice, 1):
        keep_mask = (match_lengths[starts] == arc_length) | (
            covered_before[starts + arc_length] == covered_before[starts]
        )
        pruned.append((starts[keep_mask], labels[keep_mask]))
    return pruned
