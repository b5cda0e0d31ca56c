"""Cross-document substring deduplication using difference-cover anchors.

A difference cover is a small set of residues modulo a period such that any two positions can be
shifted into the set by a common offset smaller than the period. Short anchors are hashed only at
those positions (about a fifth of all), yet any two equal windows still share an aligned anchor.

Each repeated anchor is extended left and right into the candidate windows that could align on
it. All occurrences are extended at once and grouped by 96-bit fingerprint, so a passage found in
a million documents costs a million extensions rather than an all-pairs comparison.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfleet.llm.support.arrays import (
    Words,
    counts_to_offsets,
    range_mask,
    to_binary_array,
    to_list_array,
    differs_from_previous,
    expand_runs,
    window_hashes,
)
from tallyfleet.llm.support.rows import NULL_ID_SENTINEL
from tallyfleet.llm.support.shards import Shards, KeyedAggregate

WINDOW_WORDS = 50
# Perfect difference sets by period: every residue is the difference of two members.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}
RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long,"
    " removed array<struct<first_word: long, n_words: long>>"
)


def remove_repeated_passages(
    docs: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every run of `window_size` words that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, the remaining `text`, `n_words`, `n_removed` and
    the `removed` spans, with zero-based word positions. Words are compared without normalisation,
    and windows are matched against the original input. Removing a word also removes its trailing
    whitespace.

    Null text is treated as empty, texts shorter than a window are unchanged, and long texts are
    processed in full. Rows that share an id are not deduplicated against each other, and null ids
    sort last. Empty input returns no rows. Other columns are ignored.
    """
    if window_size < 1:
        raise ValueError("A window has at least one word.")
    shards = Shards.of_texts(docs)
    anchor_counts = shards.pool(
        lambda shard: _Passages(shard, window_size).anchors, np.add
    )
    min_doc_ids = shards.pool(
        lambda shard, counts: _Passages(shard, window_size).extend(counts)[1],
        np.minimum,
        anchor_counts,
    )
    return shards.apply(
        lambda shard, counts, min_ids: _Passages(shard, window_size).cut(
            counts, min_ids
        ),
        RESULT_SCHEMA,
        anchor_counts,
        min_doc_ids,
    )


def cover_period(window_size: int) -> int:
    """Return the largest period that keeps anchors selective (at least a third of the window)."""
    return max(
        period
        for period in DIFFERENCE_COVERS
        if period == 1 or 3 * period <= 2 * window_size
    )


class _Passages:
    """The texts and anchors of one shard. Positions are shard-wide word indices."""

    def __init__(self, shard: pa.Table, window_size: int):
        self.shard = shard
        self.window = window_size
        self.period = cover_period(window_size)
        self.ids = shard["doc_id"].fill_null(NULL_ID_SENTINEL).to_numpy()
        self.words = Words(shard["text"])
        self.owners, word_offsets = expand_runs(self.words.counts)
        anchor_width = window_size - self.period + 1
        max_offsets = np.where(
            self.words.counts >= window_size, self.words.counts - anchor_width, -1
        )
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])[
            word_offsets % self.period
        ]
        self.anchor_starts = np.flatnonzero(
            in_cover & (word_offsets <= max_offsets[self.owners])
        )
        self.anchors = KeyedAggregate(
            np.add,
            1,
            window_hashes(self.words.hashes, self.anchor_starts, anchor_width),
        )

    def extend(self, anchor_counts: np.ndarray) -> tuple[np.ndarray, KeyedAggregate]:
        """Return the window starts around repeated anchors and each window's minimum doc id."""
        repeated_starts = self.anchor_starts[anchor_counts[self.anchors.places] > 1]
        doc_indices = self.owners[repeated_starts]
        doc_offsets = self.words.bounds
        leftmost = np.maximum(
            repeated_starts - self.period + 1, doc_offsets[doc_indices]
        )
        rightmost = np.minimum(
            repeated_starts, doc_offsets[doc_indices + 1] - self.window
        )
        starts = np.flatnonzero(range_mask(leftmost, rightmost + 1, len(self.owners)))
        hashes = (
            window_hashes(self.words.hashes, starts, self.window, seed)
            for seed in (0, 1)
        )
        return starts, KeyedAggregate(
            np.minimum, self.ids[self.owners[starts]], *hashes
        )

    def cut(self, anchor_counts: np.ndarray, min_doc_ids: np.ndarray) -> list:
        """Remove duplicate windows and return the shard's `RESULT_SCHEMA` columns."""
        starts, windows = self.extend(anchor_counts)
        starts = starts[min_doc_ids[windows.places] < self.ids[self.owners[starts]]]
        removed = np.flatnonzero(
            range_mask(starts, starts + self.window, len(self.owners))
        )
        is_span_start = differs_from_previous(
            removed - np.arange(len(removed)), self.owners[removed]
        )
        span_starts = removed[is_span_start]
        span_lengths = np.diff(np.flatnonzero(is_span_start), append=len(removed))
        spans = pa.StructArray.from_arrays(
            [span_starts - self.words.bounds[self.owners[span_starts]], span_lengths],
            ["first_word", "n_words"],
        )
        return [
            self.shard["doc_id"],
            self._texts_without(span_starts, span_starts + span_lengths),
            self.words.counts,
            np.diff(np.searchsorted(removed, self.words.bounds)),
            to_list_array(spans, np.searchsorted(span_starts, self.words.bounds)),
        ]

    def _texts_without(
        self, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> pa.Array:
        words = self.words
        doc_indices = self.owners[span_starts]
        text_ends = words.text_bounds[1:] - Words.PADDING
        next_word_starts = np.append(words.starts, len(words.data))[span_ends]
        starts = words.starts[span_starts]
        ends = np.minimum(next_word_starts, text_ends[doc_indices])
        sizes = text_ends - words.text_bounds[:-1]
        np.subtract.at(sizes, doc_indices, ends - starts)
        drop_ranges = np.append(starts, text_ends), np.append(
            ends, words.text_bounds[1:]
        )
        return to_binary_array(
            words.data[~range_mask(*drop_ranges, len(words.data))],
            counts_to_offsets(sizes),
        )
