"""Vectorised word shingling for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfleet.llm.support.arrays import (
    Words,
    counts_to_offsets,
    differs_from_previous,
    expand_runs,
    window_hashes,
)

SHINGLE_BYTES = 8


class ShingleSets:
    """Distinct word shingles of each ASCII-lowercased text, stored as sorted 64-bit hashes.

    A text shorter than `shingle_size` words forms a single shingle. A text without words has none.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, shingle_size: int):
        words = Words(pc.ascii_lower(texts))
        window_sizes = np.minimum(words.counts, shingle_size)
        shingle_counts = np.where(window_sizes > 0, words.counts - window_sizes + 1, 0)
        doc_indices, positions = expand_runs(shingle_counts)
        starts = words.bounds[doc_indices] + positions
        offsets = counts_to_offsets(shingle_counts)
        hashes = window_hashes(
            np.pad(words.hashes, (0, shingle_size)), starts, shingle_size
        )
        for num_words in range(1, shingle_size):
            short_doc_offsets = offsets[:-1][window_sizes == num_words]
            hashes[short_doc_offsets] = window_hashes(
                words.hashes, starts[short_doc_offsets], num_words
            )
        for doc_hashes in np.split(hashes, offsets[1:-1]):
            doc_hashes.sort()
        is_first_occurrence = differs_from_previous(doc_indices, hashes)
        self.hashes = hashes[is_first_occurrence]
        self.owners = doc_indices[is_first_occurrence]
        self.bounds = np.searchsorted(self.owners, np.arange(len(texts) + 1))
        self.sizes = np.diff(self.bounds)

    def span(self, doc_index: int) -> slice:
        """Return the slice of `hashes` that holds the given document's shingles."""
        return slice(self.bounds[doc_index], self.bounds[doc_index + 1])
