"""Vectorised NumPy operations on Arrow string arrays that avoid per-word Python overhead."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers with well-distributed bits: the golden ratio and the two SplitMix64 constants.
HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within its run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(counts)[run_indices],
    )


def differs_from_previous(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row in each run of equal rows."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions in any of the half-open ranges."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.subtract.at(deltas, ends, np.int32(1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and their offsets."""
    joined = utf8_bytes(texts)[0].tobytes().decode()
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), counts_to_offsets(
        lengths
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(
    values, offsets: np.ndarray, null_mask: pa.Array | None = None
) -> pa.Array:
    """Build an Arrow list array from the slices of `values` between consecutive offsets."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def window_hashes(
    values: np.ndarray, starts: np.ndarray, width: int, seed: int = 0
) -> np.ndarray:
    """Return a 64-bit hash of the `width` values at each start. Seeds 0 to 2 are independent."""
    hashes = np.full(len(starts), HASH_MULTIPLIERS[seed - 1])
    for offset in range(width):
        hashes ^= values[offset:][starts]
        _mix_hashes(hashes, seed)
    return hashes


class Words:
    """A batch of texts split on ASCII whitespace only, with words indexed across the batch.

    `data` holds each text's bytes followed by `PADDING` spaces. `text_bounds`, `starts` and `ends`
    are byte offsets into it. Text `i` contains the words in `[bounds[i], bounds[i + 1])`.
    """

    PADDING = 8

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        texts = texts.cast(pa.string()).fill_null("")
        padded = pc.binary_join_element_wise(texts, "", " " * self.PADDING)
        self.data, self.text_bounds = utf8_bytes(padded)
        is_word_byte = (self.data != 32) & (self.data - np.uint8(9) > 4)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(boundaries, self.text_bounds) // 2
        self.counts = np.diff(self.bounds)
        self.hashes = self._hash_words()

    def _hash_words(self) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        block_counts = (self.ends - self.starts + 7) >> 3
        word_indices, block_indices = expand_runs(block_counts)
        starts = self.starts[word_indices] + 8 * block_indices
        remaining_bytes = self.ends[word_indices] - starts
        block_hashes = _mix_hashes(
            uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)], 0
        )
        block_hashes = _mix_hashes(
            _mix_hashes(block_hashes + remaining_bytes.view(np.uint64), 1), 2
        )
        return np.add.reduceat(block_hashes, counts_to_offsets(block_counts)[:-1])


def _mix_hashes(hashes: np.ndarray, seed: int) -> np.ndarray:
    hashes *= HASH_MULTIPLIERS[seed]
    hashes ^= hashes >> np.uint64(31)
    return hashes
