"""Shuffle-free token encoding and decoding for DataFrames.

Null text encodes to null token ids and vice versa; empty text encodes to an empty list. Texts
are never truncated, and control pieces are neither added nor recognised. Rows are processed
independently, so null ids and duplicate rows need no special handling. Empty input returns no
rows, and other columns pass through.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.llm.support.arrays import (
    counts_to_offsets,
    to_binary_array,
    to_list_array,
    utf8_bytes,
)
from tallyfleet.llm.support.slices import with_arrow_columns
from tallyfleet.llm.tokenizer.model import BLANK, BYTE, CONTROL, UNKNOWN, PieceModel
from tallyfleet.llm.tokenizer.normaliser import normalise
from tallyfleet.llm.tokenizer.transducer import PieceTransducer

# A lattice of this many words still fits in the CPU cache.
WORDS_PER_LATTICE = 2**14
# Each task caches the token ids of the first words it sees, up to this size.
CACHE_BYTES = 4 * 2**20
NO_CHARACTER = b"\xff"
ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize `text`, adding `token_ids` and the token count `n_tokens`."""
    codec = Codec(model)

    def encode_batch(texts: pa.Array) -> list:
        ids = codec.encode(texts)
        return [ids, ids.value_lengths()]

    return _with_columns_from_text(
        docs, encode_batch, "token_ids array<int>, n_tokens long"
    )


def count_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add only `n_tokens`, avoiding the cost of building the token id arrays."""
    codec = Codec(model)
    return _with_columns_from_text(
        docs, lambda texts: [codec.count(texts)], "n_tokens long"
    )


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Like `encode`, but also add `lossless`: whether decoding reproduces the original text."""
    codec = Codec(model)

    def round_trip_batch(texts: pa.Array) -> list:
        ids = codec.encode(texts)
        return [ids, ids.value_lengths(), pc.equal(codec.decode(ids), texts)]

    return _with_columns_from_text(
        docs, round_trip_batch, "token_ids array<int>, n_tokens long, lossless boolean"
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `token_ids` into a `text` column.

    Control pieces are dropped, null or out-of-range ids decode as the unknown piece, and each
    invalid UTF-8 byte is replaced with U+FFFD.
    """
    codec = Codec(model)
    ids = F.col("token_ids").cast("array<long>")
    return with_arrow_columns(
        df, ids, lambda id_lists: [codec.decode(id_lists)], "text string"
    )


class Codec:
    """Encodes and decodes Arrow arrays using a model's transducers."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._transducer = PieceTransducer(model)
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        surfaces = [
            _surface_form(piece, piece_type, model)
            for piece, piece_type in zip(model.pieces, model.kinds)
        ]
        strip_leading_space = model.adds_leading_blank or model.squeezes_blanks
        initial_surfaces = [
            (
                surface.removeprefix(b" ")
                if strip_leading_space and piece_type not in (BYTE, UNKNOWN)
                else surface
            )
            for surface, piece_type in zip(surfaces, model.kinds)
        ]
        self._surfaces = pa.array(
            [*surfaces, *initial_surfaces, NO_CHARACTER], pa.large_binary()
        )
        self._is_silent = np.array(
            [not s for s in (initial_surfaces if model.squeezes_blanks else surfaces)]
        )
        self._is_control = np.equal(model.kinds, CONTROL)
        self._is_later_byte = np.array(
            [b"\x80" <= surface <= b"\xbf" for surface in surfaces]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words, offsets = self._words(texts)
        ids = words.dictionary_decode()
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[offsets], texts.is_null()
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        words, offsets = self._words(texts)
        token_offsets = counts_to_offsets(
            words.dictionary.value_lengths().take(words.indices).to_numpy()
        )
        return pc.if_else(texts.is_valid(), np.diff(token_offsets[offsets]), None)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        vocab_size = len(self._model.pieces)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < vocab_size), ids, self._model.kinds.index(UNKNOWN)
        )
        offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        # A multi-byte UTF-8 sequence cannot continue across a control piece.
        after_control = np.flatnonzero(self._is_control[ids[:-1]]) + 1
        invalid_continuations = after_control[self._is_later_byte[ids[after_control]]]
        # Strip the leading space from each text's pieces, up to and including the first non-empty one.
        positions, ends = offsets[:-1], offsets[1:]
        while len(positions):
            positions, ends = positions[positions < ends], ends[positions < ends]
            is_empty = self._is_silent[ids[positions]]
            ids[positions] += vocab_size
            positions = positions[is_empty] + 1
            ends = ends[is_empty]
        ids[invalid_continuations] = 2 * vocab_size
        data, piece_offsets = utf8_bytes(self._surfaces.take(ids))
        texts = _decode_utf8(to_binary_array(data, piece_offsets[offsets]))
        return pc.if_else(id_lists.is_valid(), texts, None)

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return per-word token ids and per-text word offsets, encoding each distinct word once.

        If the model has pieces that span a space, each text is treated as a single word.
        """
        data, offsets = utf8_bytes(normalise(texts, self._model))
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._transducer.parts_at_blanks:
            is_boundary[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        num_cached = len(self._known_words)
        dict_encoded = pa.concat_arrays(
            [self._known_words, to_binary_array(data, boundaries)]
        ).dictionary_encode()
        new_words = dict_encoded.dictionary[num_cached:].cast(pa.string())
        batches = (
            new_words.slice(start, WORDS_PER_LATTICE)
            for start in range(0, len(new_words), WORDS_PER_LATTICE)
        )
        ids = pa.concat_arrays(
            [self._known_ids, *map(self._transducer.transduce, batches)]
        )
        if ids.nbytes <= CACHE_BYTES:
            self._known_words, self._known_ids = dict_encoded.dictionary, ids
        words = pa.DictionaryArray.from_arrays(dict_encoded.indices[num_cached:], ids)
        return words, boundaries.searchsorted(offsets)


def _with_columns_from_text(docs: DataFrame, compute_columns, ddl: str) -> DataFrame:
    return with_arrow_columns(docs, F.col("text").cast("string"), compute_columns, ddl)


def _surface_form(piece: str, piece_type: int, model: PieceModel) -> bytes:
    if piece_type == BYTE:
        return bytes([int(piece[1:-1], 16)])
    return (
        {CONTROL: "", UNKNOWN: model.unknown_text}
        .get(piece_type, piece.replace(BLANK, " "))
        .encode()
    )


def _decode_utf8(values: pa.Array) -> pa.Array:
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        texts = (value.decode(errors="surrogateescape") for value in values.to_pylist())
        return pa.array([ESCAPED_BYTE.sub("�", text) for text in texts], pa.string())
