"""Text normalisation, the first tokenizer stage: map raw text to the vocabulary's characters."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfleet.llm.support.arrays import counts_to_offsets, utf8_bytes
from tallyfleet.llm.tokenizer.model import BLANK, USER_DEFINED, PieceModel


def normalise(texts: pa.Array, model: PieceModel) -> pa.Array:
    """Apply the model's character map and whitespace rules. Nulls become empty strings."""
    raw = texts.cast(pa.string()).fill_null("")
    texts = _apply_character_map(raw, model) if model.character_map else raw
    if model.squeezes_blanks:
        texts = pc.ascii_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
    if model.adds_leading_blank:
        texts = pc.binary_join_element_wise(
            pc.if_else(pc.equal(raw, ""), "", " "), texts, ""
        )
    if pc.any(pc.match_substring_regex(texts, BLANK)).as_py():
        texts = pc.replace_substring(texts, BLANK, " ")
    return pc.ascii_rtrim(texts, " ") if model.squeezes_blanks else texts


def _apply_character_map(texts: pa.Array, model: PieceModel) -> pa.Array:
    """Replace leftmost-longest matches using the character map (a trie, then its replacements).

    User-defined pieces take precedence over matches at the same position and are left unchanged.
    """
    character_map = model.character_map
    trie_size = int.from_bytes(character_map[:4], "little")
    units = np.frombuffer(character_map, "<u4", trie_size // 4, 4)
    replacements = character_map[4 + trie_size :]
    data, bounds = utf8_bytes(texts)
    lengths, offsets = _longest_matches(units.astype(np.int64), data, bounds)
    raw, normalised = data.tobytes(), []
    if user_pieces := sorted(
        map(str.encode, model.pieces_of(USER_DEFINED)), key=len, reverse=True
    ):
        user_offsets = dict(
            zip(
                user_pieces,
                len(replacements)
                + counts_to_offsets([len(piece) + 1 for piece in user_pieces]),
            )
        )
        replacements += b"\0".join([*user_pieces, b""])
        user_pattern = re.compile(b"(?=(%b))" % b"|".join(map(re.escape, user_pieces)))
        for text_start, text_end in pairwise(bounds.tolist()):
            for match in user_pattern.finditer(raw, text_start, text_end):
                lengths[match.start()], offsets[match.start()] = (
                    len(match[1]),
                    user_offsets[match[1]],
                )
    starts = np.flatnonzero(lengths)
    starts_per_text = np.split(starts, starts.searchsorted(bounds[1:]))
    for cursor, text_end, match_starts in zip(bounds, bounds[1:], starts_per_text):
        parts = []
        for start, length, offset in zip(
            match_starts.tolist(),
            lengths[match_starts].tolist(),
            offsets[match_starts].tolist(),
        ):
            if start >= cursor:
                parts += (
                    raw[cursor:start],
                    replacements[offset : replacements.index(0, offset)],
                )
                cursor = start + length
        normalised.append(b"".join([*parts, raw[cursor:text_end]]))
    return pa.array(normalised, pa.string())


def _longest_matches(units: np.ndarray, data: np.ndarray, bounds: np.ndarray):
    """Return the length and replacement offset of the longest double-array trie match per byte."""
    bases = (units >> 10) << ((units & 512) >> 6)
    labels = units & 0x800000FF
    is_final = (units & 256) > 0
    lengths, offsets = np.zeros((2, len(data)), np.int32)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[bounds] = True
    starts = np.flatnonzero(data)
    states, length = np.full(len(starts), bases[0]), 0
    while len(starts):
        symbols = data[starts + length]
        arcs = states ^ symbols
        has_transition = (labels[arcs] == symbols) & (symbols > 0)
        starts = starts[has_transition]
        arcs = arcs[has_transition]
        length = length + 1
        states = arcs ^ bases[arcs]
        accepted = is_final[arcs]
        lengths[starts[accepted]] = length
        offsets[starts[accepted]] = units[states[accepted]] & 0x7FFFFFFF
        in_bounds = ~is_boundary[starts + length]
        starts = starts[in_bounds]
        states = states[in_bounds]
    return lengths, offsets
