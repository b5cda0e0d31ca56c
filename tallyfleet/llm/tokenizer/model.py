"""Load a SentencePiece model from its protobuf file."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
# The marker that represents a space within a piece.
BLANK = "▁"
DEFAULT_MODEL_FILE = "piece_bpe_32k.model"


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary ordered by token id, with the settings needed for encoding."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    byte_fallback: bool
    unknown_text: str
    character_map: bytes
    adds_leading_blank: bool
    squeezes_blanks: bool

    def pieces_of(self, piece_type: int) -> dict[str, int]:
        """Return a piece-to-id mapping for all pieces of the given type."""
        return {
            self.pieces[piece_id]: piece_id
            for piece_id, kind in enumerate(self.kinds)
            if kind == piece_type
        }


def default_model_path(model_dir: str | None = None) -> str:
    """Return the path of the 32,000-piece model in `model_dir` (default: `$TOKENIZER_DIR`)."""
    model_dir = model_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise ValueError("Name the tokenizers' folder, or set TOKENIZER_DIR.")
    return os.path.join(model_dir, DEFAULT_MODEL_FILE)


def load_model(path: str) -> PieceModel:
    """Load a unigram or BPE model on the driver. It is serialised to executors with the tasks.

    Models that contain unused pieces or treat whitespace as a suffix raise `ValueError`.
    """
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    entries = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == 1
    ]
    trainer_spec, normaliser_spec = (
        dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (2, 3)
    )
    piece_types = [entry.get(3, NORMAL) for entry in entries]
    model_type = trainer_spec.get(3, UNIGRAM)
    whitespace_as_suffix = trainer_spec.get(24, False)
    if (
        model_type not in (UNIGRAM, BPE)
        or whitespace_as_suffix
        or UNUSED in piece_types
    ):
        raise ValueError(f"{path} is no plain unigram or BPE model.")
    return PieceModel(
        pieces=[entry[1].decode() for entry in entries],
        scores=[struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries],
        kinds=piece_types,
        is_bpe=model_type == BPE,
        byte_fallback=bool(trainer_spec.get(35, False)),
        unknown_text=trainer_spec[44].decode() if 44 in trainer_spec else " ⁇ ",
        character_map=normaliser_spec.get(2, b""),
        adds_leading_blank=bool(normaliser_spec.get(3, True)),
        squeezes_blanks=bool(normaliser_spec.get(4, True)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    if message[offset] < 128:
        return message[offset], offset + 1
    high_bits, end = _read_varint(message, offset + 1)
    return message[offset] - 128 + (high_bits << 7), end
