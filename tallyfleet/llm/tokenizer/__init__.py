"""SentencePiece encoding and decoding with a weighted finite-state transducer."""

from tallyfleet.llm.tokenizer.columns import count_tokens, decode, encode, round_trip
from tallyfleet.llm.tokenizer.model import PieceModel, default_model_path, load_model

__all__ = [
    "PieceModel",
    "count_tokens",
    "decode",
    "default_model_path",
    "encode",
    "load_model",
    "round_trip",
]
