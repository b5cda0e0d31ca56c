"""PII detection and redaction using a weakly supervised classifier that needs no labelled data."""

from tallyfleet.llm.pii.detection import find_personal_data, redact
from tallyfleet.llm.pii.spans import BASE_KINDS
from tallyfleet.llm.pii.training import SpanModel, learn_span_model

__all__ = [
    "BASE_KINDS",
    "SpanModel",
    "find_personal_data",
    "learn_span_model",
    "redact",
]
