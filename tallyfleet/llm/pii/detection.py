"""Detect and redact PII by applying a span model to each document's full text, without a shuffle.

Null text is treated as empty and has no spans. Rows are processed independently, so null ids and
duplicates need no special handling. Empty input produces no rows, and other columns pass through.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.llm.pii.labelers import extract_mentions
from tallyfleet.llm.pii.spans import KINDS, ScanResult, Span, scan
from tallyfleet.llm.pii.training import SpanModel
from tallyfleet.llm.support.rows import text_or_empty, temp_column_name
from tallyfleet.llm.support.slices import with_arrow_columns

MIN_PROBABILITY = 0.55


def find_personal_data(
    docs: DataFrame, model: SpanModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Add a `spans` array of (`kind`, `start`, `end`) structs, sorted by start and then by kind.

    Valid email addresses, IP addresses, card numbers and international phone numbers are always
    included and may overlap. The classifier adds spans of other kinds not fully covered by these.
    """

    def detect_batch(texts: pa.Array) -> list:
        spans_by_row = [[]] * len(texts)
        for scan_result, spans in _detect(texts, model, min_probability):
            spans_by_row[scan_result.row] = spans
        return [spans_by_row]

    schema = "spans array<struct<kind: string, start: long, end: long>>"
    return with_arrow_columns(docs, text_or_empty(), detect_batch, schema)


def redact(
    docs: DataFrame, model: SpanModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and use the first one's placeholder. Other text is unchanged.
    """

    def redact_batch(texts: pa.Array) -> list:
        redacted_texts = [None] * len(texts)
        for scan_result, spans in _detect(texts, model, min_probability):
            redacted_texts[scan_result.row] = _redact_spans(scan_result.text, spans)
        return [redacted_texts]

    redacted_col = temp_column_name()
    docs = with_arrow_columns(
        docs, text_or_empty(), redact_batch, f"{redacted_col} string"
    )
    return docs.withColumn("text", F.coalesce(redacted_col, "text")).drop(redacted_col)


def _detect(
    texts: pa.Array, model: SpanModel, min_probability: float
) -> Iterator[tuple[ScanResult, list[Span]]]:
    for scan_result in scan(texts):
        spans = scan_result.base + [
            span
            for span, mention in zip(
                scan_result.candidates, extract_mentions(scan_result)
            )
            if not mention.in_base_span
            and model.probability(mention) >= min_probability
        ]
        if spans:
            yield scan_result, sorted(
                spans, key=lambda span: (span.start, KINDS.index(span.kind))
            )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
