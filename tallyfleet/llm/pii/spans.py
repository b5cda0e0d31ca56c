"""Scan text for validated PII (base spans) and possible PII (candidate spans).

Offsets are in code points, and end offsets are exclusive. All scans run in linear time.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE_KINDS = ("email", "ip", "card", "phone")
EMAIL_LOCAL_PART_CHARACTERS = ascii_letters + digits + "._%+-"
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]++)+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Patterns for other possible PII, by kind. They must be valid in both RE2 and Python's `re`.
# If a pattern has a capture group, that group defines the span.
CANDIDATE_PATTERNS = {
    "mailbox": r"\b[\w.+-]{1,64}(?:@| ?[\[(]at[\])] ?)[\w-]{1,63}"
    r"(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63}){1,6}",
    "device": r"\b(?:[0-9A-Fa-f]{1,4}::?){3,7}[0-9A-Fa-f]{1,4}\b|\b\d{1,3}(?:\.\d{1,3}){3}\b",
    "account": r"\b\d(?:[ -]?\d){8,18}\b|\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?\b",
    "telephone": r"(?:\(\d{2,4}\) ?|\b\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}\b",
    "secret": r"(?i:password|passwd|secret|token|key)[\"']? ?[=:] ?[\"']?([\w+/.~-]{6,})",
    "key": r"\b(?:(?:AKIA|ASIA)[A-Z0-9]{16}|(?:gh[pousr]_|sk[_-]|xox[bp]-)[\w-]{20,})",
    "birthdate": r"\b(?:\d\d?[./]\d\d?[./](?:19|20)\d\d|(?:19|20)\d\d-\d\d-\d\d)\b",
    "address": r"\b\d{1,5}(?: [A-Z][a-z]{1,20}){2,3}\b",
    "name": r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,20}(?: [A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,20}){1,3}",
}
KINDS = (*BASE_KINDS, *CANDIDATE_PATTERNS)


class Span(NamedTuple):
    kind: str
    start: int
    end: int

    def lies_in(self, mask: bytearray) -> bool:
        """Return whether the span is fully covered by a mask from `coverage_mask`."""
        return 0 not in mask[self.start : self.end]


class ScanResult(NamedTuple):
    """The base and candidate spans found in one text of a batch."""

    row: int
    text: str
    base: list[Span]
    candidates: list[Span]


def scan(texts: pa.Array) -> Iterator[ScanResult]:
    """Yield results for texts that may contain PII. An RE2 prefilter lets Python skip the rest."""
    patterns = {"base": "[0-9@]", **CANDIDATE_PATTERNS}
    has_match = {
        kind: pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
        for kind, pattern in patterns.items()
    }
    for row in np.flatnonzero(np.logical_or.reduce(list(has_match.values()))):
        text = texts[row].as_py()
        base_spans = find_base_spans(text) if has_match["base"][row] else []
        # A number adjacent to a base span only matches separately once that span is masked.
        text_variants = [text, _mask_spans(text, base_spans)] if base_spans else [text]
        candidates = {
            Span(kind, *match.span(match.lastindex or 0))
            for kind, pattern in CANDIDATE_PATTERNS.items()
            if has_match[kind][row]
            for variant in text_variants
            for match in re.finditer(pattern, variant, re.ASCII)
        }
        yield ScanResult(row, text, base_spans, sorted(candidates))


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost email, IP, card and phone matches that pass each kind's validation."""
    detectors = (
        ("ip", IP, _is_ip),
        ("card", CARD, _is_card),
        ("phone", PHONE, _is_phone),
    )
    return list(_find_email_addresses(text)) + [
        Span(kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def coverage_mask(text: str, spans: list[Span]) -> bytearray:
    """Return a per-character mask that is 1 inside any of the spans and 0 elsewhere."""
    mask = bytearray(len(text))
    for _, start, end in spans:
        mask[start:end] = b"\1" * (end - start)
    return mask


def _mask_spans(text: str, spans: list[Span]) -> str:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return (
        (code_points * ~np.frombuffer(coverage_mask(text, spans), bool))
        .tobytes()
        .decode("utf-32-le")
    )


def _find_email_addresses(text: str) -> Iterator[Span]:
    """Yield email spans by matching the domain and scanning left; a forward search is quadratic."""
    min_start = 0
    for domain in EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(EMAIL_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    reversed_digits = [int(char) for char in reversed(found) if char in digits]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 12 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= sum(map(str.isdigit, found)) <= 15
