"""Heuristic labelling functions and classifier features for candidate PII spans."""

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tallyfleet.llm.pii.spans import ScanResult, coverage_mask

YES, ABSTAIN, NO = 1, 0, -1
CONTEXT_CHARACTERS = 40
CONTEXT_WORDS = 3
FEATURE_SLOTS = 2**16
LETTERS = re.compile(r"[^\W\d_]+")

# Common given and family names in English, French, German and Spanish.
GIVEN_NAMES = frozenset(
    """alice ana andreas anna antonio barbara camille carlos carmen charles claire daniel david
    elena elizabeth emily emma françois hans isabel james jane javier jean jennifer jessica john
    josé joseph juan julia jürgen karen klaus laura linda louis lucía manuel maria maría marie mary
    michael michel monika nathalie nicolas patricia paul peter philippe pierre richard robert
    sabine sarah sophie stefan susan thomas ursula william wolfgang""".split()
)
FAMILY_NAMES = frozenset(
    """anderson becker bernard brown davis dubois durand fernández fischer garcia garcía gonzález
    hernández hoffmann jackson johnson jones lefebvre leroy lópez martin martínez meyer miller
    moore moreau müller pérez rodríguez sánchez schmidt schneider smith taylor thompson wagner
    weber williams wilson""".split()
)
# Street name suffixes.
STREET_WORDS = frozenset(
    "ave avenue boulevard court drive lane place rd road st street".split()
)
# Capitalised words that indicate an organisation, a place or a title.
IMPERSONAL_WORDS = frozenset(
    """airport bank city college commons company corporation foundation hospital inc institute
    license ltd museum policy press public school software university version""".split()
)
# Context keywords that typically precede each kind of PII.
CUES = {
    "mailbox": "contact correo courriel email mail mailto",
    "device": "address client device host ip ipv mac",
    "account": "account card carte compte cuenta iban karte konto passport security ssn tarjeta",
    "telephone": "call cell fax mobile phone tel telefon telephone teléfono téléphone",
    "secret": "api passwd password secret token",
    "key": "access api bearer credentials key token",
    "birthdate": "birth birthday born dob geboren nacimiento naissance né née",
    "address": "address adresse dirección home lives resides",
    "name": "dear dr frau herr madame monsieur mr mrs ms name prof señor señora signed",
}
# Context keywords that typically precede a non-personal number or name.
IMPERSONAL_CUES = frozenset(
    "build checksum commit doi invoice isbn issn model order published release sku version".split()
)
# High-precision patterns, by kind.
STRICT_FORMS = {
    "mailbox": r".+(?:\.|dot[\])] ?)[A-Za-z]{2,}",
    "device": r"(?:\w\w:){5}\w\w|(?:\w+:){7}\w+|\w{4}:.*::.*",
    "account": r"\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|\d{3}-\d\d-\d{4}|[A-Z]{2}\d\d[ A-Z0-9]{12,}",
    "telephone": r"\(\d+\).*|\d{3}([.-])\d{3}\1\d{4}",
    "secret": r"(?=.*\d)(?=.*[A-Za-z]).{12,}",
    "key": r"A[A-Z0-9]{19}|\D*+\d.*",
}
PLACEHOLDER = re.compile(
    r"(?i)(\w)(?:\W?\1)++$|123\W?45\W?6789|your[_-]|changeme|redacted"
)


class Mention(NamedTuple):
    """A candidate span with its lowercased words and surrounding context words."""

    kind: str
    text: str
    words: list[str]
    before: list[str]
    after: list[str]
    in_base_span: bool


@dataclass(frozen=True)
class Labeler:
    """A labelling function that emits `vote` when `applies` holds, with its prior reliability."""

    name: str
    vote: int
    reliability: float
    applies: Callable[[Mention], object]


def _has_strict_form(mention: Mention) -> bool:
    pattern = STRICT_FORMS.get(mention.kind)
    return bool(pattern and re.fullmatch(pattern, mention.text))


def _is_iban(mention: Mention) -> bool:
    compact = mention.text.replace(" ", "")
    if mention.kind != "account" or not compact[0].isalpha():
        return False
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _has_given_name(mention: Mention) -> bool:
    return _could_be_name(mention) and not GIVEN_NAMES.isdisjoint(mention.words[:-1])


def _has_family_name(mention: Mention) -> bool:
    return _could_be_name(mention) and not FAMILY_NAMES.isdisjoint(mention.words[1:])


def _could_be_name(mention: Mention) -> bool:
    has_unique_words = len(set(mention.words)) == len(mention.words)
    return (
        mention.kind == "name" and has_unique_words and not _is_non_person_name(mention)
    )


def _is_non_person_name(mention: Mention) -> bool:
    return mention.kind == "name" and not IMPERSONAL_WORDS.isdisjoint(mention.words)


def _is_street(mention: Mention) -> bool:
    return mention.kind == "address" and not STREET_WORDS.isdisjoint(mention.words[1:])


def _has_no_pii_signal(mention: Mention) -> bool:
    checks = (_has_strict_form, _has_given_name, _has_family_name, _is_street)
    return not (mention.in_base_span or any(check(mention) for check in checks))


def _has_cue(mention: Mention) -> bool:
    context = (
        mention.before[-1:] + mention.words[:1]
        if mention.kind == "name"
        else mention.before
    )
    return not set(context).isdisjoint(CUES[mention.kind].split())


LABELERS = (
    Labeler("regex: validated", YES, 0.99, lambda m: m.in_base_span or _is_iban(m)),
    Labeler("regex: strict form", YES, 0.85, _has_strict_form),
    Labeler("regex: placeholder", NO, 0.95, lambda m: PLACEHOLDER.match(m.text)),
    Labeler("regex: loose form only", NO, 0.7, _has_no_pii_signal),
    Labeler("gazetteer: given name", YES, 0.85, _has_given_name),
    Labeler("gazetteer: family name", YES, 0.8, _has_family_name),
    Labeler("gazetteer: street", YES, 0.85, _is_street),
    Labeler("gazetteer: impersonal word", NO, 0.95, _is_non_person_name),
    Labeler("context: cue", YES, 0.9, _has_cue),
    Labeler(
        "context: impersonal cue",
        NO,
        0.95,
        lambda m: IMPERSONAL_CUES & set(m.before[-2:]),
    ),
)


def extract_mentions(scan_result: ScanResult) -> Iterator[Mention]:
    """Yield a `Mention` with surrounding context for each candidate span in a text."""
    text = scan_result.text
    base_mask = coverage_mask(scan_result.text, scan_result.base)
    for span in scan_result.candidates:
        kind, start, end = span
        left_context = text[max(0, start - CONTEXT_CHARACTERS) : start]
        parts = (left_context, text[start:end], text[end : end + CONTEXT_CHARACTERS])
        before, words, after = (LETTERS.findall(part.lower()) for part in parts)
        context = before[-CONTEXT_WORDS:], after[:CONTEXT_WORDS]
        yield Mention(kind, text[start:end], words, *context, span.lies_in(base_mask))


def apply_labelers(mention: Mention, labelers: tuple[Labeler, ...]) -> list[int]:
    """Return each labeler's vote on the mention, or `ABSTAIN` where it does not apply."""
    return [
        labeler.vote if labeler.applies(mention) else ABSTAIN for labeler in labelers
    ]


def features_of(mention: Mention) -> list[int]:
    """Return hashed feature indices for a span's shape, first and last words, and context words."""
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d", "0", mention.text[:24]))
    before = ["", "", *mention.before]
    after = [*mention.after, ""]
    words = mention.words or [""]
    values = (shape, words[0], words[-1], before[-2], before[-1], after[0])
    return [
        zlib.crc32(f"{mention.kind} {index} {value}".encode()) % FEATURE_SLOTS
        for index, value in enumerate(values)
    ]
