"""Parse sync log lines: 'TIME - LEVEL - COMPONENT:OPERATION [correlation id] - message'.

Each field is extracted independently, so malformed lines can still be partially parsed.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfleet.functions.numbers import finite_or_null
from tallyfleet.functions.text import first_match, null_if_empty, strip
from tallyfleet.functions.times import parse_utc_timestamp

# Patterns for the fields of a log line.
TIME = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
LEVEL = r"- (DEBUG|INFO|WARNING|ERROR|CRITICAL) -"
CONTEXT = r"- ([A-Z]+):([A-Z_]+) \[([^\]]+)\]"
NUMBERED_CONTEXT = r"- ([A-Z]+):([A-Za-z0-9_]+) \[([^\]]+)\]"
MESSAGE_SEPARATOR = "] - "
ERROR_LEVELS = ("ERROR", "CRITICAL")
CONTEXT_FIELDS = ("component", "operation", "correlation_id")


@dataclass(frozen=True)
class FactPattern:
    """A regex that extracts a fact from a log line, with a field name for each capture group."""

    pattern: str
    groups: tuple[str, ...]

    def field_texts(self, line: Column) -> Column:
        """Extract the first match as one string per `FACT_FIELDS` entry, empty if not captured.

        Returns null if nothing matches. A cheap substring check skips the regex for most lines.
        """
        literal_prefix = re.match(r"[\w :]*", self.pattern)[0]
        match = F.when(
            line.contains(literal_prefix), F.regexp_extract(line, self.pattern, 0)
        )
        backreferences = {
            name: f"${index}" for index, name in enumerate(self.groups, start=1)
        }
        # Fields cannot contain colons, so one replacement can emit them all, colon-delimited.
        replacement = ":".join(backreferences.get(name, "") for name in FACT_FIELDS)
        return F.split(
            null_if_empty(F.regexp_replace(match, self.pattern, replacement)), ":"
        )


# Patterns for the metrics and outcomes logged by sync workers.
FACT_PATTERNS = {
    "progress": FactPattern(
        r"Progress: ([\d.]+)% \| Records: ([\d,]+) \| Rate: ([\d.]+)/sec",
        ("progress_pct", "record_count", "rate"),
    ),
    "fetch": FactPattern(
        r"IPFS FETCH for token ([^:]+): (SUCCESS|FAILED)",
        ("subject", "succeeded"),
    ),
    "sql": FactPattern(
        r"Database ([^:]+): (SUCCESS|FAILED)",
        ("subject", "succeeded"),
    ),
    "validation": FactPattern(
        r"Validation [^:]+ for token ([^:]+): (PASSED|FAILED)",
        ("subject", "succeeded"),
    ),
    "bulk_insert": FactPattern(
        r"Bulk insert completed successfully: (\d+) records",
        ("record_count",),
    ),
}

# Parser for each field's raw string. A null result means the value could not be parsed.
FACT_FIELDS = {
    "subject": lambda text: text,
    "succeeded": lambda text: text != "FAILED",
    "progress_pct": finite_or_null,
    "record_count": lambda text: F.replace(text, F.lit(",")).try_cast("bigint"),
    "rate": finite_or_null,
}


def logged_at(line: Column) -> Column:
    """Parse the line's first timestamp, or return null if it is missing or invalid."""
    return parse_utc_timestamp(F.regexp_extract(line, TIME, 0))


def log_level(line: Column) -> Column:
    """Extract the log level, or return null for continuation lines such as stack frames."""
    return first_match(line, LEVEL, 1)


def context(line: Column, pattern: str = CONTEXT) -> list[Column]:
    """Extract the component, operation and correlation id as aliased columns."""
    return [
        first_match(line, pattern, group).alias(name)
        for group, name in enumerate(CONTEXT_FIELDS, start=1)
    ]


def message(line: Column) -> Column:
    """Extract the trimmed text after the correlation id, or null if the separator is missing."""
    separator_pos = F.instr(line, MESSAGE_SEPARATOR)
    return strip(
        F.substr(
            line, F.when(separator_pos > 0, separator_pos + len(MESSAGE_SEPARATOR))
        )
    )
