"""Classify error messages by keyword."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfleet.functions.text import contains_any

# Appears in a content store's error message when another process holds its lock.
STORE_LOCK = "repo.lock"

# Phrases that indicate a transient database connection error.
RETRYABLE_PHRASES = (
    "communication link failure",
    "connection timeout",
    "connection reset",
    "connection closed",
    "server unavailable",
    "connection broken",
    "operation timed out",
    "network error",
    "tcp provider",
    "named pipe provider",
    "connection was forcibly closed",
    "timeout expired",
    "connection pool exhausted",
    "server is busy",
    "resource limit exceeded",
)

# Keywords per category, in order of precedence. LINE_CAUSES applies to full lines in the main
# logs, and MESSAGE_TYPES to messages in the error logs.
LINE_CAUSES = {
    "timeout": ("timeout",),
    "connection": ("connection",),
    "validation": ("validation",),
    "ipfs": ("ipfs",),
    "database": ("database", "sql"),
}
MESSAGE_TYPES = {
    "timeout": ("timeout",),
    "connection": ("connection",),
    "permission": ("permission", "access"),
    "validation": ("validation",),
}
OTHER_KIND = "other"


def is_lock_error(error: Column) -> Column:
    """Check whether a content error is a lock conflict. Returns false for a null error."""
    return error.isNotNull() & error.contains(STORE_LOCK)


def is_retryable(message: Column) -> Column:
    """Check whether a write error is likely to be transient."""
    return contains_any(F.lower(message), RETRYABLE_PHRASES)


def classify(text: Column, categories: Mapping[str, Sequence[str]]) -> Column:
    """Return the first category with a case-insensitive keyword match, or 'other' if none match."""
    lower_text = F.lower(text)
    matches = (
        F.when(contains_any(lower_text, keywords), category)
        for category, keywords in categories.items()
    )
    return F.coalesce(*matches, F.lit(OTHER_KIND))
