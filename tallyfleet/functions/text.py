"""Column functions for trimming, tokenising and matching strings."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's built-in trim only removes U+0020.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace.

    Nearly all values begin and end with a visible ASCII character, and checking for that is
    much cheaper than trimming.
    """
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = F.ascii(text).between(ord("!"), ord("~")) & last_byte.between(
        b"!", b"~"
    )
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def null_if_empty(text: Column) -> Column:
    """Replace the empty string with null."""
    return F.nullif(text, F.lit(""))


def clean_text(text: Column) -> Column:
    """Trim whitespace, returning null if the result is empty."""
    return null_if_empty(strip(text))


def words(text: Column) -> Column:
    """Split text on runs of Unicode whitespace. Blank text yields one empty token."""
    # Splitting on a regex would recompile it for every row.
    return F.split(F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " ")), " ")


def is_longer(text: Column | str, limit: int) -> Column:
    """Check whether the text has more than `limit` characters.

    A character takes one to four bytes, so the byte length usually avoids a character count.
    """
    num_bytes = F.octet_length(text)
    return (num_bytes > limit) & ((num_bytes > 4 * limit) | (F.length(text) > limit))


def first_match(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract a group from the first regex match, or null if there is no match."""
    return null_if_empty(F.regexp_extract(text, pattern, group))


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal phrases."""
    return reduce(or_, (text.contains(phrase) for phrase in phrases))


def matching_labels(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    """Return a non-null array of labels from the matching `(condition, label)` cases, in order.

    Uses concatenation because filtering an array does not support codegen.
    """
    empty_array = F.array().cast("array<string>")
    return F.concat(
        *(
            F.when(condition, F.array(F.lit(label))).otherwise(empty_array)
            for condition, label in cases
        )
    )
