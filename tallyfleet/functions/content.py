"""Parse token content in the format 'NAME NUMBER CREATOR'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfleet.functions.numbers import int_or_null
from tallyfleet.functions.text import words

CONTENT_FIELDS = ("token_name", "token_number", "creator_did")


def parse_content(content: Column) -> Column:
    """Parse content into a struct, returning null unless it has exactly three words.

    `token_number` is null if the second word is not a 32-bit integer.
    """
    parts = words(content)
    return F.when(
        F.size(parts) == 3,
        _build_content_struct(*(F.get(parts, index) for index in range(3))),
    )


def split_content(content: Column) -> Column:
    """Split any text on single spaces into the content struct, treating missing parts as empty."""
    parts = F.split(content, " ", 4)
    return _build_content_struct(
        *(F.coalesce(F.get(parts, index), F.lit("")) for index in range(3))
    )


def _build_content_struct(name: Column, number: Column, creator: Column) -> Column:
    values = (name, int_or_null(number), creator)
    return F.struct(
        *(value.alias(field) for field, value in zip(CONTENT_FIELDS, values))
    )
