"""Build and parse the JSON array of recent errors stored in each session row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfleet.functions.times import TEXT_TIME_OPTIONS

# Maximum number of errors stored and reported per session.
MAX_RECENT_ERRORS = 10


def error_entry(
    timestamp: Column, error_type: Column, message: Column, *context_cols: str
) -> Column:
    """Build an error struct. `context_cols` names the columns identifying where it occurred."""
    return F.struct(
        timestamp.alias("timestamp"),
        error_type.alias("type"),
        message.alias("message"),
        F.struct(*context_cols).alias("context"),
    )


def to_summary(entries: Column) -> Column:
    """Serialise an array of entries to JSON, or return null if it is empty."""
    return F.when(F.size(entries) > 0, F.to_json(entries, TEXT_TIME_OPTIONS))


def last_error_types(summary: Column) -> Column:
    """Extract the types of the latest entries, using 'unknown' for missing or non-string types.

    Returns null unless the entire summary is a single JSON array of objects.
    """
    # from_json accepts a single object as an array and ignores trailing text. To reject both, wrap
    # the array in an object and follow it with a checksum field that the input cannot forge.
    checksum = F.md5(summary)
    wrapped_json = F.concat(
        F.lit('{"entries":'), summary, F.lit(',"seal":"'), checksum, F.lit('"}')
    )
    parsed = F.from_json(
        wrapped_json,
        "entries array<struct<type: variant>>, seal string",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    is_well_formed = (parsed["seal"] == checksum) & (
        F.size(F.json_object_keys(wrapped_json)) == 2
    )
    entries = parsed["entries"]

    def get_error_type(entry: Column) -> Column:
        is_string = F.schema_of_variant(entry["type"]) == "STRING"
        return F.when(is_string, entry["type"].cast("string")).otherwise("unknown")

    recent_entries = F.slice(F.reverse(entries), 1, MAX_RECENT_ERRORS)
    return F.when(
        is_well_formed & ~F.exists(entries, F.isnull),
        F.transform(recent_entries, get_error_type),
    )
