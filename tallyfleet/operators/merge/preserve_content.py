"""Merge policy that updates metadata while preserving previously fetched content."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.text import null_if_empty
from tallyfleet.functions.times import timestamp_literal
from tallyfleet.operators.merge.matching import (
    change_columns,
    join_stored_records,
    slot,
)
from tallyfleet.schemas import (
    METADATA_ONLY_ERROR,
    METADATA_ONLY_STATUS,
    MISSING_COLUMN,
    NODE_KEY,
    RECORD_KEY,
    TOKEN_RECORDS,
)

# Columns this policy always overwrites, and the defaults for null or empty values.
SOURCE_COLUMNS = ("did", "db_path", "db_last_modified")
METADATA_DEFAULTS = {
    "did": MISSING_COLUMN,
    "token_id": MISSING_COLUMN,
    "token_status": METADATA_ONLY_STATUS,
    "ipfs_error": METADATA_ONLY_ERROR,
}


def merge_preserving(
    stored: DataFrame,
    incoming: DataFrame,
    order: Sequence[str],
    synced_at: datetime,
    whole_table: bool = False,
) -> DataFrame:
    """Return the changes from merging the incoming rows in `order`, preserving existing content.

    Every record matching a row's key gets that row's owner and source file, and its content if
    the record has none. An unfetched record also takes each row's status and keeps the first
    non-placeholder error, until the first fetched row finalizes both. New keys are inserted.
    With `whole_table`, unmatched stored records are also returned, unchanged.
    """
    excluded_columns = RECORD_KEY if whole_table else (*RECORD_KEY, *SOURCE_COLUMNS)
    stored_columns = [
        name for name in TOKEN_RECORDS.columns if name not in excluded_columns
    ]
    digest_df = _build_preserving_digest(with_defaults(incoming), order)
    values = _preserved_values(synced_at)
    if whole_table:
        values = {
            name: F.when(F.isnull("last"), F.col("old")[name]).otherwise(value)
            for name, value in values.items()
        }
    joined_df = join_stored_records(
        digest_df, stored, stored_columns, whole_table=whole_table
    )
    return joined_df.select(*change_columns(**values))


def _build_preserving_digest(incoming: DataFrame, order: Sequence[str]) -> DataFrame:
    """Aggregate each key's `last` row and its first `fetched` row, `content` and `real_error`."""
    sort_key = F.struct(*order)
    data = F.col("ipfs_data")
    error = F.col("ipfs_error")

    def first_where(condition: Column, value: Column) -> Column:
        return F.min_by(value, F.when(condition, sort_key))

    return incoming.groupBy(*NODE_KEY, slot(sort_key)).agg(
        F.max_by(F.struct(*SOURCE_COLUMNS, "token_status"), sort_key).alias("last"),
        first_where(F.col("ipfs_fetched"), F.struct("token_status", error)).alias(
            "fetched"
        ),
        first_where(error != METADATA_ONLY_ERROR, error).alias("real_error"),
        first_where(data != "", data).alias("content"),
        # A new record without any content keeps its first row's null or empty string.
        F.min_by(F.when(data == "", data), sort_key).alias("no_content"),
    )


def _preserved_values(synced_at: datetime) -> dict[str, Column]:
    """Build the merged column values for a record joined to its `_build_preserving_digest` row."""
    old = F.col("old")
    last = F.col("last")
    fetched = F.col("fetched")
    existing_data = F.when(old.isNull(), F.col("no_content")).otherwise(old.ipfs_data)
    was_fetched = F.when(old.isNull(), False).otherwise(old.ipfs_fetched)
    default_error = F.lit(METADATA_ONLY_ERROR)
    existing_error = F.nullif(old.ipfs_error, default_error)
    unfetched_updates = {
        "token_status": F.coalesce(fetched.token_status, last.token_status),
        "ipfs_fetched": fetched.isNotNull() | was_fetched,
        "ipfs_error": F.coalesce(
            fetched.ipfs_error, existing_error, "real_error", default_error
        ),
    }
    return {
        "synced_at": timestamp_literal(synced_at),
        "ipfs_data": F.coalesce(null_if_empty(existing_data), "content", existing_data),
        **{name: last[name] for name in SOURCE_COLUMNS},
        **{
            name: F.when(old.ipfs_fetched, old[name]).otherwise(value)
            for name, value in unfetched_updates.items()
        },
    }


def with_defaults(incoming: DataFrame) -> DataFrame:
    """Replace null or empty metadata values with this policy's placeholders."""
    return incoming.withColumns(
        {
            name: F.coalesce(null_if_empty(F.col(name)), F.lit(default))
            for name, default in METADATA_DEFAULTS.items()
        }
    )
