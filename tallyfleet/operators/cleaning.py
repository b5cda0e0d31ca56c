"""Conform raw rows from node databases to a common schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.text import clean_text
from tallyfleet.functions.times import node_time
from tallyfleet.operators.joins import lookup
from tallyfleet.schemas import MISSING_COLUMN, NODE_KEY, SYNCED_STATUSES, TOKEN_COLUMNS

TIME_COLUMNS = ("created_at", "updated_at")


def clean_rows(
    node_tokens: DataFrame,
    sources: DataFrame,
    statuses: Sequence[int] = SYNCED_STATUSES,
    missing_value: str | None = MISSING_COLUMN,
) -> DataFrame:
    """Filter the given sources' rows by status, normalise them and add source metadata.

    A source's `token_columns` lists the columns in its token table. Missing columns are filled
    with `missing_value`, and the status filter is skipped if there is no status column. Sources
    without a token table produce no rows.
    """

    def has_column(name: str) -> Column:
        return F.array_contains("token_columns", name).eqNullSafe(True)

    readable_sources = (
        sources.filter(F.col("token_columns").isNotNull())
        .withColumns({f"has_{name}": has_column(name) for name in TOKEN_COLUMNS})
        .drop("token_columns")
    )
    filled_columns = {
        name: F.when(F.col(f"has_{name}"), F.col(name).cast("string")).otherwise(
            missing_value
        )
        for name in TOKEN_COLUMNS
    }
    return _normalise_columns(
        lookup(node_tokens, readable_sources, ["db_path"], "inner")
        .filter(~F.col("has_token_status") | F.col("token_status").isin(*statuses))
        .withColumns(filled_columns)
    )


def clean_scanned_rows(scanned: DataFrame, sources: DataFrame) -> DataFrame:
    """Like `clean_rows`, for rows already filtered and filled by the database file scan."""
    return _normalise_columns(lookup(scanned, sources, ["db_path"], "inner"))


def _normalise_columns(df: DataFrame) -> DataFrame:
    """Trim strings and parse timestamps, passing through `ipfs_path` if present."""
    return df.select(
        "db_path",
        "row_id",
        *NODE_KEY,
        *(
            (node_time if name in TIME_COLUMNS else clean_text)(F.col(name)).alias(name)
            for name in TOKEN_COLUMNS
        ),
        F.col("modified_at").alias("db_last_modified"),
        *(["ipfs_path"] if "ipfs_path" in df.columns else []),
    )
