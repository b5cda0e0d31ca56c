"""Helpers for reading documents from an input DataFrame and joining results back to it.

Operators work on their own narrow projections, so other input columns may have any name. An
input column with the same name as a result column is overwritten.
"""

import uuid
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Replaces null ids so that they sort last.
NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def doc_id_or_max() -> Column:
    """Return the `doc_id` column with nulls replaced by the largest possible id."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))


def row_key() -> dict[str, Column]:
    """Return a non-null (id, text hash) key that distinguishes rows with duplicate or null ids."""
    return {"doc": doc_id_or_max(), "variant": F.xxhash64(text_or_empty())}


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each column to its dictionary key, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z only, using the much faster `lower` when the text is pure ASCII."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def temp_column_name() -> str:
    """Generate a unique temporary column name."""
    return f"_{uuid.uuid4().hex}"


def join_results(
    df: DataFrame, results_df: DataFrame, keys: dict[str, Column]
) -> DataFrame:
    """Left-join the non-key columns of `results_df`, which must be unique on `keys`."""
    result_col = temp_column_name()
    left, right, join_keys = _align_join_keys(df, results_df, keys)
    value_cols = [name for name in results_df.columns if name not in keys]
    joined = left.join(
        right.select(*join_keys, F.struct(*value_cols).alias(result_col)),
        join_keys,
        "left",
    )
    return joined.withColumns(
        {name: F.col(result_col)[name] for name in value_cols}
    ).drop(result_col, *join_keys)


def select_one_row_per_key(
    df: DataFrame, keys_df: DataFrame, keys: dict[str, Column]
) -> DataFrame:
    """Deterministically select one unmodified row of `df` for each key in `keys_df`."""
    row_number_col = temp_column_name()
    left, right, join_keys = _align_join_keys(df, keys_df, keys)
    quoted_cols = (f"`{name.replace('`', '``')}`" for name in df.columns)
    row_hash = F.xxhash64(*(F.col(name).cast("string") for name in quoted_cols))
    return (
        left.join(right, join_keys, "left_semi")
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(*join_keys).orderBy(row_hash)),
        )
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col, *join_keys)
    )


def _align_join_keys(left: DataFrame, right: DataFrame, keys: dict[str, Column]):
    temp_names = {name: temp_column_name() for name in keys}
    keyed_left = left.withColumns({temp_names[name]: key for name, key in keys.items()})
    return keyed_left, right.withColumnsRenamed(temp_names), list(temp_names.values())
