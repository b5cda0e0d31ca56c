"""Detect and remove duplicate records for the same token and node."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.numbers import total
from tallyfleet.operators.ordered import top_n_per_group
from tallyfleet.schemas import RECORD_KEY
from tallyfleet.sources.partitions import SUB_BUCKET_COLUMN


def keep_latest(token_records: DataFrame) -> DataFrame:
    """Return the most recently synced record for each key, breaking ties by highest id.

    Records with a null token id count as one key per node. Input that is already partitioned
    into sub-buckets by key is not reshuffled.
    """
    latest_first = [F.desc_nulls_last("synced_at"), F.desc("id")]
    group_keys = (
        (SUB_BUCKET_COLUMN, *RECORD_KEY)
        if SUB_BUCKET_COLUMN in token_records.columns
        else RECORD_KEY
    )
    return top_n_per_group(token_records, group_keys, latest_first, 1).drop("place")


def aggregate_by_key(token_records: DataFrame) -> DataFrame:
    """Compute the row count (`rows`) and the first and last sync timestamps for each key."""
    return token_records.groupBy(*RECORD_KEY).agg(
        F.count("*").alias("rows"),
        F.min("synced_at").alias("first_sync"),
        F.max("synced_at").alias("last_sync"),
    )


def duplicate_keys(token_records: DataFrame) -> DataFrame:
    """Return the keys that occur more than once, with their record counts."""
    return duplicate_keys_from_totals(aggregate_by_key(token_records))


def duplicate_keys_from_totals(totals: DataFrame) -> DataFrame:
    """Compute `duplicate_keys` from the output of `aggregate_by_key`."""
    row_count = F.col("rows")
    return totals.filter(row_count > 1).select(
        *RECORD_KEY, row_count.alias("duplicate_count")
    )


def duplicate_summary(token_records: DataFrame) -> DataFrame:
    """Return a single-row summary with two duplicate metrics.

    `duplicate_rows` is the row count minus distinct token ids, so it also counts tokens that
    legitimately exist on multiple nodes. `excess_rows` counts the rows `keep_latest` would remove.
    """
    return duplicate_summary_from_totals(aggregate_by_key(token_records))


def duplicate_summary_from_totals(totals: DataFrame) -> DataFrame:
    """Compute `duplicate_summary` from the output of `aggregate_by_key`."""
    row_count = total("rows")
    token_count = F.count("token_id")
    return (
        totals.groupBy("token_id")
        .agg(F.sum("rows").alias("rows"), F.count("*").alias("keys"))
        .agg(
            row_count.alias("total_rows"),
            token_count.alias("unique_token_ids"),
            (row_count - token_count).alias("duplicate_rows"),
            (row_count - total("keys")).alias("excess_rows"),
        )
    )


def aggregate_totals_by_node(totals: DataFrame) -> DataFrame:
    """Roll up the output of `aggregate_by_key` by node name."""
    return totals.groupBy("node_name").agg(
        F.sum("rows").alias("record_count"),
        F.count_distinct("token_id").alias("unique_tokens"),
        F.min("first_sync").alias("first_sync"),
        F.max("last_sync").alias("last_sync"),
    )
