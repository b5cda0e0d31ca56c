"""Joins for very large tables: one that tolerates key skew and one that avoids a shuffle."""

from collections.abc import Sequence
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Maximum number of key hashes to broadcast, at 8 bytes each.
MAX_BROADCAST_KEYS = 1_000_000
# Number of hash buckets used to detect hot keys.
KEY_COUNTERS = 4096
# A key is hot if it exceeds a multiple of the average partition size or a fraction of all rows,
# subject to a minimum row count.
HOT_KEY_SKEW_FACTOR = 5
HOT_KEY_FRACTION = 0.1
MIN_HOT_KEY_ROWS = 10_000
# Minimum rows that justify a task, and maximum rows a task can sort in a few hundred MB.
MIN_TASK_ROWS = 500
MAX_TASK_ROWS = 500_000


def get_shuffle_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the session's partition count, lowered for small inputs or raised to avoid spills."""
    default_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        min(default_partitions, row_count // MIN_TASK_ROWS),
        ceil(row_count / MAX_TASK_ROWS),
        1,
    )


def fits_one_task(row_count: int) -> bool:
    """Return whether this many rows can be sorted in memory, regardless of partitioning."""
    return row_count <= MAX_TASK_ROWS


def has_hot_key(rows: DataFrame, keys: Sequence[Column | str]) -> bool:
    """Return whether any key may have far more rows than an average shuffle partition.

    Handling skew costs extra shuffles, while detecting it costs only a scan: rows are counted
    per hash bucket of the key, and a hot key makes its bucket much larger than the others.
    """
    bucket_counts = rows.groupBy(F.pmod(F.xxhash64(*keys), F.lit(KEY_COUNTERS))).count()
    max_bucket_rows, total_rows = bucket_counts.agg(
        F.max("count"), F.sum("count")
    ).first()
    if not total_rows:
        return False
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    threshold_fraction = min(HOT_KEY_SKEW_FACTOR / num_partitions, HOT_KEY_FRACTION)
    return max_bucket_rows - total_rows / KEY_COUNTERS > max(
        total_rows * threshold_fraction, MIN_HOT_KEY_ROWS
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_key: Sequence[str] = (),
) -> DataFrame:
    """Join `rows`, whose keys may be heavily skewed, to a lookup `table` with one row per key.

    Spark broadcasts `table` if it is small enough. Otherwise adaptive query execution splits
    the skewed partitions of `rows`, but only if both sides come directly from a shuffle. A
    table that was just grouped by the keys would keep its partitioning and prevent the split;
    adding the key hash to the join keys rules that out. The hash also lets the join sort on a
    number instead of on paths with a common prefix.

    Rows with a null join key never match. If `row_key` is given, they are distributed by it
    instead, so they never concentrate in one partition, however small their size in bytes.
    """
    right_hash = left_hash = F.xxhash64(*keys)
    if row_key:
        has_null_key = reduce(or_, map(F.isnull, keys))
        left_hash = F.when(has_null_key, F.xxhash64(*row_key)).otherwise(right_hash)
    return (
        rows.withColumn("_route", left_hash)
        .join(table.withColumn("_route", right_hash), ["_route", *keys], how)
        .drop("_route")
    )


def lookup_in_place(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], row_key: Sequence[str]
) -> DataFrame:
    """Perform a left `lookup` on two or more string keys, for `rows` without a hot key.

    A `table` that was just grouped by the keys is not reshuffled. Rows with a null join key are
    distributed by `row_key`: its hash replaces their first join key and the rest are set to null.
    """
    has_null_key = reduce(or_, map(F.isnull, keys))
    join_keys = {f"_{name}": F.when(~has_null_key, F.col(name)) for name in keys}
    first_key = f"_{keys[0]}"
    join_keys[first_key] = join_keys[first_key].otherwise(
        F.hash(*row_key).cast("string")
    )
    renamed_table = table.withColumnsRenamed(dict(zip(keys, join_keys)))
    return (
        rows.withColumns(join_keys)
        .join(renamed_table, list(join_keys), "left")
        .drop(*join_keys)
    )


def can_prefilter(key_count: int) -> bool:
    """Return whether `key_count` is within the broadcast limit of `prefilter_by_keys`."""
    return key_count <= MAX_BROADCAST_KEYS


def prefilter_by_keys(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str], key_count: int
) -> DataFrame:
    """Prefilter `table` before a join, keeping a superset of the rows with keys in `keys_df`.

    `key_count` is a measured upper bound on the row count of `keys_df`. If it is small, a
    broadcast semi join filters the table during the scan, so a small job never shuffles a large
    table. Otherwise nothing is broadcast and the table is returned unfiltered.
    """
    if not can_prefilter(key_count):
        return table
    key_hash = F.xxhash64(*keys)
    broadcast_hashes = F.broadcast(keys_df.select(key_hash.alias("_wanted")))
    return table.join(broadcast_hashes, key_hash == F.col("_wanted"), "left_semi")
