"""Aggregates, ranks and row numbers for skewed data, where one key may hold a third of all rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfleet.sources.scratch import Scratch

# Low bits of `monotonically_increasing_id` used for the row number; the rest are the partition id.
ROW_BITS = 33


def task_count(rows: DataFrame) -> int:
    """Return the configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    /,
    **aggregates: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add per-group sums, minima or maxima to each row, specified as `name=(F.sum, value)`.

    Each group is salted on `salt_cols` into as many buckets as there are shuffle partitions, so
    the final aggregation sees only one partial result per bucket. Keys must not be null.
    """
    salted = _with_salt(rows, salt_cols)
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    key_window = Window.partitionBy(*keys)
    final_aggs = {
        name: agg_fn(name).over(key_window) for name, (agg_fn, _) in aggregates.items()
    }
    return salted.join(partial_aggs.withColumns(final_aggs), [*keys, "_salt"]).drop(
        "_salt"
    )


def with_key_ranks(
    rows: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Replace the keys with an order-preserving rank (`name`) and a per-key row count (`holders`).

    A rank is the key's position in a distributed sort, so ranks never collide. They depend on
    how that sort is partitioned: materialise the result before reusing it. Hot keys are
    salted as in `with_group_aggregates`.
    """
    salted = _with_salt(rows, salt_cols)
    key_window = Window.partitionBy(*keys)
    ranks = (
        salted.groupBy(*keys, "_salt")
        .agg(F.count("*").alias("holders"))
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("name", F.monotonically_increasing_id())
        .withColumns(
            {
                "name": F.min("name").over(key_window),
                "holders": F.sum("holders").over(key_window),
            }
        )
    )
    return salted.join(ranks, [*keys, "_salt"]).drop(*keys, "_salt")


def sort_into_range_partitions(
    rows: DataFrame, sort_cols: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Sort and materialise rows with their partition id (`range`) and index within it (`place`)."""
    sorted_df = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    row_index = F.monotonically_increasing_id() % 2**ROW_BITS
    return scratch.keep(
        sorted_df.withColumns({"range": F.spark_partition_id(), "place": row_index})
    )


def with_global_position(
    rows: DataFrame, sort_cols: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Add `position`, a zero-based global row number ordered by `sort_cols`."""
    partitioned = sort_into_range_partitions(rows, sort_cols, scratch)
    # The single-partition window and the broadcast hold only one row per range partition.
    running_count = F.sum("count").over(
        Window.partitionBy(F.col("range") >= 0).orderBy("range")
    )
    offsets = (
        partitioned.groupBy("range")
        .count()
        .select("range", (running_count - F.col("count")).alias("_at"))
    )
    return (
        partitioned.join(F.broadcast(offsets), "range")
        .withColumn("position", F.col("_at") + F.col("place"))
        .drop("range", "place", "_at")
    )


def _with_salt(rows: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    return rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(task_count(rows)))
    )
