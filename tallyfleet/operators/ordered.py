"""Running totals and rankings within groups that may be too large for one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfleet.functions.numbers import zero_if_null


@dataclass(frozen=True)
class RunningAggregate:
    """A value to accumulate, its aggregate function and the equivalent binary operation."""

    value: Column
    merge: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]

    @property
    def aggregate(self) -> Column:
        return self.merge(self.value)


def running_sum(value: Column) -> RunningAggregate:
    """Return a cumulative sum that treats nulls as 0."""
    return RunningAggregate(
        value, F.sum, lambda acc, x: zero_if_null(acc) + zero_if_null(x)
    )


def running_count() -> RunningAggregate:
    """Return a cumulative row count, starting at 1."""
    return running_sum(F.lit(1))


def running_min(value: Column) -> RunningAggregate:
    """Return a cumulative minimum that ignores nulls."""
    return RunningAggregate(value, F.min, F.least)


def running_max(value: Column) -> RunningAggregate:
    """Return a cumulative maximum that ignores nulls."""
    return RunningAggregate(value, F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over each group's rows, ordered by `block` and then by `order_by`.

    A plain window would send a whole group to one task. Instead, `block` splits the group into
    blocks of bounded size, such as line number ranges. Each block is a separate window
    partition, and its results are combined with the aggregates of the preceding blocks,
    computed from one summary row per block. Group columns and blocks must not be null.
    """
    block_key = [*group_by, "_block"]
    df = df.withColumn("_block", block)
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        df.groupBy(*block_key)
        .agg(*(agg.aggregate.alias(name) for name, agg in aggregates.items()))
        .select(
            *block_key,
            *(
                agg.merge(name).over(preceding_window).alias(f"_before_{name}")
                for name, agg in aggregates.items()
            ),
        )
    )
    block_window = (
        Window.partitionBy(*block_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumns(
            {name: agg.aggregate.over(block_window) for name, agg in aggregates.items()}
        )
        .join(offsets_df, block_key, "left")
        .withColumns(
            {
                name: agg.combine(F.col(f"_before_{name}"), F.col(name))
                for name, agg in aggregates.items()
            }
        )
        .drop("_block", *(f"_before_{name}" for name in aggregates))
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `place`.

    For `n` up to 1000, Spark also applies the limit before the shuffle, so group size does
    not matter.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def collect_sorted_list(value: Column, *order_by: Column | str) -> Column:
    """Collect a group's values, sorted by `order_by`. The caller must bound the group size."""
    entry = F.struct(F.struct(*order_by).alias("order"), value.alias("value"))
    return F.sort_array(F.collect_list(entry))["value"]
