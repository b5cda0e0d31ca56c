"""Read and write partitioned Parquet directories so small jobs benefit from partition pruning."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.operators.joins import get_shuffle_partition_count
from tallyfleet.schemas import Table
from tallyfleet.sources.scratch import COMPACT_CODEC, write_and_reread
from tallyfleet.sources.tables import create_empty_table

NUM_BUCKETS = 32
# Unbucketed files and those with a different bucket count lack this column and are never pruned.
BUCKET_COLUMN = f"bucket_of_{NUM_BUCKETS}"
# Below this row count, a full scan is faster than maintaining one file per partition.
MIN_PARTITIONED_ROWS = 100_000
# Buckets are split into sub-buckets so that a large bucket can be spread across many tasks.
NUM_SUB_BUCKETS = 65_536
SUB_BUCKETS_PER_BUCKET = NUM_SUB_BUCKETS // NUM_BUCKETS
SUB_BUCKET_COLUMN = "_lane"
TASK_COLUMN = "_task"
COPARTITION_COLUMNS = (TASK_COLUMN, SUB_BUCKET_COLUMN)

Partitioner = Callable[[DataFrame], DataFrame]


def choose_layout(table: Table, row_count: int | None) -> Table:
    """Return the table definition, without partitioning if `row_count` is known to be small."""
    is_small = row_count is not None and row_count < MIN_PARTITIONED_ROWS
    return Table(table.name, table.types, table.key) if is_small else table


def compute_sub_bucket(table: Table, keys: Sequence[str]) -> Column:
    """Compute a row's sub-bucket ID from its `keys`. IDs are contiguous within each bucket."""
    return _compute_bucket(table) * SUB_BUCKETS_PER_BUCKET + F.pmod(
        F.hash(*keys), F.lit(SUB_BUCKETS_PER_BUCKET)
    )


def repartition_by_sub_bucket(
    table: Table, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `SUB_BUCKET_COLUMN` and range-partition by it for writing.

    A window partitioned by sub-bucket then needs no additional shuffle.
    """
    return rows.withColumn(
        SUB_BUCKET_COLUMN, compute_sub_bucket(table, keys)
    ).repartitionByRange(SUB_BUCKET_COLUMN)


def build_shared_partitioner(
    table: Table, keys: Sequence[str], *input_dfs: DataFrame
) -> Partitioner:
    """Build a function like `repartition_by_sub_bucket` that co-partitions multiple inputs.

    Grouping or joining on the added `COPARTITION_COLUMNS` and the keys then needs no additional
    shuffle and leaves the rows partitioned for writing. The inputs are counted eagerly to
    allocate tasks to each bucket in proportion to its row count.
    """
    bucket_dfs = (
        df.select(_compute_bucket(table).alias(BUCKET_COLUMN)) for df in input_dfs
    )
    bucket_sizes = dict(
        reduce(DataFrame.union, bucket_dfs).groupBy(BUCKET_COLUMN).count().collect()
    )
    total_rows = max(sum(bucket_sizes.values()), 1)
    num_partitions = get_shuffle_partition_count(input_dfs[0].sparkSession, total_rows)

    partitions_per_bucket = [
        num_partitions * bucket_sizes.get(bucket, 0) / total_rows
        for bucket in range(NUM_BUCKETS)
    ]
    bucket_offset = F.get(
        F.lit(list(accumulate(partitions_per_bucket, initial=0.0))),
        _compute_bucket(table),
    )
    bucket_width = F.get(F.lit(partitions_per_bucket), _compute_bucket(table))
    position = (
        bucket_offset
        + bucket_width
        * (F.col(SUB_BUCKET_COLUMN) % SUB_BUCKETS_PER_BUCKET)
        / SUB_BUCKETS_PER_BUCKET
    )
    partition_id = F.least(position.cast("int"), F.lit(num_partitions - 1))

    def copartition(rows: DataFrame) -> DataFrame:
        assigned_df = rows.withColumn(
            SUB_BUCKET_COLUMN, compute_sub_bucket(table, keys)
        ).withColumn(TASK_COLUMN, partition_id)
        return assigned_df.repartitionById(num_partitions, TASK_COLUMN)

    return copartition


def get_copartition_columns(rows: DataFrame) -> list[str]:
    """Return any `COPARTITION_COLUMNS` present in `rows`; see `build_shared_partitioner`."""
    return [name for name in COPARTITION_COLUMNS if name in rows.columns]


def repartition_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance so that few tasks write each partition, while skewed partitions are still split."""
    if table.bucket_keys:
        return (
            rows.withColumn(BUCKET_COLUMN, _compute_bucket(table))
            .hint("rebalance", BUCKET_COLUMN)
            .drop(BUCKET_COLUMN)
        )
    return (
        rows.hint("rebalance", table.partitioned_by) if table.partitioned_by else rows
    )


def write_folder(
    spark: SparkSession,
    table: Table,
    rows: DataFrame,
    folder: str,
    gathered: bool = False,
) -> DataFrame:
    """Write the rows to a new directory using the table's layout and read them back.

    Set `gathered` to skip the shuffle if the rows are already partitioned by sub-bucket or by
    `repartition_for_write`. Each file is sorted by the bucket keys to improve compression.
    """
    partition_column = BUCKET_COLUMN if table.bucket_keys else table.partitioned_by
    if not partition_column:
        return write_and_reread(rows, folder, spark, COMPACT_CODEC)
    partitioned_df = rows if gathered else repartition_for_write(table, rows)
    if table.bucket_keys:
        partitioned_df = partitioned_df.withColumn(
            BUCKET_COLUMN, _compute_bucket(table)
        )
    partitioned_df = partitioned_df.sortWithinPartitions(
        partition_column, *table.bucket_keys
    )
    partitioned_df.write.partitionBy(partition_column).parquet(
        folder, compression=COMPACT_CODEC
    )
    return (
        spark.read.schema(partitioned_df.schema).parquet(folder).select(*rows.columns)
    )


def scan_folders(
    spark: SparkSession,
    table: Table,
    folders: Sequence[str],
    buckets: list[int] | None = None,
) -> DataFrame:
    """Read the table's rows from `folders`. If `buckets` is given, prune all other buckets."""
    if not folders:
        return create_empty_table(spark, table)
    if not (table.bucket_keys or table.partitioned_by):
        return spark.read.schema(table.ddl).parquet(*folders)
    reader = spark.read.schema(f"{table.ddl}, {BUCKET_COLUMN} int")
    df = reduce(DataFrame.unionByName, map(reader.parquet, folders))
    if buckets is not None:
        df = df.filter(
            F.col(BUCKET_COLUMN).isin(buckets) | F.col(BUCKET_COLUMN).isNull()
        )
    return df.select(*table.columns)


def find_matching_buckets(
    table: Table, lookup_df: DataFrame, keys: Sequence[str]
) -> list[int] | None:
    """Return the buckets that may contain the lookup keys, or None if `keys` cannot prune."""
    if not table.bucket_keys or not set(table.bucket_keys) <= set(keys):
        return None
    return sorted(lookup_df.agg(F.collect_set(_compute_bucket(table))).first()[0])


def _compute_bucket(table: Table) -> Column:
    return F.pmod(F.xxhash64(*table.bucket_keys), F.lit(NUM_BUCKETS)).cast("int")
