"""Helpers for the few tasks that Spark cannot run natively, such as opening a SQLite file."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 10_000


def flat_map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Apply `func` to each partition's rows to produce any number of tuples of the given schema.

    Input and output are streamed in Arrow batches, so neither is held fully in memory.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(func(row for batch in batches for row in batch.to_pylist()))
        while chunk := list(islice(results, ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows that are small but expensive to process across all cores.

    Spark sizes partitions by bytes and would otherwise process them all in a single task.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions), *keys
    )
