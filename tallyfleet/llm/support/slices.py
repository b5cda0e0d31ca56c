"""Process rows in Python in Arrow slices of a few megabytes. A larger row gets its own slice."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfleet.llm.support.rows import temp_column_name

BATCH_BYTES = 2 * 2**20
# Leave headroom, because Spark closes a batch only after it exceeds the size limit.
SLICE_BYTES = 3 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_arrow_columns(
    rows: DataFrame,
    value: Column,
    compute_columns: Callable[[pa.Array], Sequence],
    ddl: str,
) -> DataFrame:
    """Add the columns that `compute_columns` returns for Arrow arrays of `value`."""
    schema = StructType.fromDDL(ddl)
    result_col = temp_column_name()
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_slices(batches):
            yield pa.record_batch(
                list(compute_columns(batch)), schema=arrow_schema
            ).to_struct_array()

    _set_default_arrow_batch_size(rows)
    # Mark the UDF nondeterministic so a filter on its result doesn't make Spark evaluate it twice.
    rows = rows.withColumn(
        result_col, F.arrow_udf(process_batches, schema).asNondeterministic()(value)
    )
    return rows.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def map_slices(
    rows: DataFrame, map_fn: Callable[[pa.RecordBatch], Iterable[Sequence]], ddl: str
) -> DataFrame:
    """Apply `map_fn` to each slice and build a DataFrame from the column lists it yields."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches):
            for columns in map_fn(batch):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    _set_default_arrow_batch_size(rows)
    return rows.mapInArrow(process_batches, schema)


def iter_slices(batches: Iterable) -> Iterator:
    """Yield Arrow arrays or record batches, halved until each fits `SLICE_BYTES` or has one row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
            yield from iter_slices([batch[: len(batch) // 2], batch[len(batch) // 2 :]])
        elif len(batch):
            yield batch


def _set_default_arrow_batch_size(rows: DataFrame) -> None:
    """Cap the batch size unless already set, as Spark keeps several off-heap copies of a batch."""
    conf = rows.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
