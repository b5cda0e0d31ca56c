"""Streaming deduplication that tolerates heavily skewed keys."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on `keys`, emitting a row when its key is first seen. Nulls compare equal.

    Unlike batch deduplication, Spark's streaming deduplication shuffles every row, so a burst of
    redeliveries would all go to one task. Each Arrow batch is deduplicated first to limit skew.
    """
    keys = list(keys)

    def deduplicate_locally(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_locally, stream_df.schema).dropDuplicates(
        keys
    )
