"""Corpus-wide aggregation over high-cardinality keys, such as shingles (about one per word).

Emitting a row per key, with its document and position, would shuffle many times the corpus size.
Instead, documents are grouped into shards of a few megabytes. Each shard pre-aggregates its
values by key and sends them, packed by key range, to a single Spark aggregation. Results come
back in the order sent, so keys carry no source metadata and a hot key costs one entry per shard.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfleet.functions.numbers import total
from tallyfleet.llm.support.arrays import (
    to_binary_array,
    differs_from_previous,
    utf8_bytes,
)
from tallyfleet.llm.support.rows import text_or_empty

SHARD_BYTES = 4 * 2**20
# Shards are hash-partitioned across tasks, so several per core are needed to keep all cores busy.
SHARDS_PER_CORE = 3
# Estimated per-row overhead, excluding the text.
ROW_BYTES = 64


class KeyedAggregate:
    """Values aggregated by key. `values[places]` maps each input to its key's aggregate.

    Keys are 64-bit hashes, but only the key range and the low 32 bits are shuffled. About one
    key in several thousand collides as a result, consistently across shards, which is acceptable
    for candidate generation. For exact aggregates, pass a secondary hash as `checks`.
    """

    def __init__(self, reducer: np.ufunc, values, keys: np.ndarray, checks=None):
        key_arrays = [keys] if checks is None else [keys, checks]
        order = np.argsort(keys) if checks is None else np.lexsort((checks, keys))
        is_group_start = differs_from_previous(
            *(key_array[order] for key_array in key_arrays)
        )
        group_starts = np.flatnonzero(is_group_start)
        self.keys = keys[order[group_starts]]
        self.checks = None if checks is None else checks[order[group_starts]]
        values = np.broadcast_to(np.asarray(values, np.int64), keys.shape)
        self.values = reducer.reduceat(values[order], group_starts)
        self.places = np.empty(len(keys), np.int64)
        self.places[order] = np.cumsum(is_group_start) - 1


class Shards:
    """Rows hash-partitioned on `partition_cols` into shards of at most about `SHARD_BYTES`."""

    def __init__(
        self, rows: DataFrame, total_bytes: int, partition_cols: Sequence[str]
    ):
        cores = rows.sparkSession.sparkContext.defaultParallelism
        self.count = max(SHARDS_PER_CORE * cores, math.ceil(total_bytes / SHARD_BYTES))
        shard_id = F.pmod(F.xxhash64(*partition_cols), F.lit(self.count)).cast("int")
        self._groups = rows.withColumn("shard", shard_id).groupBy("shard")

    @classmethod
    def of_texts(cls, docs: DataFrame) -> "Shards":
        """Shard the `doc_id` and `text` columns, treating null text as empty."""
        texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        row_size = F.octet_length("text").cast("long") + ROW_BYTES
        return cls(texts, texts.agg(total(row_size)).first()[0], texts.columns)

    def apply(
        self, shard_fn: Callable[..., Sequence], ddl: str, *aggregate_dfs: DataFrame
    ) -> DataFrame:
        """Build a DataFrame from the columns `shard_fn(shard, *aggregates)` returns per shard.

        `aggregates` holds the shard's values from each `pool` result in `aggregate_dfs`.
        """
        schema = StructType.fromDDL(ddl)
        arrow_schema = to_arrow_schema(schema)
        num_aggregates = len(aggregate_dfs)

        def process_shard(shard: pa.Table, results: pa.Table) -> pa.Table:
            aggregates = [
                _unpack_totals(results, index) for index in range(num_aggregates)
            ]
            return pa.table(list(shard_fn(shard, *aggregates)), schema=arrow_schema)

        if not aggregate_dfs:
            return self._groups.applyInArrow(
                lambda shard: process_shard(shard, None), schema
            )
        tagged_dfs = (
            df.withColumn("pool", F.lit(index))
            for index, df in enumerate(aggregate_dfs)
        )
        results_by_shard = reduce(DataFrame.unionByName, tagged_dfs).groupBy("sender")
        return self._groups.cogroup(results_by_shard).applyInArrow(
            process_shard, schema
        )

    def pool(
        self,
        partial_agg_fn: Callable[..., KeyedAggregate],
        reducer: np.ufunc,
        *aggregate_dfs: DataFrame
    ) -> DataFrame:
        """Reduce the output of `partial_agg_fn(shard, *aggregates)` by key across all shards.

        Pass the result to a later `apply` or `pool`, where each shard receives one global
        aggregate for each entry in the `values` of its own partial aggregate.
        """
        num_ranges = self.count

        def pack_shard(shard: pa.Table, *aggregates: np.ndarray) -> list:
            return _pack_aggregate(
                partial_agg_fn(shard, *aggregates),
                shard["shard"][0].as_py(),
                num_ranges,
            )

        packed_schema = (
            "sender int, key_range int, keys binary, checks binary, values binary"
        )
        return (
            self.apply(pack_shard, packed_schema, *aggregate_dfs)
            .groupBy("key_range")
            .applyInArrow(
                lambda entries: _reduce_key_range(entries, reducer),
                "sender int, key_range int, totals binary",
            )
        )


def _pack_aggregate(aggregate: KeyedAggregate, shard_id: int, num_ranges: int) -> list:
    key_ranges = (aggregate.keys >> np.uint64(32)) * np.uint64(num_ranges) >> np.uint64(
        32
    )
    range_starts = np.flatnonzero(differs_from_previous(key_ranges))
    offsets = np.append(range_starts, len(key_ranges))
    return [
        np.full(len(range_starts), shard_id),
        key_ranges[range_starts],
        to_binary_array(aggregate.keys.astype(np.uint32), offsets),
        (
            pa.nulls(len(range_starts))
            if aggregate.checks is None
            else to_binary_array(aggregate.checks, offsets)
        ),
        to_binary_array(aggregate.values, offsets),
    ]


def _reduce_key_range(entries: pa.Table, reducer: np.ufunc) -> pa.Table:
    values, offsets = utf8_bytes(entries["values"])
    keys = utf8_bytes(entries["keys"])[0].view(np.uint32)
    checks = utf8_bytes(entries["checks"])[0].view(np.uint64)
    aggregate = KeyedAggregate(
        reducer, values.view(np.int64), keys, checks if len(checks) else None
    )
    totals = to_binary_array(aggregate.values[aggregate.places], offsets // 8).cast(
        pa.binary()
    )
    return entries.select(["sender", "key_range"]).append_column("totals", totals)


def _unpack_totals(results: pa.Table, aggregate_index: int) -> np.ndarray:
    entries = results.filter(pc.equal(results["pool"], aggregate_index)).sort_by(
        "key_range"
    )
    return utf8_bytes(entries["totals"])[0].view(np.int64)
