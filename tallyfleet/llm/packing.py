"""Batch sequences by length, minimising padding for a given number of buckets.

Every sequence is padded to its bucket's length, so training sees only a few tensor shapes. Bucket
lengths are chosen by dynamic programming over the sequence length histogram, which has at most
`max_length` rows regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.llm.support.arrays import counts_to_offsets
from tallyfleet.llm.support.groups import task_count
from tallyfleet.operators.ordered import (
    collect_sorted_list,
    running_count,
    with_running_aggregates,
)
from tallyfleet.sources.scratch import Scratch

# Approximate maximum number of rows per block when numbering sequences.
BLOCK_ROWS = 2**20


@dataclass(frozen=True)
class BatchShape:
    """The longest sequence, the most buckets, and the most tokens in a batch, padding included."""

    max_length: int = 4096
    buckets: int = 16
    token_budget: int = 65536

    def __post_init__(self):
        if not 1 <= self.max_length <= self.token_budget or self.buckets < 1:
            raise ValueError(
                "There must be a bucket, and a batch must hold the longest sequence."
            )


def plan_batches(
    docs: DataFrame, shape: BatchShape = BatchShape(), seed: int = 0
) -> DataFrame:
    """Build a batch plan with one row per sequence from each document's `doc_id` and `n_tokens`.

    Each document is split into `segment`s of at most `max_length` tokens, each with its own
    `token_start` and `n_tokens`; nothing is truncated. A sequence is assigned the smallest `bucket`
    that fits it, `padding` up to `bucket_length`, and a `slot` in a `batch_id`. Only a bucket's
    last batch can be partial. A hash of the id and `seed` determines ordering and breaks ties.

    A document with a null count or no tokens produces one row with 0 tokens and no batch.
    Duplicate rows and null ids are treated like any other row and get their own slots. Empty
    input produces no rows. Other columns are ignored.
    """
    token_count = F.greatest(F.col("n_tokens").cast("long"), F.lit(0))
    doc_lengths = Scratch(docs.sparkSession).keep(
        docs.select("doc_id", token_count.alias("total"))
    )
    last_segment = F.greatest(F.ceil(F.col("total") / shape.max_length) - 1, F.lit(0))
    start = F.col("segment") * shape.max_length
    sequences = doc_lengths.withColumn(
        "segment", F.explode(F.sequence(F.lit(0), last_segment))
    ).select(
        "doc_id",
        "segment",
        start.alias("token_start"),
        F.least(F.col("total") - start, F.lit(shape.max_length)).alias("n_tokens"),
    )
    has_tokens = F.col("n_tokens") > 0
    assigned = _assign_batch_slots(sequences.filter(has_tokens), shape, seed)
    return assigned.unionByName(sequences.filter(~has_tokens), allowMissingColumns=True)


def fill_batches(plan: DataFrame, encoded: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per planned batch, with `doc_ids`, `lengths` and padded `input_ids`.

    `encoded` must have exactly one row of `token_ids` for each `doc_id` in the plan.
    """
    start, length, padding = (
        F.col(c).cast("int") for c in ("token_start", "n_tokens", "padding")
    )
    segment_tokens = F.slice("token_ids", start + 1, length)
    padded = F.concat(segment_tokens, F.array_repeat(F.lit(pad_id), padding))
    return (
        plan.filter(F.col("batch_id").isNotNull())
        .join(encoded.select("doc_id", "token_ids"), "doc_id")
        .groupBy("batch_id", "bucket_length")
        .agg(
            collect_sorted_list(F.col("doc_id"), "slot").alias("doc_ids"),
            collect_sorted_list(F.col("n_tokens"), "slot").alias("lengths"),
            collect_sorted_list(padded, "slot").alias("input_ids"),
        )
    )


def optimal_bucket_lengths(
    lengths: np.ndarray, counts: np.ndarray, max_buckets: int
) -> list[int]:
    """Choose up to `max_buckets` bucket lengths from the ascending `lengths` to minimise padding.

    `cost[j]` is the minimum padded token count for the `j` shortest lengths using the buckets so
    far. The optimal start of the last bucket is non-decreasing in `j`, so each round can use
    divide and conquer.
    """
    cumulative_counts = counts_to_offsets(counts)
    num_lengths = len(lengths)
    cost = np.append(0, cumulative_counts[1:] * lengths)
    backpointers = []
    for _ in range(min(max_buckets, num_lengths) - 1):
        previous_cost = cost
        cost = cost.copy()
        starts = np.zeros(num_lengths + 1, np.int64)
        stack = [(1, num_lengths, 0, num_lengths - 1)]
        while stack:
            first, last, low, high = stack.pop()
            if first <= last:
                end = (first + last) // 2
                candidate_starts = slice(low, min(high, end - 1) + 1)
                bucket_sizes = (
                    cumulative_counts[end] - cumulative_counts[candidate_starts]
                )
                candidate_costs = (
                    previous_cost[candidate_starts] + bucket_sizes * lengths[end - 1]
                )
                cost[end], starts[end] = (
                    candidate_costs.min(),
                    low + candidate_costs.argmin(),
                )
                stack += (first, end - 1, low, starts[end]), (
                    end + 1,
                    last,
                    starts[end],
                    high,
                )
        backpointers.append(starts)
    ends = [num_lengths]
    for starts in reversed(backpointers):
        ends.append(starts[ends[-1]])
    return sorted(int(lengths[end - 1]) for end in ends if end)


def _assign_batch_slots(
    sequences: DataFrame, shape: BatchShape, seed: int
) -> DataFrame:
    histogram = sorted(sequences.groupBy("n_tokens").count().collect())
    lengths, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    bucket_lengths = np.array(
        optimal_bucket_lengths(lengths, counts, shape.buckets), np.int64
    )
    batch_sizes = shape.token_budget // bucket_lengths
    bucket_sizes = np.diff(
        counts_to_offsets(counts)[lengths.searchsorted(bucket_lengths, side="right")],
        prepend=0,
    )
    batch_offsets = counts_to_offsets(-(-bucket_sizes // batch_sizes))

    bucket = F.size(
        F.filter(
            _array_literal(bucket_lengths), lambda length: length < F.col("n_tokens")
        )
    )
    sort_hash = F.xxhash64(F.lit(seed), "doc_id", "segment")
    # Blocks are contiguous hash ranges, so the order is independent of the number of blocks.
    block_bits = max(
        task_count(sequences), int(counts.sum()) // BLOCK_ROWS
    ).bit_length()
    numbered = with_running_aggregates(
        sequences.withColumn("bucket", bucket),
        ["bucket"],
        F.shiftright(sort_hash, 64 - block_bits),
        [sort_hash, "doc_id", "segment", "n_tokens"],
        number=running_count(),
    )
    bucket_length, batch_size, batch_offset = (
        _array_literal(values)[F.col("bucket")]
        for values in (bucket_lengths, batch_sizes, batch_offsets)
    )
    index_in_bucket = F.col("number") - 1
    return numbered.select(
        *sequences.columns,
        "bucket",
        bucket_length.alias("bucket_length"),
        (bucket_length - F.col("n_tokens")).alias("padding"),
        (batch_offset + F.floor(index_in_bucket / batch_size)).alias("batch_id"),
        (index_in_bucket % batch_size).alias("slot"),
    )


def _array_literal(values: np.ndarray) -> Column:
    return F.lit(values.tolist()).cast("array<long>")
