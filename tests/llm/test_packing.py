import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfleet.llm.packing import (
    BatchShape,
    fill_batches,
    optimal_bucket_lengths,
    plan_batches,
)
from tests.llm.corpora import with_clashing_columns

BATCH_SHAPE = BatchShape(max_length=16, buckets=3, token_budget=50)


def padding(histogram, bucket_lengths):
    return sum(
        count * (min(x for x in bucket_lengths if x >= n) - n)
        for n, count in histogram.items()
    )


def compute_min_padding(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    return min(
        padding(histogram, [*bucket_lengths, max_length])
        for bucket_lengths in candidates
    )


def create_token_counts_df(spark, rows):
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, size long")
    )
    return docs_df.withColumn("n_tokens", F.col("size"))


def test_bucket_lengths_minimize_padding():
    rng = random.Random(0)
    for _ in range(300):
        lengths = sorted(rng.sample(range(1, 60), rng.randrange(1, 11)))
        counts = [rng.choice([1, 1, 2, 50]) for _ in lengths]
        num_buckets = rng.randrange(1, 7)
        bucket_lengths = optimal_bucket_lengths(
            np.array(lengths), np.array(counts), num_buckets
        )
        histogram = dict(zip(lengths, counts))
        assert len(set(bucket_lengths)) == len(bucket_lengths) <= num_buckets
        assert padding(histogram, bucket_lengths) == compute_min_padding(
            histogram, num_buckets
        )


def test_every_token_is_packed_once_within_token_budget(spark):
    rng = random.Random(0)
    rows = [(n, rng.choice([5, rng.randrange(1, 40)])) for n in range(400)]
    rows += [(400, 10_000), (401, 32), (None, 7), (3, 9), (3, 9), (402, 0), (403, None)]
    plan = plan_batches(create_token_counts_df(spark, rows), BATCH_SHAPE).collect()
    tokens = Counter(
        (r.doc_id, r.token_start + offset) for r in plan for offset in range(r.n_tokens)
    )
    assert tokens == Counter(
        (doc_id, pos) for doc_id, size in rows for pos in range(size or 0)
    )
    assert sorted(row.doc_id for row in plan if row.batch_id is None) == [402, 403]

    batches = defaultdict(list)
    for row in (row for row in plan if row.n_tokens):
        assert row.padding == row.bucket_length - row.n_tokens >= 0
        batches[row.batch_id, row.bucket_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    free_slots = [50 // length - len(slots) for (_, length), slots in batches.items()]
    assert min(free_slots) == 0 and sum(map(bool, free_slots)) <= BATCH_SHAPE.buckets
    histogram = Counter(row.n_tokens for row in plan if row.n_tokens)
    assert sum(row.padding or 0 for row in plan) == compute_min_padding(
        histogram, BATCH_SHAPE.buckets
    )


def test_batch_plan_depends_on_seed_but_not_partitioning(spark, configure):
    docs_df = create_token_counts_df(spark, [(n, n % 23) for n in range(300)])
    baseline = Counter(plan_batches(docs_df, BATCH_SHAPE).collect())
    configure({"spark.sql.shuffle.partitions": "37"})
    assert (
        Counter(plan_batches(docs_df.repartition(5), BATCH_SHAPE).collect()) == baseline
    )
    assert Counter(plan_batches(docs_df, BATCH_SHAPE, seed=1).collect()) != baseline


def test_fill_batches_pads_sequences_to_equal_length(spark):
    rows = [(1, [1, 2, 3, 4, 5, 6]), (2, [7, 8, 9])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    plan_df = plan_batches(
        encoded_df.withColumn("n_tokens", F.size("token_ids")), BatchShape(4, 1, 12)
    )
    [batch] = fill_batches(plan_df, encoded_df).collect()
    assert sorted(zip(batch.doc_ids, batch.lengths, batch.input_ids)) == [
        (1, 2, [5, 6, 0, 0]),
        (1, 4, [1, 2, 3, 4]),
        (2, 3, [7, 8, 9, 0]),
    ]


def test_empty_table_and_invalid_batch_shape(spark):
    assert not plan_batches(create_token_counts_df(spark, [])).collect()
    with pytest.raises(ValueError, match="longest sequence"):
        BatchShape(max_length=100, token_budget=99)
