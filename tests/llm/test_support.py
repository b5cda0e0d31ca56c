import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyfleet.llm.support import slices
from tallyfleet.llm.support.arrays import Words
from tallyfleet.llm.support.components import connected_components
from tallyfleet.llm.support.groups import (
    with_global_position,
    with_key_ranks,
    with_group_aggregates,
)
from tallyfleet.llm.support.shards import Shards, KeyedAggregate
from tallyfleet.sources.scratch import Scratch
from tests.llm.corpora import EDGE_CASE_ROWS, split_words

NO_SKEW_OPTIMIZATION_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 1000)
    return spark.range(30_000).withColumn("key", key)


def get_max_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_word_hashes_are_consistent_and_do_not_collide():
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        "a\x00 a \x00a aaaaaaaa aaaaaaaaa",
        "x" * 100_000,
    ]
    actual = Words(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert actual.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, actual.hashes)))
        == len(set(expected))
        == len(set(actual.hashes))
    )


def test_group_aggregates_spread_hot_key_across_partitions(skewed, configure):
    configure(NO_SKEW_OPTIMIZATION_CONF)
    aggregated_df = with_group_aggregates(
        skewed, ["key"], ["id"], rows=(F.sum, F.lit(1))
    )
    counts = Counter(row.key for row in skewed.collect())
    assert {(row.key, row.rows) for row in aggregated_df.collect()} == set(
        counts.items()
    )
    assert get_max_partition_fraction(aggregated_df) < 0.12


def test_key_ranks_preserve_order_and_spread_hot_key_across_partitions(
    skewed, configure
):
    configure(NO_SKEW_OPTIMIZATION_CONF)
    ranked_df = with_key_ranks(
        skewed.withColumn("value", F.col("key")), ["key"], ["id"]
    )
    pairs = sorted({(row.value, row.name) for row in ranked_df.collect()})
    assert len(pairs) == 1000
    assert [rank for _, rank in pairs] == sorted({rank for _, rank in pairs})
    assert get_max_partition_fraction(ranked_df) < 0.12


def test_global_positions_are_contiguous_and_ordered(spark, skewed, configure):
    configure(NO_SKEW_OPTIMIZATION_CONF)
    with Scratch(spark) as scratch:
        numbered_rows = with_global_position(skewed, ["key", "id"], scratch).collect()
    sorted_rows = sorted(numbered_rows, key=lambda row: (row.key, row.id))
    assert [row.position for row in sorted_rows] == list(range(30_000))


def test_each_shard_receives_global_totals_for_its_keys(skewed):
    def count_keys(shard):
        keys = shard["hash"].to_numpy().view(np.uint64)
        return KeyedAggregate(np.add, 1, keys, checks=keys)

    shards = Shards(skewed.withColumn("hash", F.xxhash64("key")), 50 * 2**20, ["id"])
    totals_df = shards.apply(
        lambda shard, totals: [shard["key"], totals[count_keys(shard).places]],
        "key long, total long",
        shards.pool(count_keys, np.add),
    )
    counts = Counter(row.key for row in skewed.collect())
    assert set(map(tuple, totals_df.collect())) == set(counts.items())


def test_connected_components_on_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(100, 600), 500)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1050)),
        (5, 5),
    ]
    with Scratch(spark) as scratch:
        components_df = connected_components(
            spark.createDataFrame(edges * 2, "a long, b long"), scratch
        )
        expected = dict.fromkeys(chain, 100) | dict.fromkeys(
            [*range(1000, 1050), 2000], 1000
        )
        del expected[100], expected[1000]
        assert sorted(map(tuple, components_df.collect())) == sorted(expected.items())


def test_slices_respect_byte_limit_without_splitting_rows(monkeypatch):
    monkeypatch.setattr(slices, "SLICE_BYTES", 100)
    texts = ["x" * size for size in (10, 10, 500, 10, 60, 60)]
    chunks = list(slices.iter_slices([pa.array(texts), pa.array([], pa.string())]))
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts
    assert all(len(chunk) == 1 or chunk.nbytes <= 100 for chunk in chunks)
