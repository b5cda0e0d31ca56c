import math

import numpy as np
import pytest

from tallyfleet.llm.neighbours import GraphShape, build_index, search
from tallyfleet.llm.neighbours.graph import NO_NODE, Graph
from tests.llm.corpora import with_clashing_columns


def create_vectors_df(spark, rows):
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return with_clashing_columns(vectors_df)


def brute_force_knn(rows, query_ids, k=10):
    points = dict(rows)
    for query_id in query_ids:
        query = points[query_id]
        candidate_ids = (
            n for n in points if n != query_id and len(points[n]) == len(query)
        )
        squared_dists = (
            (sum((a - b) ** 2 for a, b in zip(query, points[n])), n)
            for n in candidate_ids
        )
        for rank, (squared_dist, vec_id) in enumerate(sorted(squared_dists)[:k], 1):
            yield query_id, rank, vec_id, pytest.approx(
                math.sqrt(squared_dist), rel=1e-12
            )


def collect_nearest_neighbours(spark, rows, query_stride, shard_rows=8192, **options):
    vectors_df = create_vectors_df(spark, rows)
    index = build_index(vectors_df, shard_rows=shard_rows)
    neighbours_df = search(
        index, vectors_df.filter(f"vec_id % {query_stride} = 0"), **options
    )
    return sorted(map(tuple, neighbours_df.collect()))


@pytest.mark.parametrize("clustered_share", [0, 1 / 3])
def test_recall_against_brute_force(spark, clustered_share):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(4000, 48))
    in_cluster = rng.random(len(points)) < clustered_share
    points[in_cluster] = points[0] + points[in_cluster] / 20
    rows = list(enumerate(points.tolist()))
    approx_pairs = {
        (query_id, n)
        for query_id, _, n, _ in collect_nearest_neighbours(
            spark, rows, 100, shard_rows=2000
        )
    }
    exact_pairs = {
        (query_id, n)
        for query_id, _, n, _ in brute_force_knn(rows, range(0, 4000, 100))
    }
    assert len(approx_pairs) == len(exact_pairs)
    assert len(approx_pairs & exact_pairs) >= 0.95 * len(exact_pairs)


def test_handles_ties_and_duplicate_vectors_across_shards_and_blocks(spark):
    rows = [
        (n, [1.0, 1.0] if n % 3 else [float(n % 7 + 1), float(n % 5)])
        for n in range(-90, 300)
    ]
    results = collect_nearest_neighbours(spark, rows, 10, shard_rows=80, block_rows=15)
    assert results == list(brute_force_knn(rows, range(-90, 300, 10)))


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [3e38, 0.0]),
        (2, [0.0, -1e-30]),
        (10, [1.0]),
        (11, [2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = (
        valid_rows
        + valid_rows[:2]
        + [(20 + 10 * n, vector) for n, vector in enumerate(invalid_vectors)]
    )
    rows += [(None, [1.0, 0.0]), (100, [1.0, 2.0, 3.0])]
    assert collect_nearest_neighbours(spark, rows, 10) == list(
        brute_force_knn(valid_rows, [0, 10])
    )


def test_empty_table(spark):
    assert not collect_nearest_neighbours(spark, [], 1)


def test_strict_pruning_limits_degree_and_higher_alpha_adds_edges():
    points = np.random.default_rng(0).normal(size=(600, 2))
    strict, relaxed = (
        Graph.build(points, GraphShape(12, 24, alpha)) for alpha in (1.0, 2.0)
    )
    degrees = [(graph.edges != NO_NODE).sum(axis=1) for graph in (strict, relaxed)]
    assert degrees[0][-1] <= 7
    assert degrees[0].mean() < degrees[1].mean() and degrees[1].max() == 13
    assert (relaxed.search(points[:200], 8)[:, 0] == np.arange(200)).all()
