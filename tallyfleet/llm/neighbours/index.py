"""Build and search a sharded graph index stored as a table. Inputs have `vec_id` and `embedding`.

Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null
or non-finite component. Only vectors of the same dimension are compared. Other columns are
ignored, and empty input produces no rows.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfleet.llm.neighbours.graph import BATCH_ROWS, NO_NODE, Graph, GraphShape
from tallyfleet.llm.support.arrays import (
    counts_to_offsets,
    to_list_array,
    differs_from_previous,
    expand_runs,
)
from tallyfleet.operators.ordered import top_n_per_group
from tallyfleet.operators.python_tasks import repartition_across_cores
from tallyfleet.sources.scratch import Scratch

SHARD_ROWS = 8192
QUERIES_PER_BLOCK = 16384
SEARCH_BEAM = 96
INDEX_SCHEMA = (
    "shard int, vec_id long, embedding array<double>, node int, edges array<int>"
)


def build_index(
    vectors: DataFrame, shape: GraphShape = GraphShape(), shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Index the valid vectors, returning each with its `shard`, graph `node` and node `edges`.

    Rows are sharded by a hash of the id, so a frequent vector cannot cause skew. Identical
    vectors in a shard share a node, and duplicate ids keep only their smallest vector. The result
    is materialised, and can be saved as Parquet and searched later.
    """

    def build_shard_graph(table: pa.Table) -> pa.Table:
        table = table.sort_by([("draw", "ascending"), ("vec_id", "ascending")])
        embeddings = _to_embedding_matrix(table)
        _, first_indices, inverse = np.unique(
            embeddings, axis=0, return_index=True, return_inverse=True
        )
        nodes = np.argsort(np.argsort(first_indices))[inverse].astype(np.int32)
        edges = Graph.build(embeddings[np.sort(first_indices)], shape).edges[nodes]
        adjacency_lists = to_list_array(
            edges[edges != NO_NODE], counts_to_offsets((edges != NO_NODE).sum(axis=1))
        )
        table = table.select(["shard", "vec_id", "embedding"])
        return table.append_column("node", pa.array(nodes)).append_column(
            "edges", adjacency_lists
        )

    valid_vectors = _filter_valid_vectors(vectors).withColumn(
        "draw", F.xxhash64("vec_id")
    )
    num_shards = _group_count(valid_vectors, shard_rows)
    shards = valid_vectors.withColumn(
        "shard", F.pmod("draw", F.lit(num_shards)).cast("int")
    )
    shards = _deduplicate_by_id(shards.repartitionById(num_shards, "shard"), "shard")
    index = shards.groupBy("shard", F.size("embedding")).applyInArrow(
        build_shard_graph, INDEX_SCHEMA
    )
    return Scratch(vectors.sparkSession).keep(index)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = SEARCH_BEAM,
    block_rows: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Find the `k` approximate nearest neighbours of each query, excluding its own id.

    Returns `query_id`, `rank`, `vec_id` and `score`, the exact Euclidean distance in double
    precision. Ties go to the smaller id. Queries are deduplicated by id, and every query block
    searches every shard. Search is exact in shards with at most `beam_width` distinct vectors.
    """

    def search_block(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(shard) and len(query_block):
            results += _search_shard(shard, query_block, k, max(beam_width, k + 1))
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    queries = _deduplicate_by_id(_filter_valid_vectors(queries))
    num_blocks = _group_count(queries, block_rows)
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    cogroup_inputs = (
        index.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        ),
        queries.select(
            F.explode(F.sequence(F.lit(0), F.lit(last_shard))).alias("shard"),
            F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int").alias("block"),
            F.col("vec_id").alias("query_id"),
            "embedding",
        ),
    )
    group_keys = ["shard", "block", "length"]
    grouped_index, grouped_queries = (
        repartition_across_cores(
            df.withColumn("length", F.size("embedding")), *group_keys
        ).groupBy(*group_keys)
        for df in cogroup_inputs
    )
    candidates = grouped_index.cogroup(grouped_queries).applyInArrow(
        search_block, "query_id long, vec_id long, score double"
    )
    nearest = top_n_per_group(candidates, ["query_id"], ["score", "vec_id"], k)
    return nearest.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _search_shard(shard: pa.Table, query_block: pa.Table, k: int, beam_width: int):
    """Yield (query ids, vector ids, distances) for each query's top `k` matches in this shard."""
    shard = shard.sort_by([("node", "ascending"), ("vec_id", "ascending")])
    ids = shard["vec_id"].to_numpy()
    node_starts = np.flatnonzero(differs_from_previous(shard["node"].to_numpy()))
    # Only a node's first k duplicates can make the top k. Take one extra in case one is the query.
    candidate_counts = np.append(
        np.minimum(np.diff(node_starts, append=len(ids)), k + 1), 0
    )
    nodes = shard.take(node_starts)
    embeddings = _to_embedding_matrix(nodes)
    adjacency_lists = nodes["edges"].combine_chunks()
    degrees = adjacency_lists.value_lengths().to_numpy()
    edges = np.full((len(embeddings), degrees.max()), NO_NODE, np.int32)
    edges[expand_runs(degrees)] = adjacency_lists.flatten()
    graph = Graph(embeddings, edges)
    for start in range(0, len(query_block), BATCH_ROWS):
        batch = query_block.slice(start, BATCH_ROWS)
        queries = _to_embedding_matrix(batch)
        beams = graph.search(queries, beam_width)
        for query_id, query, beam_nodes in zip(
            batch["query_id"].to_numpy(), queries, beams
        ):
            scores = np.sqrt(
                np.cumsum((embeddings[beam_nodes] - query) ** 2, axis=1)[:, -1]
            )
            beam_indices, offsets = expand_runs(candidate_counts[beam_nodes])
            candidate_ids = ids[node_starts[beam_nodes[beam_indices]] + offsets]
            scores = scores[beam_indices]
            order = np.lexsort((candidate_ids, scores))
            top_k = order[candidate_ids[order] != query_id][:k]
            yield np.full(len(top_k), query_id), candidate_ids[top_k], scores[top_k]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _deduplicate_by_id(df: DataFrame, *partition_cols: str) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols, "vec_id").orderBy("embedding")
    )
    return df.withColumn("turn", row_number).filter(F.col("turn") == 1).drop("turn")


def _group_count(df: DataFrame, rows_per_group: int) -> int:
    return max(1, math.ceil(df.count() / rows_per_group))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
