"""Trace split tokens back to their root tokens."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.numbers import zero_if_null
from tallyfleet.operators.joins import lookup
from tallyfleet.schemas import MISSING_COLUMN
from tallyfleet.sources.scratch import Scratch

# Joins between checkpoints. With three, each pass quadruples the length of unresolved paths.
HOPS_PER_PASS = 3


def trace_lineage(token_records: DataFrame) -> DataFrame:
    """Return each token's `root_id` and its depth in `generations`, with no depth limit.

    `lineage` is 'rooted' if the root is a token without a parent, 'orphaned' if the root id has
    no record, and 'cyclic' if the ancestry contains a cycle.

    Each token's path is extended with the path of the ancestor it has reached (pointer jumping),
    so the number of passes is logarithmic in the depth. Each pass reads only the previous pass's
    checkpoint from shared storage, which shrinks as paths are resolved.
    """
    with Scratch(token_records.sparkSession) as scratch:
        return Scratch(token_records.sparkSession).keep(
            _resolve_lineage_roots(token_records, scratch)
        )


def _resolve_lineage_roots(token_records: DataFrame, scratch: Scratch) -> DataFrame:
    is_pending = F.col("lineage").isNull()
    generations = F.col("generations")
    paths = scratch.keep(_build_parent_edges(token_records))
    resolved_dfs = [paths.filter(~is_pending)]
    depth_bound = 1
    while True:
        is_newly_resolved = ~is_pending & (generations >= depth_bound)
        paths, metrics = scratch.keep_and_measure(
            _run_traversal_pass(paths),
            deepest=F.max(F.when(is_newly_resolved, generations)),
        )
        resolved_dfs.append(paths.filter(is_newly_resolved))
        depth_bound *= HOPS_PER_PASS + 1
        # Exactly the paths shorter than `depth_bound` are resolved. Any longer acyclic path goes
        # through a token at depth `depth_bound - 1`, so if there is none, the rest are cyclic.
        if metrics["deepest"] != depth_bound - 1:
            break
    return reduce(DataFrame.union, [*resolved_dfs, paths.filter(is_pending)]).select(
        "token_id",
        F.coalesce("lineage", F.lit("cyclic")).alias("lineage"),
        F.when(~is_pending, F.col("root_id")).alias("root_id"),
        F.when(~is_pending, generations.cast("int")).alias("generations"),
    )


def _build_parent_edges(token_records: DataFrame) -> DataFrame:
    """Build the edge from each token to its parent, using the latest record on conflicts."""
    parent = F.when(~F.col("parent").isin("", MISSING_COLUMN), F.col("parent"))
    return (
        token_records.filter(F.col("token_id") != MISSING_COLUMN)
        .groupBy("token_id")
        .agg(F.max_by("parent_token_id", F.struct("updated_at", "id")).alias("parent"))
        .select(
            "token_id",
            F.when(parent.isNull(), "rooted").alias("lineage"),
            F.coalesce(parent, "token_id").alias("root_id"),
            parent.isNotNull().cast("bigint").alias("generations"),
        )
    )


def _run_traversal_pass(paths: DataFrame) -> DataFrame:
    """Extend the pending paths and retain the resolved paths that they may still reach."""
    is_pending = F.col("lineage").isNull()
    pending_paths = paths.filter(is_pending)
    frontier = pending_paths.select(F.col("root_id").alias("token_id")).distinct()
    for _ in range(HOPS_PER_PASS):
        pending_paths = _extend_paths(pending_paths, paths)
    return pending_paths.unionByName(
        paths.filter(~is_pending).join(frontier, "token_id", "left_semi")
    )


def _extend_paths(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each pending path with the known path of the ancestor it has reached."""
    ancestor_paths = known_paths.select(
        F.col("token_id").alias("root_id"),
        F.struct("lineage", "root_id", "generations").alias("onward"),
    )
    ancestor_path = F.when(F.col("lineage").isNull(), F.col("onward"))
    lineage_status = F.when(ancestor_path.isNull(), "orphaned").otherwise(
        ancestor_path.lineage
    )
    return lookup(paths, ancestor_paths, ["root_id"]).select(
        "token_id",
        F.coalesce("lineage", lineage_status).alias("lineage"),
        F.coalesce(ancestor_path.root_id, "root_id").alias("root_id"),
        (F.col("generations") + zero_if_null(ancestor_path.generations)).alias(
            "generations"
        ),
    )
