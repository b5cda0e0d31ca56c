"""Distributed connected components for graphs that may not fit on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.llm.support.groups import with_group_aggregates
from tallyfleet.sources.scratch import Scratch


def connected_components(edge_list: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each `node` of a two-column edge list with the minimum id in its `component`.

    The minimum node itself is omitted. In each iteration a node takes its smallest lower
    neighbour as its parent, reconnects its other lower neighbours to that parent, and links to
    its grandparent (pointer jumping). The edge count never grows, and path lengths halve until
    the graph is a star forest.
    """
    edges = scratch.keep(_orient_edges(edge_list.toDF("one", "other")))
    while not _is_star_forest(edges):
        edges = scratch.keep(_contract_edges(edges))
    return edges.toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    is_inner = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .count()
        == 0
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    columns = ["via", "one", "offer"]
    lower_neighbours = edges.select("high", "low", "low").toDF(*columns)
    parents = edges.groupBy("high").agg(F.min("low").alias("low"))
    grandparent_lookups = parents.select("low", "high", F.lit(None).cast("long")).toDF(
        *columns
    )
    resolved = with_group_aggregates(
        lower_neighbours.union(grandparent_lookups),
        ["via"],
        ["one"],
        parent=(F.min, "offer"),
    )
    return _orient_edges(
        resolved.select("one", F.coalesce("parent", "via").alias("other"))
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = {"high": F.greatest("one", "other"), "low": F.least("one", "other")}
    return (
        edges.filter(F.col("one") != F.col("other"))
        .withColumns(endpoints)
        .drop("one", "other")
    )
