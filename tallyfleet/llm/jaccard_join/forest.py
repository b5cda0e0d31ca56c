"""Signature tree joins over families of candidates. One family may hold a third of the corpus.

A large family is split into partitions of bounded size, and each is first joined with one earlier
partition. This merges a large group of duplicates at linear cost. If several clusters remain, the
family is repartitioned by size and cluster, and the upper levels of its tree select the partition
pairs to compare.

Shared passages can also chain dissimilar documents into one huge family, which would require
comparing all partition pairs. Such a family is replaced by its candidate groups (`circle`): the
documents whose prefixes have a shingle with the same minimum document ID. Candidate groups
overlap, and every matching pair falls within one of them.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.numbers import total
from tallyfleet.llm.jaccard_join.shingles import SHINGLE_BYTES, ShingleSets
from tallyfleet.llm.jaccard_join.signature_tree import SignatureTree
from tallyfleet.llm.jaccard_join.upper_tree import FAN_OUT, part_pairs
from tallyfleet.llm.support.arrays import differs_from_previous
from tallyfleet.llm.support.components import connected_components
from tallyfleet.llm.support.groups import (
    sort_into_range_partitions,
    with_group_aggregates,
)
from tallyfleet.llm.support.shards import Shards
from tallyfleet.operators.joins import lookup
from tallyfleet.operators.ordered import running_sum, with_running_aggregates
from tallyfleet.sources.scratch import Scratch

PART_SHINGLES = 2**18
# Minimum weight of a document, which bounds the number of documents per partition.
MIN_SHINGLES = 256
# Sets are bucketed by size, and sizes within a bucket differ by less than this factor.
SIZE_BAND = 1.25

PAIR_KEY = ("family", "one", "other")
TASK_COLUMNS = (*PAIR_KEY, "class", "shareable", "text")
LINK_SCHEMA = "class long, first long"


@dataclass(frozen=True)
class Forest:
    """Clusters `candidates` with `doc_id`, `n_shingles`, `text` and a `shareable` shingle count."""

    candidates: DataFrame
    width: int
    percent: int
    part_shingles: int
    scratch: Scratch

    def classes(self, candidate_groups: DataFrame) -> DataFrame:
        """Return the cluster ID (`class`) of each `doc_id` that is connected to a smaller one.

        `candidate_groups` has one row per `doc_id` and group (`circle`) it belongs to.
        """
        candidate_groups = self.scratch.keep(candidate_groups)
        members, metrics = self._dealt_into_parts(self._in_families(candidate_groups))
        if (metrics["most_parts"] or 0) > 2:
            sparse_families, sparse_metrics = self.scratch.keep_and_measure(
                self._loose_families(members, candidate_groups), families=F.count("*")
            )
            if sparse_metrics["families"]:
                members, metrics = self._dealt_into_parts(
                    _in_circles(members, sparse_families, candidate_groups)
                )
        tasks = _assign_spanning_pairs(self._with_texts(members)).withColumn(
            "class", F.col("doc_id")
        )
        # Most families are tiny, so many share a shard. Members average fewer than two pairs each.
        shards = Shards(
            tasks.select(*TASK_COLUMNS), 2 * SHINGLE_BYTES * metrics["weight"], PAIR_KEY
        )
        clusters = self._classes_of(
            shards.apply(_make_pair_joiner(self.width, self.percent), LINK_SCHEMA)
        )
        if (metrics["most_parts"] or 0) <= 2:
            return clusters
        unresolved = self._unsettled(members.filter(F.col("parts") > 2), clusters)
        if unresolved.isEmpty():
            return clusters
        return self._classes_of(clusters.union(self._links_between_classes(unresolved)))

    def _in_families(self, candidate_groups: DataFrame) -> DataFrame:
        components = connected_components(candidate_groups, self.scratch)
        sizes = self.candidates.groupBy("doc_id").agg(
            F.sum("n_shingles").alias("size"), F.max("shareable").alias("most_shared")
        )
        return sizes.join(
            components.toDF("doc_id", "family"), "doc_id", "left"
        ).withColumns(
            {
                "family": F.coalesce("family", "doc_id"),
                "weight": F.greatest("size", F.lit(MIN_SHINGLES)),
            }
        )

    def _dealt_into_parts(self, members: DataFrame) -> tuple[DataFrame, dict]:
        members = with_group_aggregates(
            members, ["family"], ["doc_id"], family_weight=(F.sum, "weight")
        )
        num_partitions = F.ceil(F.col("family_weight") / self.part_shingles)
        return self.scratch.keep_and_measure(
            members.withColumns(
                {
                    "parts": num_partitions,
                    "part": F.pmod(F.xxhash64("doc_id"), num_partitions),
                }
            ),
            weight=total("weight"),
            most_parts=F.max("parts"),
        )

    def _loose_families(
        self, members: DataFrame, candidate_groups: DataFrame
    ) -> DataFrame:
        """Find large families where comparing all partition pairs is cheaper by candidate group."""

        def estimate_cost(weight: Column) -> Column:
            return weight.cast("double") * F.ceil(weight / self.part_shingles)

        return (
            members.filter(F.col("parts") > 2)
            .join(candidate_groups, "doc_id")
            .groupBy("family", "family_weight", "circle")
            .agg(estimate_cost(F.sum("weight")).alias("work"))
            .groupBy("family", "family_weight")
            .agg(F.sum("work").alias("work"))
            .filter(F.col("work") < estimate_cost(F.col("family_weight")))
            .select("family")
        )

    def _unsettled(self, members: DataFrame, clusters: DataFrame) -> DataFrame:
        """Return members of families with multiple clusters, sorted to co-locate each cluster."""
        members = members.join(
            clusters.toDF("doc_id", "linked_to"), "doc_id", "left"
        ).withColumns(
            {
                "class": F.coalesce("linked_to", "doc_id"),
                "band": F.floor(F.log(SIZE_BAND, "size")),
            }
        )
        is_mixed = (F.min("class") < F.max("class")).alias("is_mixed")
        mixed_families = members.groupBy("family").agg(is_mixed).filter("is_mixed")
        members = lookup(members, mixed_families, ["family"], "left_semi")
        sort_cols = ["family", "band", "linked_to", "size", "most_shared", "doc_id"]
        return sort_into_range_partitions(members, sort_cols, self.scratch)

    def _links_between_classes(self, members: DataFrame) -> DataFrame:
        end_offset = running_sum(F.col("weight"))
        members = with_running_aggregates(
            members, ["family"], F.col("range"), ["place"], end=end_offset
        )
        start_offset = F.col("end") - F.col("weight")
        members = members.withColumn("part", F.floor(start_offset / self.part_shingles))
        members = self.scratch.keep(self._with_texts(members))
        pairs = part_pairs(members, self.width, self.percent, self.scratch)
        pair_partitions = pairs.withColumn(
            "part", F.explode(F.array_distinct(F.array("one", "other")))
        )
        tasks = (
            members.join(pair_partitions, ["family", "part"])
            .select(*TASK_COLUMNS)
            .groupBy(*PAIR_KEY)
        )
        join_pairs = _make_pair_joiner(self.width, self.percent)
        return tasks.applyInArrow(
            lambda pair: pa.table(join_pairs(pair), ["class", "first"]), LINK_SCHEMA
        )

    def _with_texts(self, members: DataFrame) -> DataFrame:
        return members.join(
            self.candidates.select("doc_id", "shareable", "text"), "doc_id"
        )

    def _classes_of(self, edges: DataFrame) -> DataFrame:
        return connected_components(edges, self.scratch).toDF("doc_id", "class")


def _in_circles(
    members: DataFrame, sparse_families: DataFrame, candidate_groups: DataFrame
) -> DataFrame:
    """Split sparse families by candidate group. Group IDs are member IDs, so cannot collide."""
    members = members.select("doc_id", "family", "size", "most_shared", "weight")
    regrouped = lookup(members, sparse_families, ["family"], "left_semi").join(
        candidate_groups, "doc_id"
    )
    regrouped = regrouped.drop("family").withColumnRenamed("circle", "family")
    return lookup(members, sparse_families, ["family"], "left_anti").unionByName(
        regrouped
    )


def _assign_spanning_pairs(members: DataFrame) -> DataFrame:
    """Pair each partition with its parent in a shallow spanning tree, or with itself if alone."""
    partition_id = F.col("part")
    num_partitions = F.col("parts")
    children = F.sequence(partition_id * FAN_OUT, (partition_id + 1) * FAN_OUT - 1)
    pair_child_ids = F.filter(
        F.array_union(F.array(partition_id), children),
        lambda child_id: (child_id < num_partitions)
        & ((child_id > 0) | (num_partitions == 1)),
    )
    paired = members.withColumn("other", F.explode(pair_child_ids))
    return paired.withColumn("one", F.floor(F.col("other") / FAN_OUT))


def _make_pair_joiner(
    shingle_size: int, threshold_percent: int
) -> Callable[[pa.Table], list]:
    """Build a function that maps the rows of partition pairs to edges between their clusters."""

    def join_pairs(table: pa.Table) -> list:
        table = table.sort_by([(name, "ascending") for name in PAIR_KEY])
        shingle_sets = ShingleSets(table["text"], shingle_size)
        labels = table["class"].to_pylist()
        shared_counts = table["shareable"].to_pylist()
        is_pair_start = differs_from_previous(
            *(table[name].to_numpy() for name in PAIR_KEY)
        )
        starts = np.flatnonzero(is_pair_start)
        edges = set()
        for start, end in zip(starts, [*starts[1:], len(table)]):
            doc_hashes = [
                shingle_sets.hashes[shingle_sets.span(row)] for row in range(start, end)
            ]
            tree = SignatureTree(
                doc_hashes,
                shared_counts[start:end],
                labels[start:end],
                threshold_percent,
            )
            edges.update((label, tree.class_of(label)) for label in labels[start:end])
        return list(np.array(list(edges), np.int64).T)

    return join_pairs
