"""Upper levels of a signature tree, for a family that is too large for a single task.

Each node is a DataFrame row. Leaves summarize the family's partitions, and each level ORs the
bitmaps of the level below. The tree is traversed against itself with joins, one level at a time.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.llm.jaccard_join.shingles import ShingleSets
from tallyfleet.llm.jaccard_join.signature_tree import build_bitmap, may_meet_threshold
from tallyfleet.operators.joins import lookup
from tallyfleet.sources.scratch import Scratch

FAN_OUT = 16
BITMAP_BITS = 2**16
NODE_SCHEMA = (
    "family long, node long, bitmap array<long>, collided long, smallest long, largest long,"
    " first_class long, last_class long"
)


def part_pairs(
    members: DataFrame, shingle_size: int, threshold_pct: int, scratch: Scratch
) -> DataFrame:
    """Return each family's partition pairs (`one` <= `other`) that may connect two components."""
    nodes = members.groupBy("family", "part").applyInArrow(
        lambda part: _leaf(part, shingle_size), NODE_SCHEMA
    )
    levels, max_node_id = [], FAN_OUT
    while max_node_id >= FAN_OUT:
        nodes, metrics = scratch.keep_and_measure(nodes, last_node=F.max("node"))
        levels.append(nodes)
        nodes = _parents(nodes)
        max_node_id = metrics["last_node"]
    roots = levels[-1].filter(F.col("node") == 0)
    pairs = roots.select(
        "family", F.col("node").alias("one"), F.col("node").alias("other")
    )
    for nodes in reversed(levels):
        pairs = scratch.keep(
            _prune_pairs(_expand_child_pairs(pairs), nodes, threshold_pct)
        )
    return pairs


def _leaf(part: pa.Table, shingle_size: int) -> pa.Table:
    sets = ShingleSets(part["text"], shingle_size)
    bitmap = np.zeros(BITMAP_BITS, bool)
    max_collisions = 0
    for member, size in enumerate(sets.sizes):
        member_bitmap = build_bitmap(sets.hashes[sets.span(member)], BITMAP_BITS)
        bitmap |= member_bitmap
        max_collisions = max(max_collisions, size - np.count_nonzero(member_bitmap))
    labels = part["class"].to_numpy()
    node = {
        "family": part["family"][0].as_py(),
        "node": part["part"][0].as_py(),
        "bitmap": np.packbits(bitmap).view(np.int64),
        "collided": max_collisions,
        "smallest": sets.sizes.min(),
        "largest": part["shareable"].to_numpy().max(),
        "first_class": labels.min(),
        "last_class": labels.max(),
    }
    return pa.Table.from_pylist([node])


def _parents(nodes: DataFrame) -> DataFrame:
    def merge_bitmaps(acc, bitmap):
        return F.zip_with(acc, bitmap, lambda a, b: a.bitwiseOR(b))

    empty_bitmap = F.array_repeat(F.lit(0).cast("long"), BITMAP_BITS // 64)
    return nodes.groupBy("family", F.floor(F.col("node") / FAN_OUT).alias("node")).agg(
        F.aggregate(F.collect_list("bitmap"), empty_bitmap, merge_bitmaps).alias(
            "bitmap"
        ),
        *(F.min(name).alias(name) for name in ("smallest", "first_class")),
        *(F.max(name).alias(name) for name in ("collided", "largest", "last_class")),
    )


def _expand_child_pairs(pairs: DataFrame) -> DataFrame:
    for side in ("one", "other"):
        first_child = F.col(side) * FAN_OUT
        pairs = pairs.withColumn(
            side, F.explode(F.sequence(first_child, first_child + FAN_OUT - 1))
        )
    return pairs.filter(F.col("one") <= F.col("other"))


def _prune_pairs(pairs: DataFrame, nodes: DataFrame, threshold_pct: int) -> DataFrame:
    for side in ("one", "other"):
        node_lookup = nodes.select("family", "node", F.struct("*")).toDF(
            "family", side, f"{side}_node"
        )
        pairs = lookup(pairs, node_lookup, ["family", side], "inner")
    left = F.col("one_node")
    right = F.col("other_node")
    bit_counts = F.zip_with(
        left.bitmap, right.bitmap, lambda a, b: F.bit_count(a.bitwiseAND(b))
    )
    common_bits = F.aggregate(bit_counts, F.lit(0), lambda total, count: total + count)
    collisions = F.least(left.collided, right.collided)
    max_overlap = F.least(common_bits + collisions, left.largest, right.largest)
    spans_components = (left.first_class < right.last_class) | (
        right.first_class < left.last_class
    )
    may_match = may_meet_threshold(
        max_overlap, left.smallest, right.smallest, threshold_pct, F.greatest
    )
    return pairs.filter(spans_components & may_match).select("family", "one", "other")
