"""Exact deduplication by deterministic ID assignment, using only DataFrame functions.

Texts are split into fixed-size blocks, and a sort gives identical blocks the same integer ID
(the `name` column). Adjacent IDs are then paired and assigned new IDs until one remains per
document. Two documents end with the same level and ID if and only if their texts are equal:
hashes are used only for partitioning, never for equality. The text is shuffled once, and each
subsequent level shuffles at most half as many rows, each with only a few numeric columns.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfleet.llm.support.groups import (
    task_count,
    with_key_ranks,
    with_group_aggregates,
)
from tallyfleet.llm.support.rows import (
    NULL_ID_SENTINEL,
    join_results,
    lower_ascii,
    alias_columns,
    select_one_row_per_key,
    row_key,
    text_or_empty,
)
from tallyfleet.sources.scratch import Scratch

BLOCK_BYTES = 1024
# Identical blocks are salted into groups of at most 1 / PARTS_PER_TASK of a task's rows.
PARTS_PER_TASK = 4


def normalised_text() -> Column:
    """Normalise `text` for comparison: lowercase ASCII letters and treat null as empty."""
    return lower_ascii(text_or_empty())


def mark_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept`, marking the largest ID per duplicate group as kept.

    Null and empty texts form one group, and texts of any length are compared in full. Repeated
    rows all count toward `group_size` and get the same result. A row with a null ID is kept only
    if no duplicate has an ID. Empty input returns no rows, and other columns pass through.
    """
    marked = join_results(docs, _groups(docs, block_bytes), row_key())
    return marked.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that `mark_duplicates` keeps, unchanged. Repeated rows appear only once."""
    is_retained = F.col("doc") == F.coalesce("keep_id", F.lit(NULL_ID_SENTINEL))
    retained = _groups(docs, block_bytes, "level", "name").filter(is_retained)
    retained_keys = retained.groupBy("level", "name", "doc").agg(
        F.min("variant").alias("variant")
    )
    return select_one_row_per_key(
        docs, retained_keys.select("doc", "variant"), row_key()
    )


def _groups(docs: DataFrame, block_bytes: int, *extra_cols: str) -> DataFrame:
    with Scratch(docs.sparkSession) as scratch:
        groups = with_group_aggregates(
            _compute_text_ids(docs, block_bytes, scratch),
            ["level", "name"],
            ["doc", "variant"],
            keep_id=(F.max, F.nullif(F.col("doc"), F.lit(NULL_ID_SENTINEL))),
            group_size=(F.sum, "rows"),
        )
        result = groups.select("doc", "variant", "keep_id", "group_size", *extra_cols)
        return Scratch(docs.sparkSession).keep(result)


def _compute_text_ids(docs: DataFrame, block_bytes: int, scratch: Scratch) -> DataFrame:
    """Compute each distinct row's text ID (`level`, `name`) and occurrence count (`rows`)."""
    ids, max_blocks = _assign_block_ids(_split_into_blocks(docs, block_bytes), scratch)
    levels = [ids]
    for _ in range((max_blocks - 1).bit_length()):
        pairs = _pair_adjacent_ids(levels[-1].filter(F.col("width") > 1))
        ids = with_key_ranks(pairs, ["left", "right"], ["doc", "place"])
        levels.append(scratch.keep(ids.drop("holders")))
    root_ids = (
        ids.filter(F.col("width") == 1).withColumn("level", F.lit(level))
        for level, ids in enumerate(levels)
    )
    return (
        reduce(DataFrame.unionByName, root_ids)
        .groupBy("doc", "variant", "level", "name")
        .agg(F.sum("rows").alias("rows"))
    )


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each text into `width` blocks, indexed by `place`. Empty text yields one block."""
    num_blocks = F.greatest(F.ceil(F.length("bytes") / block_bytes), F.lit(1)).cast(
        "int"
    )
    blocks = F.transform(
        F.sequence(F.lit(0), F.col("width") - 1),
        lambda index: F.substring(F.col("bytes"), index * block_bytes + 1, block_bytes),
    )
    return (
        docs.select(
            *alias_columns(row_key()), normalised_text().cast("binary").alias("bytes")
        )
        .withColumn("width", num_blocks)
        .select("doc", "variant", "width", F.posexplode(blocks).alias("place", "block"))
    )


def _assign_block_ids(blocks: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    """Assign each block its first sort position as an ID. Also return the maximum `width`.

    Frequent blocks are salted to avoid skew, so they get one ID per salt. One representative row
    per such ID retains its bytes, which are used to merge the IDs into a single canonical ID.
    """
    salt = F.pmod(F.xxhash64("doc", "variant", "place"), F.col("splits"))
    key_cols = ["route", "salt", "block"]
    is_representative = F.col("salt").isNotNull() & (
        F.col("sorted_at") == F.col("name")
    )
    block_ids, metrics = scratch.keep_and_measure(
        blocks.withColumn("route", F.xxhash64("block"))
        .join(F.broadcast(_find_skewed_blocks(blocks)), "route", "left")
        .withColumn("salt", salt)
        .repartition("route", "salt")
        .sortWithinPartitions(*key_cols)
        .withColumn("sorted_at", F.monotonically_increasing_id())
        .withColumn("name", F.min("sorted_at").over(Window.partitionBy(*key_cols)))
        .withColumn("block", F.when(is_representative, F.col("block")))
        .select("doc", "variant", "width", "place", "name", "block"),
        widest=F.max("width"),
    )
    # Small enough to broadcast: at most 2 * PARTS_PER_TASK rows per task.
    id_mapping = block_ids.filter(F.col("block").isNotNull()).select(
        "name", F.min("name").over(Window.partitionBy("block")).alias("first_name")
    )
    block_ids = block_ids.drop("block").join(F.broadcast(id_mapping), "name", "left")
    updates = {
        "name": F.coalesce("first_name", "name"),
        "rows": (F.col("place") == 0).cast("long"),
    }
    return block_ids.withColumns(updates).drop("first_name"), metrics["widest"] or 1


def _find_skewed_blocks(blocks: DataFrame) -> DataFrame:
    """Return the hashes of blocks that need salting (fewer than PARTS_PER_TASK per task)."""
    counts = blocks.groupBy(F.xxhash64("block").alias("route")).count()
    fraction = F.col("count") / counts.agg(F.sum("count")).scalar()
    num_splits = F.ceil(fraction * PARTS_PER_TASK * task_count(blocks))
    return counts.select("route", num_splits.alias("splits")).filter(
        F.col("splits") > 1
    )


def _pair_adjacent_ids(ids: DataFrame) -> DataFrame:
    """Pair each even-indexed ID with the next one, padding odd-length sequences with -1."""
    is_left = F.col("place") % 2 == 0
    return ids.groupBy(
        "doc",
        "variant",
        F.shiftright(F.col("width") + 1, 1).alias("width"),
        F.shiftright("place", 1).alias("place"),
    ).agg(
        F.max(F.when(is_left, F.col("name")).otherwise(-1)).alias("left"),
        F.max(F.when(is_left, -1).otherwise(F.col("name"))).alias("right"),
        F.sum("rows").alias("rows"),
    )
