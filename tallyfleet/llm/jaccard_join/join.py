"""Jaccard similarity join using signature trees, with no false negatives or pair enumeration.

A single tree over the whole corpus could not prune near its root, where every bit is set, so the
corpus is first split by prefix filtering. With shingles ordered from rare to frequent, similar
sets must share a shingle in their prefixes. A family is a connected component of documents that
share prefix shingles, so no match crosses families. Most documents have only unique shingles in
their prefix and belong to none. All matches are then found by self-joining each family's tree.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.numbers import total
from tallyfleet.llm.jaccard_join.forest import PART_SHINGLES, Forest
from tallyfleet.llm.jaccard_join.shingles import SHINGLE_BYTES, ShingleSets
from tallyfleet.llm.support.arrays import counts_to_offsets, to_list_array
from tallyfleet.llm.support.rows import select_one_row_per_key
from tallyfleet.llm.support.shards import Shards, KeyedAggregate
from tallyfleet.sources.scratch import Scratch

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD_PERCENT = 80


def near_copy_classes(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    threshold_percent: int = SIMILARITY_THRESHOLD_PERCENT,
    part_shingles: int = PART_SHINGLES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest ID in its cluster.

    Two documents match if their sets of `shingle_size`-word shingles have a Jaccard similarity
    greater than or equal to `threshold_percent`. Texts of any length are compared in full.

    Null text and text without words have no shingles and match nothing. Rows that share an ID
    are treated as connected. Rows with a null ID are not compared and get a null `component_id`.
    Empty input returns no rows. Other columns are ignored.
    """
    if shingle_size < 1 or not 0 < threshold_percent <= 100:
        raise ValueError(
            "A shingle has at least one word, and percent lies from 1 to 100."
        )
    with Scratch(docs.sparkSession) as scratch:
        profiles, metrics = scratch.keep_and_measure(
            _build_doc_profiles(docs, shingle_size, threshold_percent),
            prefixes=total(F.size("prefix")),
        )
        candidates = profiles.filter(F.col("text").isNotNull())
        candidate_groups = _assign_candidate_groups(candidates, metrics["prefixes"])
        clusters = Forest(
            candidates, shingle_size, threshold_percent, part_shingles, scratch
        ).classes(candidate_groups)
        result = profiles.join(clusters, "doc_id", "left").select(
            "doc_id", "n_shingles", F.coalesce("class", "doc_id").alias("component_id")
        )
        return Scratch(docs.sparkSession).keep(result)


def drop_near_copies(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    threshold_percent: int = SIMILARITY_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return the row with the smallest ID from each `near_copy_classes` cluster, unchanged.

    All rows with a null ID are kept.
    """
    clusters = near_copy_classes(docs, shingle_size, threshold_percent)
    retained_ids = clusters.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    deduplicated = select_one_row_per_key(
        docs, retained_ids, {"doc_id": F.col("doc_id").cast("long")}
    )
    return deduplicated.union(docs.filter(F.col("doc_id").isNull()))


def _build_doc_profiles(
    docs: DataFrame, shingle_size: int, threshold_percent: int
) -> DataFrame:
    """Return each row's shingle count, plus the text and rarest shared shingles of candidates."""

    def count_shingles(shard: pa.Table) -> KeyedAggregate:
        return KeyedAggregate(
            np.add, 1, ShingleSets(shard["text"], shingle_size).hashes
        )

    def profile_shard(shard: pa.Table, global_counts: np.ndarray) -> list:
        shingle_sets = ShingleSets(shard["text"], shingle_size)
        doc_freqs = global_counts[KeyedAggregate(np.add, 1, shingle_sets.hashes).places]
        shared_counts = np.bincount(
            shingle_sets.owners[doc_freqs > 1], minlength=len(shard)
        )
        min_overlap = np.maximum(-(-threshold_percent * shingle_sets.sizes // 100), 1)
        prefix_lengths = (
            np.maximum(shared_counts - min_overlap + 1, 0)
            * shard["doc_id"].is_valid().to_numpy()
        )
        prefixes = [np.empty(0, np.uint64)]
        for row in np.flatnonzero(prefix_lengths):
            doc_slice = shingle_sets.span(row)
            rarest_first = shingle_sets.hashes[doc_slice][
                np.argsort(doc_freqs[doc_slice], kind="stable")
            ]
            prefixes.append(rarest_first[-shared_counts[row] :][: prefix_lengths[row]])
        prefix = to_list_array(
            np.concatenate(prefixes).view(np.int64), counts_to_offsets(prefix_lengths)
        )
        text = pc.if_else(prefix_lengths > 0, shard["text"], None)
        return [shard["doc_id"], shingle_sets.sizes, shared_counts, prefix, text]

    shards = Shards.of_texts(docs)
    schema = (
        "doc_id long, n_shingles long, shareable long, prefix array<long>, text string"
    )
    return shards.apply(profile_shard, schema, shards.pool(count_shingles, np.add))


def _assign_candidate_groups(
    candidates: DataFrame, num_prefix_shingles: int
) -> DataFrame:
    """Map each `doc_id` to groups (`circle`): the minimum document ID for each prefix shingle."""

    def aggregate_min_doc_ids(shard: pa.Table) -> tuple[np.ndarray, KeyedAggregate]:
        prefixes = shard["prefix"].combine_chunks()
        doc_ids = np.repeat(shard["doc_id"].to_numpy(), prefixes.value_lengths())
        shingles = prefixes.flatten().to_numpy().view(np.uint64)
        # Prefixes favour small hashes, so swap the bytes to avoid skew across key ranges.
        return doc_ids, KeyedAggregate(
            np.minimum, doc_ids, shingles.byteswap(), checks=shingles
        )

    def build_edges(shard: pa.Table, min_doc_ids: np.ndarray) -> list:
        doc_ids, aggregate = aggregate_min_doc_ids(shard)
        pairs = pa.table({"doc_id": doc_ids, "circle": min_doc_ids[aggregate.places]})
        return (
            pairs.group_by(pairs.column_names, use_threads=False).aggregate([]).columns
        )

    prefixes = candidates.select("doc_id", "prefix")
    shards = Shards(prefixes, SHINGLE_BYTES * num_prefix_shingles, ["doc_id"])
    min_doc_ids = shards.pool(lambda shard: aggregate_min_doc_ids(shard)[1], np.minimum)
    return shards.apply(build_edges, "doc_id long, circle long", min_doc_ids)
