"""Consistency checks across nodes, the central table and the catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.content import CONTENT_FIELDS, parse_content
from tallyfleet.functions.numbers import zero_if_null
from tallyfleet.operators.cleaning import clean_rows
from tallyfleet.operators.discovery import find_sources
from tallyfleet.operators.joins import lookup
from tallyfleet.schemas import MISSING_COLUMN, NODE_KEY, RECORD_KEY

RECONCILIATION_STATUSES = ("missing", "extra", "undated", "behind", "ahead", "equal")


def multi_node_tokens(token_records: DataFrame) -> DataFrame:
    """Return tokens found under multiple node names, with their distinct nodes and contents.

    Values are collected only for these tokens and deduplicated before the shuffle, so no task
    holds more data per token than its result row. `ipfs_results` ends with a null if any of the
    token's records has no content.
    """
    records_df = token_records.select("token_id", "node_name", "ipfs_data")
    shared_tokens_df = (
        records_df.groupBy("token_id")
        .agg((F.min("node_name") != F.max("node_name")).alias("is_shared"))
        .filter("is_shared")
    )
    contents = F.sort_array(F.collect_set("ipfs_data"))
    contents_with_null = F.array_append(contents, F.lit(None).cast("string"))
    results = F.when(F.bool_or(F.isnull("ipfs_data")), contents_with_null).otherwise(
        contents
    )
    return (
        lookup(records_df, shared_tokens_df, ["token_id"], "inner")
        .groupBy("token_id")
        .agg(
            F.sort_array(F.collect_set("node_name")).alias("nodes"),
            results.alias("ipfs_results"),
        )
        .select("token_id", _node_count(), "nodes", "ipfs_results")
    )


def content_mismatches(token_records: DataFrame) -> DataFrame:
    """Return tokens with inconsistent fetched content, along with the affected nodes.

    Node names are collected only for these tokens. Content values are counted, not collected.
    """
    fetched_df = _filter_fetched(token_records)
    holders_df = fetched_df.select("token_id", "node_name").distinct()
    mismatched_df = (
        fetched_df.groupBy("token_id")
        .agg(F.count_distinct("ipfs_data").alias("content_count"))
        .filter(F.col("content_count") > 1)
    )
    return (
        lookup(holders_df, mismatched_df, ["token_id"], "inner")
        .groupBy("token_id", "content_count")
        .agg(F.sort_array(F.collect_set("node_name")).alias("nodes"))
        .select("token_id", _node_count(), "content_count", "nodes")
    )


def token_holders(token_records: DataFrame) -> DataFrame:
    """Return one row per node and content value for each shared or mismatched token.

    No per-token arrays are collected, so this scales to any number of nodes per token.
    """
    holders_df = (
        token_records.filter(F.col("token_id").isNotNull())
        .groupBy(*RECORD_KEY, "ipfs_data")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if("ipfs_fetched").alias("fetched_count"),
        )
    )
    fetched_content = F.when(F.col("fetched_count") > 0, F.col("ipfs_data"))
    is_mismatch = (F.min(fetched_content) != F.max(fetched_content)).eqNullSafe(True)
    flagged_tokens_df = (
        holders_df.groupBy("token_id")
        .agg(
            F.count_distinct("node_name").alias("node_count"),
            is_mismatch.alias("is_mismatch"),
        )
        .filter((F.col("node_count") > 1) | F.col("is_mismatch"))
    )
    return lookup(holders_df, flagged_tokens_df, ["token_id"], "inner")


def content_variants(token_records: DataFrame) -> DataFrame:
    """Count records per content variant of each mismatched token, to identify which to repair.

    `is_majority` is true if a variant covers more than half of the token's records with content.
    """
    variant_df = (
        _filter_fetched(token_records)
        .filter(F.col("ipfs_data").isNotNull())
        .groupBy("token_id", "ipfs_data")
        .agg(
            F.count("*").alias("record_count"), F.max("synced_at").alias("last_synced")
        )
    )
    mismatched_df = (
        variant_df.groupBy("token_id")
        .agg(F.count("*").alias("variants"), F.sum("record_count").alias("all_records"))
        .filter(F.col("variants") > 1)
    )
    return lookup(variant_df, mismatched_df, ["token_id"], "inner").select(
        *variant_df.columns,
        (F.col("record_count") * 2 > F.col("all_records")).alias("is_majority"),
    )


def reconcile_sources(
    fs_entries: DataFrame, node_tokens: DataFrame, token_records: DataFrame
) -> DataFrame:
    """Reconcile each node's tokens against the central table and count them by status.

    A token is `missing` if it is only in the source and `extra` if it is only in the central
    table. Otherwise, the central table is `behind`, `ahead` or `equal` based on each side's latest
    `updated_at`, or the token is `undated` if either side has no timestamp.
    """

    def tag_origin(df: DataFrame, is_source: bool) -> DataFrame:
        return df.select(*RECORD_KEY, "updated_at", F.lit(is_source).alias("is_source"))

    in_source = F.col("is_source")
    source_updated_at = F.max(F.when(in_source, F.col("updated_at")))
    central_updated_at = F.max(F.when(~in_source, F.col("updated_at")))
    status = (
        F.when(F.bool_and(in_source), "missing")
        .when(F.bool_and(~in_source), "extra")
        .when(source_updated_at > central_updated_at, "behind")
        .when(source_updated_at < central_updated_at, "ahead")
        .when(source_updated_at == central_updated_at, "equal")
        .otherwise("undated")
    )
    return (
        tag_origin(clean_rows(node_tokens, find_sources(fs_entries)), True)
        .union(tag_origin(token_records, False))
        .filter(F.col("token_id") != MISSING_COLUMN)
        .groupBy(*RECORD_KEY)
        .agg(status.alias("standing"))
        .groupBy(*NODE_KEY)
        .agg(
            *(
                F.count_if(F.col("standing") == name).alias(f"{name}_keys")
                for name in RECONCILIATION_STATUSES
            )
        )
    )


def reconcile_catalogue(token_info: DataFrame, token_records: DataFrame) -> DataFrame:
    """Count the fetched records whose content matches each catalogue entry."""
    content = F.col("content")
    is_match = F.lit(True)
    for field in CONTENT_FIELDS:
        is_match &= content[field] == F.col(field)
    fetched_df = _filter_fetched(token_records).select("token_id", "ipfs_data")
    counts_df = (
        lookup(fetched_df, token_info, ["token_id"], "inner")
        .withColumn("content", parse_content(F.col("ipfs_data")))
        .groupBy("token_id")
        .agg(F.count("*").alias("fetched"), F.count_if(is_match).alias("agreeing"))
    )
    fetched_count = zero_if_null("fetched")
    match_count = zero_if_null("agreeing")
    status = F.when(fetched_count == 0, "unseen").when(
        match_count == fetched_count, "agrees"
    )
    return token_info.join(counts_df, "token_id", "left").select(
        "token_id",
        fetched_count.alias("fetched_copies"),
        match_count.alias("agreeing_copies"),
        status.otherwise("differs").alias("verdict"),
    )


def _filter_fetched(token_records: DataFrame) -> DataFrame:
    return token_records.filter(F.col("ipfs_fetched") & F.col("token_id").isNotNull())


def _node_count() -> Column:
    return F.size("nodes").cast("bigint").alias("node_count")
