"""Reports on the catalogue of fungible tokens."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.numbers import percent
from tallyfleet.functions.times import hours_before
from tallyfleet.operators.catalogue import ISSUER_STORE, classify_token_ids
from tallyfleet.operators.ordered import collect_sorted_list


def name_counts(token_info: DataFrame) -> DataFrame:
    """Count catalogue entries per token name."""
    return token_info.groupBy("token_name").agg(F.count("*").alias("token_count"))


def top_creators(token_info: DataFrame, count: int = 10) -> DataFrame:
    """Return the top creators by token count, ranked in `place`. Ties sort by ascending DID."""
    sort_keys = (-F.col("token_count"), F.isnull("creator_did"), F.col("creator_did"))
    return (
        token_info.groupBy("creator_did")
        .agg(F.count("*").alias("token_count"))
        .orderBy(*sort_keys)
        .limit(count)
        .agg(
            collect_sorted_list(
                F.struct("creator_did", "token_count"), *sort_keys
            ).alias("creators")
        )
        .select(F.posexplode("creators").alias("index", "creator"))
        .select((F.col("index") + 1).alias("place"), "creator.*")
    )


def sync_rate(token_info: DataFrame, as_of: datetime, hours: float = 1) -> DataFrame:
    """Return a single row with the catalogue size and its recent update rate."""
    recent_count = F.count_if(F.col("last_updated") > hours_before(as_of, hours))
    return token_info.agg(
        F.count("*").alias("total_tokens"),
        recent_count.alias("recent_syncs"),
        (recent_count / (60 * hours)).alias("tokens_per_minute"),
    )


def latest_entries(token_info: DataFrame, count: int = 100) -> DataFrame:
    """Return the most recently updated entries. Ties sort by ascending token ID."""
    return token_info.orderBy(F.desc_nulls_last("last_updated"), "token_id").limit(
        count
    )


def run_summary(
    ft_tokens: DataFrame, fetch_attempts: DataFrame, store: str = ISSUER_STORE
) -> DataFrame:
    """Count a catalogue run's input token IDs by outcome: parsed, or the reason for skipping."""
    return (
        classify_token_ids(ft_tokens, fetch_attempts, store)
        .groupBy("outcome")
        .agg(F.sum("listed").alias("token_count"))
        .agg(
            F.collect_list(F.struct("outcome", "token_count")).alias("five_outcomes"),
            F.sum("token_count").alias("listed"),
        )
        .select(F.inline("five_outcomes"), "listed")
        .withColumn("share_pct", percent(F.col("token_count"), F.col("listed")))
        .drop("listed")
    )
