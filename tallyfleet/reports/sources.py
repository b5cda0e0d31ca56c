"""Reports on the node databases in a file listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.numbers import total
from tallyfleet.functions.times import seconds_between
from tallyfleet.operators.cleaning import clean_rows
from tallyfleet.operators.discovery import find_sources, with_sync_status
from tallyfleet.operators.enrichment import resolve_attempts, enrich_with_content
from tallyfleet.operators.joins import lookup
from tallyfleet.operators.stores import with_program_path, with_store_path
from tallyfleet.sources.scratch import Scratch


def cleaned_rows(fs_entries: DataFrame, node_tokens: DataFrame) -> DataFrame:
    """The rows of every listed database as a sync would see them before adding content."""
    return clean_rows(node_tokens, find_sources(fs_entries))


def enriched_rows(
    fs_entries: DataFrame, node_tokens: DataFrame, fetch_attempts: DataFrame
) -> DataFrame:
    """The cleaned rows of every listed database, with content from each node's own store."""
    # Once written, the sources have a known size, and if that is small the rows stay in place.
    scratch = Scratch(fs_entries.sparkSession)
    sources = scratch.keep(with_store_path(find_sources(fs_entries), fs_entries))
    return enrich_with_content(
        clean_rows(node_tokens, sources), resolve_attempts(fetch_attempts)
    )


def content_stores(fs_entries: DataFrame) -> DataFrame:
    """Each database with the content store that serves it, if any."""
    mapped = with_store_path(find_sources(fs_entries), fs_entries)
    return mapped.select("db_path", "source_ip", "ipfs_path", "levels_up")


def store_programs(fs_entries: DataFrame) -> DataFrame:
    """Each database with the store program that its node would use, if any."""
    mapped = with_program_path(find_sources(fs_entries), fs_entries)
    return mapped.select("db_path", "program_path", "levels_up")


def store_coverage(fs_entries: DataFrame) -> DataFrame:
    """How many databases share each store, or have none, next to their machine's totals."""
    sources = F.col("source_count")
    store = F.col("ipfs_path")
    stores = (
        content_stores(fs_entries)
        .groupBy("source_ip", store)
        .agg(F.count("*").alias("source_count"))
    )
    machines = stores.groupBy("source_ip").agg(
        total(sources).alias("machine_sources"),
        total(F.when(store.isNotNull(), sources)).alias("machine_mapped"),
        total(F.when(store.isNull(), sources)).alias("machine_missing"),
        F.count(store).alias("machine_stores"),
    )
    return lookup(stores, machines, ["source_ip"], "inner")


def sync_backlog(fs_entries: DataFrame, processed_dbs: DataFrame) -> DataFrame:
    """Per machine, how many databases await a sync and how far the worst one is behind."""
    verdict = F.col("verdict")
    lag = F.when(verdict == "changed", seconds_between("last_modified", "modified_at"))
    return (
        with_sync_status(find_sources(fs_entries), processed_dbs)
        .groupBy("source_ip")
        .agg(
            *(
                F.count_if(verdict == name).alias(f"{name}_sources")
                for name in ("new", "changed", "current")
            ),
            F.count_if(F.isnull("token_columns")).alias("unreadable_sources"),
            F.max(lag).alias("longest_lag_seconds"),
        )
    )
