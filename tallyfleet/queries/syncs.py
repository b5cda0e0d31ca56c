"""Sync and merge jobs that load the central table."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.operators.enrichment import CONTENT_COLUMNS
from tallyfleet.plans import feed
from tallyfleet.plans.content import refetch_content
from tallyfleet.plans.maintenance import clear_all
from tallyfleet.plans.metadata_sync import sync_metadata, complete_stubs, is_stub
from tallyfleet.plans.records import with_old_id
from tallyfleet.plans.sync import sync
from tallyfleet.queries.snapshot import (
    SNAPSHOT_TIME,
    listed_nodes,
    load_recorded_content,
    retired_nodes,
    create_temp_warehouse,
    read_records_with_old_id,
)
from tallyfleet.schemas import RECORD_FEED, SOURCE_STATE, TOKEN_RECORDS
from tallyfleet.sources.tables import read_table
from tallyfleet.sources.warehouse import Warehouse


def sync_changed_sources(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Sync all new or changed databases and return the full central table."""
    warehouse = create_temp_warehouse(spark, data_dir)
    before_df = warehouse.read(TOKEN_RECORDS)
    sync(
        warehouse,
        listed_nodes(spark, data_dir),
        load_recorded_content(spark, data_dir),
        as_of,
    )
    return read_records_with_old_id(warehouse, before_df)


def sync_resume_after_stop(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Interrupt a sync halfway, restart it and return the state table."""
    nodes = listed_nodes(spark, data_dir)
    content = load_recorded_content(spark, data_dir)
    warehouse = create_temp_warehouse(spark, data_dir)
    sync(
        warehouse,
        nodes,
        content,
        as_of,
        waves=2,
        should_stop=lambda completed: completed == 1,
    )
    reopened_warehouse = Warehouse(spark, warehouse.root.path)
    sync(reopened_warehouse, nodes, content, as_of)
    return reopened_warehouse.read(SOURCE_STATE)


def sync_run_report(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run a sync and return each machine's session metrics from the JSON run report."""
    nodes = listed_nodes(spark, data_dir)
    content = load_recorded_content(spark, data_dir)
    return sync(
        create_temp_warehouse(spark, data_dir), nodes, content, as_of
    ).report.select(
        "source_ip",
        "session_id",
        "status",
        F.col("total_databases_found").alias("databases_found"),
        F.col("total_databases_processed").alias("databases_processed"),
        "databases_failed",
        F.col("total_records_processed").alias("records_processed"),
        F.col("total_ipfs_success").alias("ipfs_success"),
        F.col("total_ipfs_failures").alias("ipfs_failures"),
        F.col("total_validation_errors").alias("invalid_records"),
        "ipfs_success_rate",
    )


def sync_database_files(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Sync directly from SQLite files and return the upserted records."""
    files = retired_nodes(spark, data_dir)
    content = load_recorded_content(spark, data_dir)
    result = sync(create_temp_warehouse(spark, data_dir), files, content, as_of)
    return with_old_id(result.changes, ~F.col("inserted"))


def sync_essential_metadata(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Sync token IDs and owners from every node and return the full central table."""
    warehouse = create_temp_warehouse(spark, data_dir)
    before_df = warehouse.read(TOKEN_RECORDS)
    sync_metadata(warehouse, listed_nodes(spark, data_dir), as_of)
    return read_records_with_old_id(warehouse, before_df)


def sync_file_metadata(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Sync token IDs and owners directly from SQLite files and return the full central table."""
    warehouse = create_temp_warehouse(spark, data_dir)
    before_df = warehouse.read(TOKEN_RECORDS)
    sync_metadata(warehouse, retired_nodes(spark, data_dir), as_of)
    return read_records_with_old_id(warehouse, before_df)


def sync_metadata_fallback(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Sync with a metadata-only fallback and return the full central table.

    Reading an IPFS store requires an executable on its node. Databases that have a store but no
    executable sync only their token IDs and owners.
    """
    warehouse = create_temp_warehouse(spark, data_dir)
    nodes = listed_nodes(spark, data_dir)
    before_df = warehouse.read(TOKEN_RECORDS)
    content = replace(
        load_recorded_content(spark, data_dir), fs_entries=nodes.fs_entries
    )
    sync(warehouse, nodes, content, as_of, fall_back=True)
    return read_records_with_old_id(warehouse, before_df)


def sync_complete_metadata_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill metadata-only records and return the full central table with an `outcome` column."""
    warehouse = create_temp_warehouse(spark, data_dir)
    content = load_recorded_content(spark, data_dir)
    backfilled_df = complete_stubs(warehouse, listed_nodes(spark, data_dir), content)
    default_outcome = F.when(is_stub(), "no_source").otherwise("not_stub")
    return (
        warehouse.read(TOKEN_RECORDS)
        .join(
            backfilled_df.select("id", F.lit("completed").alias("outcome")),
            "id",
            "left",
        )
        .withColumn("outcome", F.coalesce("outcome", default_outcome))
    )


def sync_reset_and_reload(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run a full refresh from the node databases and return the central table."""
    warehouse = create_temp_warehouse(spark, data_dir)
    clear_all(warehouse, confirmed=True)
    sync(
        warehouse,
        listed_nodes(spark, data_dir),
        load_recorded_content(spark, data_dir),
        as_of,
    )
    return warehouse.read(TOKEN_RECORDS)


def sync_force_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refetch every record's content and return it with a `changed` flag."""
    warehouse = create_temp_warehouse(spark, data_dir)
    changes_df = refetch_content(warehouse, load_recorded_content(spark, data_dir))
    return (
        warehouse.read(TOKEN_RECORDS)
        .join(changes_df.select("id", F.lit(True).alias("rewritten")), "id", "left")
        .select("id", *CONTENT_COLUMNS, F.col("rewritten").isNotNull().alias("changed"))
    )


def merge_newest_wins(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Upsert the feed, applying only newer versions, and return the full central table."""
    warehouse = create_temp_warehouse(spark, data_dir)
    before_df = warehouse.read(TOKEN_RECORDS)
    feed.merge_feed(warehouse, read_table(spark, data_dir, RECORD_FEED), as_of)
    return read_records_with_old_id(warehouse, before_df)


def merge_preserve_content(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Upsert the feed, preserving fetched content, and return the full central table."""
    warehouse = create_temp_warehouse(spark, data_dir)
    before_df = warehouse.read(TOKEN_RECORDS)
    feed.merge_feed_preserving(
        warehouse, read_table(spark, data_dir, RECORD_FEED), as_of
    )
    return read_records_with_old_id(warehouse, before_df)


def append_with_rejects(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the fallback load and return whether each feed row was appended or rejected, and why."""
    feed_df = read_table(spark, data_dir, RECORD_FEED)
    return feed.append_feed(create_temp_warehouse(spark, data_dir), feed_df, as_of)
