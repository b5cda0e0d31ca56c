"""Maintenance and recovery jobs for the central tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyfleet.operators.duplicates import keep_latest
from tallyfleet.plans import content as content_jobs
from tallyfleet.plans import maintenance, recovery, retention
from tallyfleet.queries.snapshot import (
    SNAPSHOT_TIME,
    listed_nodes,
    load_recorded_content,
    create_temp_warehouse,
)
from tallyfleet.schemas import TOKEN_RECORDS
from tallyfleet.sources.tables import read_table


def dedup_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by token and node, keeping the most recently synced record."""
    return keep_latest(read_table(spark, data_dir, TOKEN_RECORDS))


def cleanup_central_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean up the central tables and return their before and after metrics."""
    return maintenance.clean_up(create_temp_warehouse(spark, data_dir))


def purge_lock_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete records with store lock errors and return the resulting central table."""
    warehouse = create_temp_warehouse(spark, data_dir)
    maintenance.purge_lock_errors(warehouse, confirmed=True)
    return warehouse.read(TOKEN_RECORDS)


def restart_and_resync(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run a cleanup and a full resync, then report the effect on each node's records."""
    nodes = listed_nodes(spark, data_dir)
    content_provider = load_recorded_content(spark, data_dir)
    return recovery.clean_up_and_resync(
        create_temp_warehouse(spark, data_dir), nodes, content_provider, as_of
    )


def sync_retry_lock_errors(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Delete records with lock errors, resync, and report whether each token was recovered."""
    nodes = listed_nodes(spark, data_dir)
    content_provider = load_recorded_content(spark, data_dir)
    warehouse = create_temp_warehouse(spark, data_dir)
    return recovery.retry_lock_errors(
        warehouse, nodes, content_provider, as_of, confirmed=True
    )


def retry_transient_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry lock and timeout failures, returning each outcome and its repaired record count."""
    warehouse = create_temp_warehouse(spark, data_dir)
    return content_jobs.retry_transient_fetches(
        warehouse, load_recorded_content(spark, data_dir)
    )


def archive_old_records(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Archive records older than a week and return all records, with `archive_day` if archived."""
    warehouse = create_temp_warehouse(spark, data_dir)
    retention.archive_old_records(warehouse, as_of)
    archive = warehouse.read(retention.ARCHIVED_RECORDS)
    return warehouse.read(TOKEN_RECORDS).unionByName(archive, allowMissingColumns=True)
