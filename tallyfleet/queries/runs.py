"""Queries over sync run history: sessions, batches and saved state."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.plans import bookkeeping
from tallyfleet.queries.snapshot import (
    SNAPSHOT_TIME,
    read_tables,
    create_temp_report_folder,
    create_temp_warehouse,
)
from tallyfleet.reports import batches, sessions
from tallyfleet.schemas import (
    BATCH_RESULTS,
    FETCH_ATTEMPTS,
    FS_ENTRIES,
    NODE_TOKENS,
    PROCESSED_DBS,
    SOURCE_STATE,
    SYNC_SESSIONS,
)
from tallyfleet.sources.tables import read_table


def session_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session with its throughput and content fetch success rate."""
    return sessions.session_performance(read_table(spark, data_dir, SYNC_SESSIONS))


def running_sessions(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return running sessions with their throughput so far."""
    return sessions.running_sessions(read_table(spark, data_dir, SYNC_SESSIONS), as_of)


def session_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each session's last ten errors by type."""
    return sessions.session_error_breakdown(read_table(spark, data_dir, SYNC_SESSIONS))


def session_metrics_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each session's duration and rates to JSON and read them back."""
    sync_sessions = read_table(spark, data_dir, SYNC_SESSIONS)
    path = create_temp_report_folder(spark).child("session_metrics")
    return bookkeeping.export_session_metrics(sync_sessions, path).select(
        "session_id",
        "records",
        "duration_seconds",
        "records_per_second",
        "ipfs_success_rate",
        "sql_success_rate",
    )


def close_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close and return open sessions, with totals and latest errors from their batch results."""
    batch_results = read_table(spark, data_dir, BATCH_RESULTS)
    return bookkeeping.close_open_sessions(
        create_temp_warehouse(spark, data_dir), batch_results
    ).select(
        "session_id",
        "status",
        "end_time",
        "total_databases_processed",
        "total_records_processed",
        "total_ipfs_success",
        "total_ipfs_failures",
        "total_sql_inserts",
        "total_sql_errors",
        "total_validation_errors",
        F.coalesce("errors.message", F.array()).alias("last_errors"),
    )


def processing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last sync time and fetch results for each database."""
    return sessions.processing_history(read_table(spark, data_dir, PROCESSED_DBS))


def merge_source_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each database's latest finished run and return the full state table."""
    warehouse = create_temp_warehouse(spark, data_dir)
    bookkeeping.save_reported_state(
        warehouse, read_table(spark, data_dir, BATCH_RESULTS)
    )
    return warehouse.read(SOURCE_STATE)


def verify_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the state table matches the file version last read by workers."""
    return batches.verify_saved_state(
        *read_tables(spark, data_dir, BATCH_RESULTS, SOURCE_STATE)
    )


def batch_fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fetch results per 1000-row batch of each database."""
    tables = read_tables(spark, data_dir, FS_ENTRIES, NODE_TOKENS, FETCH_ATTEMPTS)
    return batches.batch_fetch_summary(*tables)


def batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals, throughput and estimated time remaining after each reported batch."""
    return batches.batch_progress(read_table(spark, data_dir, BATCH_RESULTS))


def source_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run wrote at least 80 percent of its batches without errors."""
    return batches.source_run_summary(read_table(spark, data_dir, BATCH_RESULTS))


def classify_retryable_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify write errors as retryable or non-retryable."""
    return batches.retryable_errors(read_table(spark, data_dir, BATCH_RESULTS))
