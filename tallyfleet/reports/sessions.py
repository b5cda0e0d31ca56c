"""Reports on sync sessions and on the state table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.error_summary import last_error_types
from tallyfleet.functions.numbers import percent, rounded_percent, integer_divide
from tallyfleet.functions.times import clock_seconds_between, timestamp_literal
from tallyfleet.operators.sessions import RUNNING


def session_performance(sync_sessions: DataFrame) -> DataFrame:
    """Return each session's throughput (whole records per second) and fetch success rate."""
    record_count = F.col("total_records_processed")
    duration_seconds = clock_seconds_between("start_time", "end_time")
    return sync_sessions.select(
        "session_id",
        "start_time",
        "end_time",
        record_count,
        integer_divide(record_count, duration_seconds).alias("records_per_second"),
        percent(F.col("total_ipfs_success"), record_count).alias("ipfs_success_rate"),
        "status",
    )


def running_sessions(sync_sessions: DataFrame, as_of: datetime) -> DataFrame:
    """Return sessions still marked as running, with their elapsed time and throughput."""
    record_count = F.col("total_records_processed")
    elapsed_seconds = clock_seconds_between("start_time", timestamp_literal(as_of))
    return sync_sessions.filter(F.col("status") == RUNNING).select(
        "session_id",
        "source_ip",
        "start_time",
        record_count,
        elapsed_seconds.alias("running_seconds"),
        integer_divide(record_count, elapsed_seconds).alias("current_rate"),
    )


def session_error_breakdown(sync_sessions: DataFrame) -> DataFrame:
    """Count each session's last ten stored errors by type, skipping malformed summaries."""
    error_type = F.explode(last_error_types(F.col("error_summary")))
    return (
        sync_sessions.filter(F.col("error_summary").isNotNull())
        .select("session_id", error_type.alias("error_type"))
        .groupBy("session_id", "error_type")
        .agg(F.count("*").alias("error_count"))
    )


def processing_history(processed_dbs: DataFrame) -> DataFrame:
    """Return each database's last sync time and content fetch metrics."""
    success_rate = rounded_percent(F.col("ipfs_success_count"), F.col("record_count"))
    return processed_dbs.select(
        "db_path",
        "record_count",
        "ipfs_success_count",
        "ipfs_fail_count",
        success_rate.alias("success_rate"),
        "last_processed",
    )
