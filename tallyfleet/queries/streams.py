"""Streaming jobs, each run until it has processed all of its input files in the snapshot."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfleet.plans.records import with_old_id
from tallyfleet.queries.snapshot import (
    SNAPSHOT_TIME,
    read_tables,
    create_temp_warehouse,
)
from tallyfleet.schemas import (
    BATCH_RESULTS,
    FETCH_ATTEMPTS,
    FS_ENTRIES,
    LOG_LINES,
    NODE_TOKENS,
    RECORD_FEED,
    RECORD_KEY,
    SOURCE_STATE,
    SYNC_SESSIONS,
    Table,
)
from tallyfleet.sources.tables import read_or_empty, stream_table
from tallyfleet.streaming import batches, feed, ingest, logs, sessions
from tallyfleet.streaming.sink import Sink


def stream_ingest_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, enrich and validate rows from new or changed databases as they arrive."""
    tables = read_tables(spark, data_dir, FS_ENTRIES, FETCH_ATTEMPTS)
    state = read_or_empty(spark, data_dir, SOURCE_STATE)
    sink = _run_stream_to_completion(
        spark, data_dir, NODE_TOKENS, ingest.ingest_source_rows, *tables, state
    )
    return sink.warehouse.read(ingest.PREPARED_ROWS)


def stream_merge_records(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Merge the prepared record stream into the central table and return the upserted records."""
    sink = _run_stream_to_completion(
        spark, data_dir, RECORD_FEED, feed.merge_records, as_of
    )
    return with_old_id(
        feed.read_merged_feed_records(sink.warehouse), ~F.col("created_by_feed")
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to one row per record version, with the retained `feed_id`."""
    deduplicated = _run_stream_to_completion(
        spark, data_dir, RECORD_FEED, feed.drop_redeliveries
    ).appended()
    return deduplicated.select(*RECORD_KEY, "updated_at", "feed_id")


def stream_log_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail the main logs of all machines, parsing lines as they arrive."""
    return _run_stream_to_completion(
        spark, data_dir, LOG_LINES, logs.tail_main_logs
    ).appended()


def stream_hourly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide processing rates per clock hour."""
    sink = _run_stream_to_completion(
        spark, data_dir, LOG_LINES, logs.track_hourly_rates
    )
    return sink.warehouse.read(logs.HOURLY_RATES)


def stream_progress_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return progress alerts, throttled to at most one every five minutes per log."""
    sink = _run_stream_to_completion(
        spark, data_dir, LOG_LINES, logs.send_progress_alerts
    )
    return logs.read_progress_alerts(sink.warehouse)


def stream_source_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one notification per finished run of at least 1000 records."""
    sink = _run_stream_to_completion(
        spark, data_dir, BATCH_RESULTS, batches.announce_completions
    )
    return batches.read_completion_notifications(sink.warehouse)


def stream_session_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ten entries of each session's bounded error list."""
    sink = _run_stream_to_completion(
        spark, data_dir, BATCH_RESULTS, batches.track_session_errors
    )
    return batches.get_latest_session_errors(sink.warehouse)


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per database, system or connection error in the batch results."""
    sync_sessions = read_or_empty(spark, data_dir, SYNC_SESSIONS)
    sink = _run_stream_to_completion(
        spark, data_dir, BATCH_RESULTS, batches.raise_error_alerts, sync_sessions
    )
    return sink.warehouse.read(batches.ERROR_ALERTS)


def stream_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session start and end events, with metrics for completed sessions."""
    sink = _run_stream_to_completion(
        spark, data_dir, SYNC_SESSIONS, sessions.announce_sessions
    )
    return sink.warehouse.read(sessions.SESSION_EVENTS)


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    job: Callable[..., StreamingQuery],
    *job_args
) -> Sink:
    sink = Sink(create_temp_warehouse(spark, data_dir), job.__name__)
    job(stream_table(spark, data_dir, table), sink, *job_args).awaitTermination()
    return sink
