"""CLI command handlers. Each handler's docstring is used as its help text."""

import os

from pyspark.sql import functions as F

from tallyfleet.cli.context import TABLES, Context
from tallyfleet.cli.registry import REPORTS, SQL_TABLES, STREAMS
from tallyfleet.logs.search import search_with_context
from tallyfleet.logs.summary import METRIC_COLUMNS
from tallyfleet.plans import (
    bookkeeping,
    exchange,
    feed,
    log_reports,
    maintenance,
    recovery,
)
from tallyfleet.plans.catalogue import sync_catalogue
from tallyfleet.plans.checks import JobError, NotConfirmedError, require_no_violations
from tallyfleet.plans.content import (
    fetch_missing_content,
    refetch_content,
    retry_transient_fetches,
)
from tallyfleet.plans.metadata_sync import sync_metadata, complete_stubs
from tallyfleet.plans.retention import archive_old_records, restore_archived_records
from tallyfleet.plans.sync import sync as sync_fleet
from tallyfleet.schemas import (
    BATCH_RESULTS,
    CENTRAL_TABLES,
    FETCH_ATTEMPTS,
    FT_TOKENS,
    LOG_LINES,
    RECORD_FEED,
    SESSIONS,
)
from tallyfleet.sources import sqlite_files
from tallyfleet.sources.exports import ReportFolder
from tallyfleet.sources.scratch import Scratch
from tallyfleet.sources.tables import stream_table
from tallyfleet.streaming.logs import collect_log_files
from tallyfleet.streaming.sink import Sink

LOAD_POLICIES = {
    "newest": feed.merge_feed,
    "preserve": feed.merge_feed_preserving,
    "append": feed.append_feed,
}


def init(context: Context) -> None:
    """Create the central tables, seeding them from the data folder where available."""
    if context.options.data:
        context.warehouse.adopt(context.options.data, *CENTRAL_TABLES)
    context.warehouse.create_missing(*CENTRAL_TABLES)


def import_table(context: Context) -> None:
    """Populate an empty central table from a relational database or any other Spark source."""
    options = context.options
    table = TABLES[context.options.table]
    exchange.import_table(context.warehouse, table, options.format, options.settings)


def export_table(context: Context) -> None:
    """Export a central table to a relational database or any other Spark sink."""
    options = context.options
    table = TABLES[context.options.table]
    exchange.export_table(context.warehouse, table, options.format, options.settings)


def sync(context: Context) -> None:
    """Merge tokens from all new and changed node databases into the central table."""
    options = context.options
    warehouse = context.warehouse
    # Resolve the inputs first so that a mistyped path fails before anything is deleted.
    fleet = context.fleet
    content_provider = None if options.metadata_only else context.content
    if options.clear:
        maintenance.clear_all(warehouse, confirmed=options.yes)
    if options.cleanup_locks:
        maintenance.purge_lock_errors(warehouse, confirmed=options.yes)
    if options.metadata_only:
        sync_metadata(warehouse, fleet, context.as_of)
        return
    if options.refetch:
        refetch_content(warehouse, content_provider)
    try:
        result = sync_fleet(
            warehouse,
            fleet,
            content_provider,
            context.as_of,
            waves=options.waves,
            should_stop=lambda completed_waves: context.stop_requested.is_set(),
            remember_empty=options.remember_empty,
            fall_back=options.fall_back_per_source,
        )
    except Exception:
        if options.fall_back_to_metadata:
            sync_metadata(warehouse, fleet, context.as_of)
        raise
    context.emit(
        result.report.select(
            "source_ip",
            "status",
            "total_databases_processed",
            "databases_failed",
            "records",
            "ipfs_success_rate",
        )
    )


def restart(context: Context) -> None:
    """Recover from a failed run: clean up the central tables, then resync every database."""
    _require_cleanup_confirmation(context)
    context.emit(
        recovery.clean_up_and_resync(
            context.warehouse, context.fleet, context.content, context.as_of
        )
    )


def retry_locks(context: Context) -> None:
    """Delete records with lock errors, resync, and show which were recovered."""
    inputs = (context.warehouse, context.fleet, context.content, context.as_of)
    context.emit(recovery.retry_lock_errors(*inputs, confirmed=context.options.yes))


def retry_fetches(context: Context) -> None:
    """Retry fetches that failed on a lock or timeout, and update the records on success."""
    context.emit(retry_transient_fetches(context.warehouse, context.content))


def complete_metadata(context: Context) -> None:
    """Backfill the stub records created by a metadata-only sync."""
    complete_stubs(context.warehouse, context.fleet, context.content)


def fetch_missing(context: Context) -> None:
    """Fetch live content for tokens with no recorded response, and record the attempts."""
    if context.fetcher is None:
        raise JobError("Say how to fetch, with --program or --node-programs.")
    if context.options.data:
        context.warehouse.adopt(context.options.data, FETCH_ATTEMPTS)
    context.emit(
        fetch_missing_content(context.warehouse, context.fleet, context.fetcher)
    )


def catalogue(context: Context) -> None:
    """Parse the content of the issuer's fungible tokens into the catalogue."""
    options = context.options
    if options.database:
        db_path = os.path.abspath(options.database)
        path_df = context.spark.range(1).select(F.lit(db_path).alias("db_path"))
        scan_df = Scratch(context.spark).keep(sqlite_files.scan_fungible(path_df))
        require_no_violations(
            sqlite_files.skipped_files(scan_df), "The token ids cannot be read"
        )
        ft_tokens = sqlite_files.scanned_rows(scan_df)
    else:
        ft_tokens = context.table(FT_TOKENS)
    sync_catalogue(
        context.warehouse, ft_tokens, context.content, context.as_of, options.store
    )


def load(context: Context) -> None:
    """Load the feed of prepared records into the central table."""
    load_feed = LOAD_POLICIES[context.options.policy]
    context.emit(
        load_feed(context.warehouse, context.table(RECORD_FEED), context.as_of)
    )


def cleanup(context: Context) -> None:
    """Delete duplicate records, the sync state and broken sessions."""
    _require_cleanup_confirmation(context)
    context.emit(maintenance.clean_up(context.warehouse))


def purge_locks(context: Context) -> None:
    """Delete the records whose fetch failed on a store lock."""
    maintenance.purge_lock_errors(context.warehouse, confirmed=context.options.yes)


def archive(context: Context) -> None:
    """Move records past the retention period to an archive partitioned by sync date."""
    archive_old_records(context.warehouse, context.as_of, context.options.days)


def restore(context: Context) -> None:
    """Restore one day's records from the archive, skipping any that have since been resynced."""
    restore_archived_records(context.warehouse, context.options.day)


def compact(context: Context) -> None:
    """Compact each table into a single folder, and list the folders that are no longer used."""
    with context.warehouse.transaction() as transaction:
        for table in SQL_TABLES:
            transaction.compact(table)
    for table in SQL_TABLES:
        for folder in context.warehouse.unused_folders(table):
            print(folder)


def save_state(context: Context) -> None:
    """Update the state table from the workers' batch results."""
    context.emit(
        bookkeeping.save_reported_state(context.warehouse, context.table(BATCH_RESULTS))
    )


def close_sessions(context: Context) -> None:
    """Close sessions still marked as running, based on their batch results."""
    closed_df = bookkeeping.close_open_sessions(
        context.warehouse, context.table(BATCH_RESULTS)
    )
    context.emit(closed_df.select(*SESSIONS.columns))


def export_sessions(context: Context) -> None:
    """Export each session's timings, totals and rates as JSON."""
    bookkeeping.export_session_metrics(context.table(SESSIONS), context.options.out)


def logs(context: Context) -> None:
    """Analyse sync logs for per-machine throughput, success rates, errors and recommendations."""
    options = context.options
    log_lines = context.table(LOG_LINES)
    folder = ReportFolder(context.spark, options.out)
    if options.errors_only:
        output_df = log_reports.write_error_report(
            log_lines, folder, context.as_of, options.hours
        )
    else:
        report_df = log_reports.write_log_report(
            log_lines, folder, context.as_of, options.hours
        )
        output_df = report_df.select(
            "source_ip", *METRIC_COLUMNS, "recommendations.finding"
        )
    if options.export_csv:
        log_reports.export_hourly_rates(log_lines, options.export_csv)
    context.emit(output_df)


def monitor(context: Context) -> None:
    """Show each daily log's status, and save its latest activity and errors."""
    folder = ReportFolder(context.spark, context.options.out)
    context.emit(log_reports.write_monitor_report(context.table(LOG_LINES), folder))


def search(context: Context) -> None:
    """Search one log type for a phrase, such as a token id, and show matches with context lines."""
    options = context.options
    log_lines = context.table(LOG_LINES)
    matches_df = search_with_context(
        log_lines, options.phrase, options.context, options.kind
    )
    context.emit(matches_df.orderBy(*LOG_LINES.key))


def collect_logs(context: Context) -> None:
    """Incrementally ingest a folder's text logs into the warehouse, handling log rotation."""
    options = context.options
    sink = Sink(context.warehouse, options.name, options.interval)
    collect_log_files(
        options.folder, sink, options.pattern, options.source_ip
    ).awaitTermination()


def report(context: Context) -> None:
    """Run one of the read-only reports."""
    context.emit(context.call(REPORTS[context.options.name]))


def sql(context: Context) -> None:
    """Run a Spark SQL query against the tables in the warehouse and the data folder."""
    for table in SQL_TABLES:
        df = context.find_table(table)
        if df is not None:
            df.createOrReplaceTempView(table.name)
    context.emit(context.spark.sql(context.options.query))


def stream(context: Context) -> None:
    """Run a streaming job on files as they arrive in the data folder."""
    options = context.options
    job, table = STREAMS[options.name]
    stream_df = stream_table(
        context.spark, options.data, table, options.files_per_batch
    )
    sink = Sink(context.warehouse, options.name, options.interval)
    context.call(job, sink=sink, **{table.name: stream_df}).awaitTermination()


def _require_cleanup_confirmation(context: Context) -> None:
    if not context.options.yes:
        raise NotConfirmedError(
            "Repeated records, all state and broken sessions would be deleted."
        )
