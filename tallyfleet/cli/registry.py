"""Registry of named reports and streaming jobs, and of the tables available to `sql`."""

from tallyfleet.cli.context import TABLES
from tallyfleet.learning import batch_duration, error_templates, fetch_risk
from tallyfleet.logs import errors, lines, monitor, performance, search, summary
from tallyfleet.operators import discovery, duplicates, enrichment, lineage, validation
from tallyfleet.plans.feed import REJECTED_RECORDS
from tallyfleet.plans.log_collection import LOG_OFFSETS
from tallyfleet.plans.retention import ARCHIVED_RECORDS
from tallyfleet.reports import (
    audits,
    batches,
    catalogue,
    estimates,
    records,
    sessions,
    sources,
)
from tallyfleet.schemas import (
    BATCH_RESULTS,
    LOG_LINES,
    NODE_TOKENS,
    RECORD_FEED,
    SESSIONS,
)
from tallyfleet.sources import sqlite_files
from tallyfleet.streaming import batches as batch_streams
from tallyfleet.streaming import feed, ingest
from tallyfleet.streaming import logs as log_streams
from tallyfleet.streaming import sessions as session_streams

REPORTS = {
    "plan_changed_sources": discovery.plan_sources,
    "sync_backlog": sources.sync_backlog,
    "map_content_stores": sources.content_stores,
    "map_store_programs": sources.store_programs,
    "store_coverage": sources.store_coverage,
    "probe_database_files": sqlite_files.probe_files,
    "scan_database_files": sqlite_files.token_rows,
    "scan_fungible_ids": sqlite_files.fungible_ids,
    "skipped_id_files": sqlite_files.skipped_id_files,
    "clean_source_rows": sources.cleaned_rows,
    "resolve_fetch_attempts": enrichment.resolve_attempts,
    "enrich_source_rows": sources.enriched_rows,
    "node_health": records.node_health,
    "overall_fetch_success": records.overall_fetch_success,
    "node_sync_summary": records.node_sync_summary,
    "null_profile": records.null_profile,
    "records_by_source": records.records_by_source,
    "duplicate_summary": duplicates.duplicate_summary,
    "duplicate_key_groups": duplicates.duplicate_keys,
    "duplicate_token_ids": records.duplicate_token_ids,
    "dedup_keep_latest": duplicates.keep_latest,
    "content_breakdown": records.content_breakdown,
    "fetch_error_counts": records.fetch_error_counts,
    "lock_errors_by_store": records.lock_errors_by_store,
    "node_errors_last_day": records.node_errors,
    "machine_errors_last_day": records.machine_errors,
    "sync_rate_by_hour": records.sync_rate_by_hour,
    "recently_synced_records": records.recently_synced,
    "failed_fetch_records": records.failed_fetches,
    "latest_fetched_records": records.latest_fetched,
    "latest_invalid_records": records.latest_invalid,
    "validate_records": validation.validate,
    "validation_findings": records.validation_findings,
    "multi_node_tokens": audits.multi_node_tokens,
    "content_mismatches": audits.content_mismatches,
    "token_holders": audits.token_holders,
    "content_variants": audits.content_variants,
    "reconcile_sources": audits.reconcile_sources,
    "reconcile_catalogue": audits.reconcile_catalogue,
    "token_lineage_roots": lineage.trace_lineage,
    "catalogue_run_summary": catalogue.run_summary,
    "catalogue_sync_rate": catalogue.sync_rate,
    "catalogue_name_counts": catalogue.name_counts,
    "catalogue_top_creators": catalogue.top_creators,
    "catalogue_latest_entries": catalogue.latest_entries,
    "session_performance": sessions.session_performance,
    "running_sessions": sessions.running_sessions,
    "session_error_breakdown": sessions.session_error_breakdown,
    "processing_history": sessions.processing_history,
    "verify_saved_state": batches.verify_saved_state,
    "batch_fetch_summary": batches.batch_fetch_summary,
    "batch_progress": batches.batch_progress,
    "source_run_summary": batches.source_run_summary,
    "classify_retryable_errors": batches.retryable_errors,
    "log_parse_lines": lines.parse_lines,
    "log_facts": lines.extract_facts,
    "log_recommendations": summary.recommendations,
    "log_hourly_rates": performance.hourly_rates,
    "log_component_outcomes": performance.component_outcomes,
    "log_token_history": performance.token_history,
    "log_operation_durations": performance.operation_durations,
    "log_error_timeline": errors.error_timeline,
    "log_error_breakdown": errors.error_breakdown,
    "log_correlation_chains": errors.correlation_chains,
    "log_chain_links": errors.correlation_links,
    "log_error_patterns": errors.error_causes,
    "log_timeout_context": search.search_with_context,
    "monitor_daily_status": monitor.daily_status,
    "log_recent_activity": monitor.recent_activity,
    "log_error_tails": monitor.error_log_tails,
    "log_error_prefixes": monitor.error_prefixes,
    "approx_distinct_tokens": estimates.distinct_tokens,
    "approx_fetch_latency": estimates.fetch_latency,
    "approx_heavy_owners": estimates.heavy_owners,
    "learn_batch_duration": batch_duration.predict_recent_batches,
    "learn_fetch_failure_risk": fetch_risk.rate_recent_records,
    "learn_error_templates": error_templates.error_templates,
}

# Maps each stream name to its job and source table.
STREAMS = {
    "ingest_source_rows": (ingest.ingest_source_rows, NODE_TOKENS),
    "merge_records": (feed.merge_records, RECORD_FEED),
    "drop_redeliveries": (feed.drop_redeliveries, RECORD_FEED),
    "log_tail": (log_streams.tail_main_logs, LOG_LINES),
    "hourly_rates": (log_streams.track_hourly_rates, LOG_LINES),
    "progress_alerts": (log_streams.send_progress_alerts, LOG_LINES),
    "source_completions": (batch_streams.announce_completions, BATCH_RESULTS),
    "session_errors": (batch_streams.track_session_errors, BATCH_RESULTS),
    "error_alerts": (batch_streams.raise_error_alerts, BATCH_RESULTS),
    "session_events": (session_streams.announce_sessions, SESSIONS),
}

SQL_TABLES = (
    *TABLES.values(),
    REJECTED_RECORDS,
    ARCHIVED_RECORDS,
    LOG_OFFSETS,
    feed.MERGED_FEED_RECORDS,
    ingest.PREPARED_ROWS,
    log_streams.HOURLY_RATES,
    log_streams.PROGRESS_FACTS,
    log_streams.PROGRESS_ALERTS,
    log_streams.LAST_ALERTS,
    batch_streams.COMPLETION_NOTIFICATIONS,
    batch_streams.SESSION_ERRORS,
    batch_streams.ERROR_ALERTS,
    session_streams.SESSION_EVENTS,
)
