"""Build rows for the session table, which has one row per sync run on a machine."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.error_summary import (
    MAX_RECENT_ERRORS,
    error_entry,
    to_summary,
)
from tallyfleet.functions.numbers import at_least_one, zero_if_null, percent, total
from tallyfleet.functions.times import timestamp_literal, seconds_between
from tallyfleet.operators.ordered import collect_sorted_list, top_n_per_group
from tallyfleet.operators.runs import deduplicate_batches, aggregate_run_totals
from tallyfleet.schemas import SESSIONS

RUNNING = "RUNNING"
COMPLETED = "COMPLETED"
INTERRUPTED = "INTERRUPTED"
FAILED = "FAILED"

TOTAL_COLUMNS = tuple(name for name in SESSIONS.columns if name.startswith("total_"))
RUN_TOTALS = (*TOTAL_COLUMNS, "databases_failed")
# Columns preserved when a session is closed.
SESSION_START_COLUMNS = ("session_id", "source_ip", "start_time")
# Sort order for the errors in a session's batch results.
BATCH_ORDER = ("finished_at", "db_path", "batch_no")


def create_sessions(sources: DataFrame, run_id: str, start_time: datetime) -> DataFrame:
    """Create a running session for each machine that has a source.

    IDs are formatted as UUIDs but derived from `run_id`, so they are stable across task retries.
    """
    digest = F.md5(F.concat(F.lit(run_id), "source_ip"))
    session_id = F.regexp_replace(
        digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    return (
        sources.select("source_ip")
        .distinct()
        .withColumns(
            {
                "session_id": session_id,
                "start_time": timestamp_literal(start_time),
                "end_time": F.lit(None),
                "status": F.lit(RUNNING),
                "error_summary": F.lit(None),
                **{name: F.lit(0) for name in TOTAL_COLUMNS},
            }
        )
    )


def close_sessions_from_sources(
    sessions: DataFrame,
    sources: DataFrame,
    saved_state: DataFrame,
    status: str,
    end_time: datetime,
    fatal_error: str | None = None,
) -> DataFrame:
    """Close a sync run's sessions, adding totals, `databases_failed` and the latest `errors`.

    `sources` flags the databases the run `handled` and holds the `problem` of any that failed.
    `saved_state` holds the state rows that the run committed. A `fatal_error` that ended the run
    becomes every session's last error.
    """
    is_failed = F.col("handled") & F.col("problem").isNotNull()
    totals_df = (
        sources.select("db_path", "source_ip", "handled", "problem")
        .join(saved_state, "db_path", "left")
        .groupBy("source_ip")
        .agg(
            F.count("*").alias("total_databases_found"),
            F.count_if(F.col("handled") & ~is_failed).alias(
                "total_databases_processed"
            ),
            F.count_if(is_failed).alias("databases_failed"),
            total("record_count").alias("total_records_processed"),
            total("ipfs_success_count").alias("total_ipfs_success"),
            total("ipfs_fail_count").alias("total_ipfs_failures"),
            total("validation_error_count").alias("total_validation_errors"),
            # Commits are atomic, so there are no partial inserts.
            total("record_count").alias("total_sql_inserts"),
            F.lit(0).alias("total_sql_errors"),
        )
    )
    failed_df = sources.filter(is_failed).select("source_ip", "db_path", "problem")
    if fatal_error:
        failed_df = failed_df.union(
            sessions.select("source_ip", F.lit(None), F.lit(fatal_error))
        )
    failed_df = failed_df.withColumn("fatal", F.isnull("db_path"))
    error_type = F.when(F.col("fatal"), "system").otherwise("database")
    entry = error_entry(
        timestamp_literal(end_time), error_type, F.col("problem"), "db_path"
    )
    errors_df = _collect_latest_errors(
        failed_df, "source_ip", ["fatal", "db_path"], entry
    )
    return (
        sessions.select(*SESSION_START_COLUMNS)
        .join(totals_df, "source_ip")
        .join(errors_df, "source_ip", "left")
        .withColumns(
            {
                "status": F.lit(status),
                "end_time": timestamp_literal(end_time),
                "error_summary": to_summary(F.col("errors")),
            }
        )
    )


def close_sessions_from_batches(
    sync_sessions: DataFrame, batch_results: DataFrame
) -> DataFrame:
    """Close the running sessions that have batch results, and return them with their `errors`.

    A session is complete if each of its runs reached its last batch. Otherwise it is marked
    failed if any batch had a system error, or interrupted if none did.
    """
    rows = F.sum("all_rows")
    fetched = F.sum("all_fetched")
    insert_errors = F.sum("all_insert_errors")
    status = (
        F.when(F.bool_and("reached_last_batch"), COMPLETED)
        .when(F.bool_or("had_system_error"), FAILED)
        .otherwise(INTERRUPTED)
    )
    totals_df = (
        aggregate_run_totals(deduplicate_batches(batch_results))
        .groupBy("session_id")
        .agg(
            status.alias("status"),
            F.max("finished_at").alias("end_time"),
            F.count_if("succeeded").alias("total_databases_processed"),
            rows.alias("total_records_processed"),
            fetched.alias("total_ipfs_success"),
            (rows - fetched).alias("total_ipfs_failures"),
            (rows - insert_errors).alias("total_sql_inserts"),
            insert_errors.alias("total_sql_errors"),
            F.sum("all_invalid").alias("total_validation_errors"),
        )
    )
    message = F.col("error_message")
    entry = error_entry(
        F.col("finished_at"), F.col("error_type"), message, "db_path", "batch_no"
    )
    errors_df = deduplicate_batches(batch_results.filter(message.isNotNull()))
    return (
        sync_sessions.filter(F.col("status") == RUNNING)
        .select(*SESSION_START_COLUMNS, "total_databases_found")
        .join(totals_df, "session_id")
        .join(
            _collect_latest_errors(errors_df, "session_id", BATCH_ORDER, entry),
            "session_id",
            "left",
        )
        .withColumn("error_summary", to_summary(F.col("errors")))
    )


def drop_unsuccessful_sessions(sync_sessions: DataFrame) -> DataFrame:
    """Filter out interrupted and failed sessions."""
    status = F.col("status")
    return sync_sessions.filter(status.isNull() | ~status.isin(INTERRUPTED, FAILED))


def with_rates(sessions: DataFrame) -> DataFrame:
    """Add each session's duration, throughput and success rates. Null totals count as 0."""
    records = zero_if_null("total_records_processed").cast("bigint")
    duration = seconds_between("start_time", "end_time")
    written = records - zero_if_null("total_sql_errors")
    return sessions.withColumns(
        {
            "records": records,
            "duration_seconds": duration,
            "records_per_second": records / at_least_one(duration),
            "ipfs_success_rate": percent(
                zero_if_null("total_ipfs_success"), at_least_one(records)
            ),
            "sql_success_rate": percent(written, at_least_one(records)),
        }
    )


def _collect_latest_errors(
    df: DataFrame, group_key: str, order_by: Sequence[str], entry: Column
) -> DataFrame:
    """Collect the latest entries per `group_key` into an `errors` array, oldest first."""
    return (
        top_n_per_group(
            df, [group_key], [F.desc(name) for name in order_by], MAX_RECENT_ERRORS
        )
        .groupBy(group_key)
        .agg(collect_sorted_list(entry, -F.col("place")).alias("errors"))
    )
