"""Streaming jobs for the workers' batch reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfleet.functions.error_summary import MAX_RECENT_ERRORS
from tallyfleet.functions.numbers import percent
from tallyfleet.functions.text import is_longer
from tallyfleet.operators.joins import lookup, prefilter_by_keys
from tallyfleet.operators.ordered import top_n_per_group
from tallyfleet.operators.runs import deduplicate_batches, aggregate_run_totals
from tallyfleet.operators.sessions import BATCH_ORDER
from tallyfleet.schemas import BATCH_RESULTS, RUN_KEY, Table
from tallyfleet.sources.warehouse import TableSnapshot, Transaction
from tallyfleet.streaming.repeats import deduplicate_stream
from tallyfleet.streaming.sink import Sink

# Smaller syncs do not warrant a completion notification.
MIN_NOTIFICATION_RECORDS = 1000
# Maximum number of errors retained per session, and the error types that trigger an alert.
MAX_RETAINED_ERRORS = 1000
ALERT_TYPES = ("database", "system", "connection")
# Alert messages are truncated after this many characters.
MAX_ALERT_LENGTH = 500

ERROR_FIELDS = (*BATCH_ORDER, "error_type", "error_message")
ERROR_DDL = ", ".join(f"{name}: {BATCH_RESULTS.types[name]}" for name in ERROR_FIELDS)

COMPLETION_NOTIFICATIONS = Table(
    "announcements",
    {
        "session_id": "string",
        "db_path": "string",
        "records": "bigint",
        "ipfs_success_rate": "double",
        "completed_at": "timestamp",
        "duration_seconds": "double",
        "withdrawn": "boolean",
    },
    key=RUN_KEY,
)
SESSION_ERRORS = Table(
    "session_errors",
    {"session_id": "string", "errors": f"array<struct<{ERROR_DDL}>>"},
    key=("session_id",),
)
ERROR_ALERTS = Table(
    "error_alerts",
    BATCH_RESULTS.types_of(BATCH_RESULTS.key)
    | {"source_ip": "string"}
    | BATCH_RESULTS.types_of(["finished_at", "error_type"])
    | {"message": "string"},
    key=BATCH_RESULTS.key,
)


def announce_completions(
    batch_results: DataFrame, sink: Sink, min_records: int = MIN_NOTIFICATION_RECORDS
) -> StreamingQuery:
    """Maintain one notification per fully reported run with at least `min_records` records.

    A late report updates the notification, or withdraws it if more batches turn out to have
    been planned. Read the active notifications with `read_completion_notifications`.
    """
    records = F.col("processed_rows")
    is_eligible = (F.col("reported_batches") >= F.col("planned_batches")) & (
        records >= min_records
    )
    reports_df = deduplicate_stream(
        batch_results.drop("error_message"), BATCH_RESULTS.key
    )
    runs_df = aggregate_run_totals(reports_df).select(
        *RUN_KEY,
        records.alias("records"),
        percent(F.col("ipfs_success"), records).alias("ipfs_success_rate"),
        F.col("finished_at").alias("completed_at"),
        "duration_seconds",
        (~is_eligible).alias("withdrawn"),
    )

    def process_batch(
        transaction: Transaction, batch_df: DataFrame, row_count: int
    ) -> None:
        existing_df = transaction.read_near(
            COMPLETION_NOTIFICATIONS, batch_df, RUN_KEY, row_count
        )
        withdrawn_df = batch_df.filter("withdrawn").join(
            existing_df, list(RUN_KEY), "left_semi"
        )
        transaction.upsert(
            COMPLETION_NOTIFICATIONS,
            batch_df.filter(~F.col("withdrawn")).union(withdrawn_df),
        )

    return sink.commit(runs_df, process_batch)


def read_completion_notifications(snapshot: TableSnapshot) -> DataFrame:
    """Read the notifications written by `announce_completions`, excluding withdrawn ones."""
    return (
        snapshot.read(COMPLETION_NOTIFICATIONS)
        .filter(~F.col("withdrawn"))
        .drop("withdrawn")
    )


def track_session_errors(
    batch_results: DataFrame, sink: Sink, max_kept: int = MAX_RETAINED_ERRORS
) -> StreamingQuery:
    """Retain each session's first `max_kept` errors by event time, including late arrivals.

    Read the most recent retained errors with `get_latest_session_errors`.
    """

    def process_batch(
        transaction: Transaction, batch_df: DataFrame, row_count: int
    ) -> None:
        existing_df = (
            transaction.read_near(
                SESSION_ERRORS, batch_df, SESSION_ERRORS.key, row_count
            )
            .join(batch_df.select("session_id").distinct(), "session_id", "left_semi")
            .select("session_id", F.inline("errors"))
        )
        errors_df = deduplicate_batches(batch_df.unionByName(existing_df))
        session_errors_df = (
            top_n_per_group(errors_df, ["session_id"], BATCH_ORDER, max_kept)
            .groupBy("session_id")
            .agg(F.sort_array(F.collect_list(F.struct(*ERROR_FIELDS))).alias("errors"))
        )
        transaction.upsert(SESSION_ERRORS, session_errors_df)

    failed_df = batch_results.filter(F.col("error_type").isNotNull())
    return sink.commit(failed_df.select("session_id", *ERROR_FIELDS), process_batch)


def get_latest_session_errors(snapshot: TableSnapshot) -> DataFrame:
    """Return each session's last ten retained errors, numbered by position in its full list."""
    start_pos = F.greatest(F.size("errors") - MAX_RECENT_ERRORS + 1, F.lit(1))
    latest = F.posexplode(F.slice("errors", start_pos, MAX_RECENT_ERRORS)).alias(
        "index", "error"
    )
    return (
        snapshot.read(SESSION_ERRORS)
        .select("session_id", start_pos.alias("first_no"), latest)
        .select(
            "session_id",
            (F.col("first_no") + F.col("index")).alias("error_no"),
            "error.*",
        )
        .withColumn("needs_alert", F.col("error_type").isin(*ALERT_TYPES))
    )


def raise_error_alerts(
    batch_results: DataFrame, sink: Sink, sync_sessions: DataFrame
) -> StreamingQuery:
    """Append an alert to `ERROR_ALERTS` as each database, system or connection error arrives.

    Duplicate reports are ignored, however late they arrive. `source_ip` comes from the batch's
    session and is null if the session is missing from `sync_sessions`.
    """
    message = F.col("error_message")
    truncated = F.concat(F.substring(message, 1, MAX_ALERT_LENGTH), F.lit("..."))
    errors_df = batch_results.filter(F.col("error_type").isin(*ALERT_TYPES)).select(
        *BATCH_RESULTS.key,
        "finished_at",
        "error_type",
        F.when(is_longer("error_message", MAX_ALERT_LENGTH), truncated)
        .otherwise(message)
        .alias("message"),
    )

    def process_batch(
        transaction: Transaction, batch_df: DataFrame, row_count: int
    ) -> None:
        sessions_df = prefilter_by_keys(
            sync_sessions, batch_df, ["session_id"], row_count
        )
        source_ips_df = sessions_df.select("session_id", "source_ip")
        transaction.append(
            ERROR_ALERTS, lookup(batch_df, source_ips_df, ["session_id"])
        )

    return sink.commit(deduplicate_stream(errors_df, BATCH_RESULTS.key), process_batch)
