"""Streaming events for sync sessions. A session may arrive as running and again as closed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfleet.functions.error_summary import last_error_types
from tallyfleet.functions.numbers import zero_if_null
from tallyfleet.operators.sessions import COMPLETED, FAILED, INTERRUPTED, with_rates
from tallyfleet.schemas import Table
from tallyfleet.sources.tables import conform_to_schema
from tallyfleet.streaming.repeats import deduplicate_stream
from tallyfleet.streaming.sink import Sink

STARTED = "started"
METRIC_COLUMNS = (
    "duration_seconds",
    "records_per_second",
    "ipfs_success_rate",
    "sql_success_rate",
)

SESSION_EVENTS = Table(
    "session_events",
    {
        "session_id": "string",
        "event": "string",
        "source_ip": "string",
        "event_at": "timestamp",
        "records": "bigint",
        "databases": "bigint",
        **dict.fromkeys(METRIC_COLUMNS, "double"),
        "had_errors": "boolean",
    },
    key=("session_id", "event"),
)


def announce_sessions(sync_sessions: DataFrame, sink: Sink) -> StreamingQuery:
    """Append each session's start and end events to `SESSION_EVENTS` exactly once."""
    events_df = deduplicate_stream(
        build_session_events(sync_sessions), SESSION_EVENTS.key
    )
    return sink.commit(
        events_df, lambda transaction, df, _: transaction.append(SESSION_EVENTS, df)
    )


def build_session_events(sync_sessions: DataFrame) -> DataFrame:
    """Build each session's 'started' event and, once closed, an end event (its lowercase status).

    All end events include the record count. Only 'completed' events include the other metrics.
    """
    status, event = F.col("status"), F.col("event")
    end_event = F.when(status.isin(COMPLETED, INTERRUPTED, FAILED), F.lower(status))
    completion_metrics = {
        "databases": zero_if_null("total_databases_processed"),
        **{name: F.col(name) for name in METRIC_COLUMNS},
        "had_errors": zero_if_null(
            F.array_size(last_error_types(F.col("error_summary")))
        )
        > 0,
    }
    event_columns = {
        "event_at": F.when(event == STARTED, F.col("start_time")).otherwise(
            F.col("end_time")
        ),
        "records": F.when(event != STARTED, F.col("records")),
        **{
            name: F.when(event == COMPLETED.lower(), metric)
            for name, metric in completion_metrics.items()
        },
    }
    event_names = F.array_compact(F.array(F.lit(STARTED), end_event))
    events_df = with_rates(sync_sessions).withColumn("event", F.explode(event_names))
    return conform_to_schema(events_df.withColumns(event_columns), SESSION_EVENTS)
