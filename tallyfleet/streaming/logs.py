"""Streaming jobs for log collection, processing rates and progress alerts."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfleet.functions.times import floor_time
from tallyfleet.logs.lines import is_log_of, parse_lines, timed_progress
from tallyfleet.logs.performance import rate_statistics
from tallyfleet.operators.joins import lookup
from tallyfleet.operators.python_tasks import flat_map_partitions
from tallyfleet.plans.log_collection import load_new_lines
from tallyfleet.schemas import LOG_LINES, Table
from tallyfleet.sources.scratch import Scratch
from tallyfleet.sources.warehouse import TableSnapshot, Transaction
from tallyfleet.streaming.sink import Sink

ALERT_INTERVAL_SECONDS = 300

HOURLY_RATES = Table(
    "hourly_rates",
    {
        "hour_start": "timestamp",
        "avg_rate": "double",
        "min_rate": "double",
        "max_rate": "double",
        "samples": "bigint",
    },
    key=("hour_start",),
)
PROGRESS_FACTS = Table(
    "progress_facts",
    {
        "log_path": "string",
        "line_no": "bigint",
        "source_ip": "string",
        "logged_at": "timestamp",
        "progress_pct": "double",
        "record_count": "bigint",
        "rate": "double",
    },
    key=LOG_LINES.key,
)
PROGRESS_ALERTS = Table(
    "progress_alerts",
    PROGRESS_FACTS.types | {"withdrawn": "boolean"},
    key=LOG_LINES.key,
)
# Throttling state per log: the last alert time and the highest line number processed.
LAST_ALERTS = Table(
    "last_alerts",
    {"log_path": "string", "sent_at": "timestamp", "last_line_no": "bigint"},
    key=("log_path",),
)


def collect_log_files(
    folder: str, sink: Sink, pattern: str = "*.log", source_ip: str | None = None
) -> StreamingQuery:
    """Tail the text logs under `folder`, handling log rotation. See `load_new_lines`."""
    return sink.repeat(
        lambda: load_new_lines(sink.warehouse, folder, pattern, source_ip)
    )


def tail_main_logs(log_lines: DataFrame, sink: Sink) -> StreamingQuery:
    """Parse incoming lines from the main logs and append them to the sink."""
    return sink.append(parse_lines(log_lines.filter(is_log_of("main"))))


def track_hourly_rates(log_lines: DataFrame, sink: Sink) -> StreamingQuery:
    """Upsert fleet-wide processing rates into `HOURLY_RATES`. State is one row per hour."""
    hour_start = floor_time("logged_at", 3600).alias("hour_start")
    rates_df = timed_progress(log_lines).groupBy(hour_start).agg(*rate_statistics())
    return sink.commit(
        rates_df, lambda transaction, df, _: transaction.upsert(HOURLY_RATES, df)
    )


def send_progress_alerts(
    log_lines: DataFrame, sink: Sink, interval_seconds: int = ALERT_INTERVAL_SECONDS
) -> StreamingQuery:
    """Write progress lines to `PROGRESS_ALERTS`, at most one per log every `interval_seconds`.

    Lines are evaluated by line number, regardless of arrival order. A late line causes its log's
    alerts to be recomputed from the stored facts: newly eligible alerts are added, and obsolete
    ones are marked `withdrawn`. Read the active alerts with `read_progress_alerts`.
    """

    def process_batch(
        transaction: Transaction, batch_df: DataFrame, row_count: int
    ) -> None:
        with Scratch(transaction.spark) as scratch:
            _judge(transaction, batch_df, row_count, interval_seconds, scratch)

    return sink.commit(
        timed_progress(log_lines), process_batch, prepare=_keep_first_per_second
    )


def read_progress_alerts(snapshot: TableSnapshot) -> DataFrame:
    """Read the alerts written by `send_progress_alerts`, excluding withdrawn ones."""
    return _filter_active_alerts(snapshot.read(PROGRESS_ALERTS))


def throttle_alerts(facts_df: DataFrame, interval_seconds: int) -> DataFrame:
    """Select facts at least `interval_seconds` after their log's last alert (initially `sent_at`).

    Selection is sequential, so each log's facts are iterated in line order. There is at most one
    fact per log per second, and they are never collected into a list.
    """

    def throttle_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for _, log_facts in groupby(rows, itemgetter("log_path")):
            last_emitted = None
            for fact in log_facts:
                last_alert = fact["mark"] if last_emitted is None else last_emitted
                if last_alert is None or fact["second"] - last_alert >= max(
                    interval_seconds, 1
                ):
                    last_emitted = fact["second"]
                    yield fact["log_path"], fact["line_no"]

    epoch_cols = F.unix_seconds("logged_at").alias("second"), F.unix_seconds(
        "sent_at"
    ).alias("mark")
    sorted_df = facts_df.select(*LOG_LINES.key, *epoch_cols).repartition("log_path")
    sorted_df = sorted_df.sortWithinPartitions(*LOG_LINES.key)
    keys_df = flat_map_partitions(
        sorted_df, throttle_partition, "log_path string, line_no bigint"
    )
    return facts_df.join(keys_df, list(LOG_LINES.key), "left_semi").select(
        *PROGRESS_FACTS.columns
    )


def _judge(
    transaction: Transaction,
    batch_df: DataFrame,
    row_count: int,
    interval: int,
    scratch: Scratch,
) -> None:
    is_late = F.col("is_late")
    join_keys = list(LOG_LINES.key)
    logs_df, metrics = scratch.keep_and_measure(
        batch_df.groupBy("log_path")
        .agg(F.min("line_no").alias("lowest"), F.max("line_no").alias("highest"))
        .join(
            transaction.read_near(LAST_ALERTS, batch_df, ["log_path"], row_count),
            "log_path",
            "left",
        )
        .withColumn(
            "is_late", (F.col("lowest") <= F.col("last_line_no")).eqNullSafe(True)
        )
        .withColumn("sent_at", F.when(~is_late, F.col("sent_at"))),
        late=F.count_if(is_late),
    )

    def read_for_late_logs(table: Table) -> DataFrame:
        df = transaction.read_near(
            table, logs_df.filter(is_late), ["log_path"], metrics["late"]
        )
        df = lookup(df, logs_df.filter(is_late), ["log_path"], "left_semi")
        return df if metrics["late"] else df.limit(0)

    facts_df = batch_df
    if metrics["late"]:
        facts_df = scratch.keep(
            _keep_first_per_second(
                facts_df.unionByName(read_for_late_logs(PROGRESS_FACTS))
            )
        )
    alerts_df = scratch.keep(
        throttle_alerts(lookup(facts_df, logs_df, ["log_path"]), interval)
    )
    sent_df = _filter_active_alerts(read_for_late_logs(PROGRESS_ALERTS))
    added_df = alerts_df.join(sent_df, join_keys, "left_anti").withColumn(
        "withdrawn", F.lit(False)
    )
    withdrawn_df = sent_df.join(alerts_df, join_keys, "left_anti").withColumn(
        "withdrawn", F.lit(True)
    )
    last_alert_df = alerts_df.groupBy("log_path").agg(
        F.max("logged_at").alias("due_at")
    )
    state_df = logs_df.join(last_alert_df, "log_path", "left").select(
        "log_path",
        F.coalesce("due_at", "sent_at").alias("sent_at"),
        F.greatest("highest", "last_line_no").alias("last_line_no"),
    )
    write_alerts = transaction.upsert if metrics["late"] else transaction.append
    write_alerts(PROGRESS_ALERTS, added_df.union(withdrawn_df))
    transaction.append(PROGRESS_FACTS, batch_df)
    transaction.upsert(LAST_ALERTS, state_df)


def _keep_first_per_second(progress: DataFrame) -> DataFrame:
    """Keep the first line per log and timestamp, since later ones can never trigger an alert."""
    first_fact = F.min(F.struct(*PROGRESS_FACTS.columns[1:])).alias("fact")
    return (
        progress.groupBy("log_path", "logged_at")
        .agg(first_fact)
        .select("log_path", "fact.*")
    )


def _filter_active_alerts(alerts_df: DataFrame) -> DataFrame:
    return alerts_df.filter(~F.col("withdrawn").eqNullSafe(True)).drop("withdrawn")
