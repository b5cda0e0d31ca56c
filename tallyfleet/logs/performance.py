"""Throughput, duration and success metrics derived from the logs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfleet.functions import log_text
from tallyfleet.functions.log_text import CONTEXT_FIELDS, MESSAGE_SEPARATOR
from tallyfleet.functions.numbers import percent
from tallyfleet.functions.text import contains_any, first_match
from tallyfleet.functions.times import clock_seconds_between, hour_label
from tallyfleet.logs.lines import extract_facts, is_log_of, line_block, timed_progress

# Keywords that mark the start and end of a logged operation.
STARTING, COMPLETED, FAILED = VERBS = ("Starting", "Completed", "Failed")
OPERATION_EVENT = f"{log_text.NUMBERED_CONTEXT} - ({'|'.join(VERBS)}) "


def rate_statistics() -> list[Column]:
    """Return aggregate expressions that summarise the rates in a group of progress facts."""
    return [
        F.avg("rate").alias("avg_rate"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.count("rate").alias("samples"),
    ]


def hourly_rates(log_lines: DataFrame) -> DataFrame:
    """Aggregate processing rates by machine and clock hour."""
    return (
        timed_progress(log_lines)
        .groupBy("source_ip", hour_label("logged_at").alias("hour_label"))
        .agg(*rate_statistics())
    )


def component_outcomes(log_lines: DataFrame) -> DataFrame:
    """Summarise each machine's fetch and database operation outcomes from the IPFS and SQL logs."""
    facts = extract_facts(log_lines, ["fetch"], "ipfs").union(
        extract_facts(log_lines, ["sql"], "sql")
    )
    success_count = F.count_if("succeeded")
    return facts.groupBy("source_ip", "fact_kind").agg(
        success_count.alias("successes"),
        (F.count("*") - success_count).alias("failures"),
        percent(success_count, F.count("*")).alias("success_rate"),
        F.max(F.when(F.col("succeeded"), F.col("logged_at"))).alias("last_success"),
    )


def token_history(log_lines: DataFrame) -> DataFrame:
    """Summarise main log events for each token with a failed fetch or validation on any machine.

    A token has `recovered` if it was fetched successfully after its last fetch failure.
    """
    is_fetch = F.col("fact_kind") == "fetch"
    succeeded = F.col("succeeded")
    last_success = F.max(F.when(is_fetch & succeeded, F.col("logged_at")))
    last_failure = F.max(F.when(is_fetch & ~succeeded, F.col("logged_at")))
    return (
        extract_facts(log_lines, ["fetch", "validation"])
        .groupBy(F.col("subject").alias("token_id"))
        .agg(
            F.count_if(is_fetch & succeeded).alias("fetch_ok"),
            F.count_if(is_fetch & ~succeeded).alias("fetch_failed"),
            F.count_if(~is_fetch & ~succeeded).alias("validation_failed"),
            last_failure.alias("last_fetch_failure"),
            (last_success > last_failure).eqNullSafe(True).alias("recovered"),
        )
        .filter(F.col("fetch_failed") + F.col("validation_failed") > 0)
    )


def operation_durations(log_lines: DataFrame) -> DataFrame:
    """Return each operation's first start, first subsequent end, and the duration between them.

    Operations without a real correlation id can share one key and cause skew. Each block of
    lines is therefore pre-aggregated to three candidate events: its first start, and the first
    end event on either side of that start.
    """
    line = F.col("line_text")
    line_no = F.col("line_no")
    verb = F.col("verb")
    operation_keys = ["log_path", *CONTEXT_FIELDS]
    is_start = verb == STARTING

    def is_after_first_start(*partition_keys: str) -> Column:
        return line_no > F.min(F.when(is_start, line_no)).over(
            Window.partitionBy(*partition_keys)
        )

    event = F.struct(line_no, verb, "logged_at")
    candidates = (
        log_lines.filter(
            is_log_of("main")
            & contains_any(line, (MESSAGE_SEPARATOR + v for v in VERBS))
        )
        .select(
            "log_path",
            line_no,
            line_block().alias("block"),
            *log_text.context(line, OPERATION_EVENT),
            first_match(line, OPERATION_EVENT, 4).alias("verb"),
            log_text.logged_at(line).alias("logged_at"),
        )
        .filter(verb.isNotNull())
        .withColumn("after_start", is_after_first_start(*operation_keys, "block"))
        .filter(~(is_start & F.col("after_start")))
        .groupBy(*operation_keys, "block", is_start, "after_start")
        .agg(F.min(event).alias("event"))
        .select(*operation_keys, "event.*")
    )
    start, end = F.col("start"), F.col("end")
    outcome = F.when(end.verb == COMPLETED, "completed").when(
        end.verb == FAILED, "failed"
    )
    return (
        candidates.withColumn("after_start", is_after_first_start(*operation_keys))
        .groupBy(*operation_keys)
        .agg(
            F.min(F.when(is_start, event)).alias("start"),
            F.min(F.when(~is_start & F.col("after_start"), event)).alias("end"),
        )
        .filter(start.isNotNull())
        .select(
            *operation_keys,
            outcome.otherwise("unfinished").alias("outcome"),
            start.logged_at.alias("started_at"),
            end.logged_at.alias("ended_at"),
            clock_seconds_between(start.logged_at, end.logged_at).alias(
                "duration_seconds"
            ),
        )
    )
