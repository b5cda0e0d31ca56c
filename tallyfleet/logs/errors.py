"""Error log analysis: timelines, causes and correlation chains."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions import log_text
from tallyfleet.functions.errors import LINE_CAUSES, MESSAGE_TYPES, classify
from tallyfleet.functions.log_text import ERROR_LEVELS
from tallyfleet.functions.text import contains_any
from tallyfleet.functions.times import hours_before
from tallyfleet.logs.lines import LINE_COLUMNS, is_log_of, line_block, parse_lines
from tallyfleet.operators.ordered import (
    collect_sorted_list,
    running_count,
    running_max,
    with_running_aggregates,
)

STACK_TRACE_MARKER = "Stack Trace:"
# Messages are truncated to this many characters before ranking.
MESSAGE_LABEL_LENGTH = 100
DIMENSIONS = ("type", "component", "message")


def recent_errors(
    log_lines: DataFrame, as_of: datetime, hours: float = 24
) -> DataFrame:
    """Parse the errors in the error logs, excluding any dated more than `hours` before `as_of`."""
    return parse_lines(
        log_lines.filter(is_log_of("errors") & _is_recent_error(as_of, hours))
    )


def error_timeline(
    log_lines: DataFrame, as_of: datetime, hours: float = 24
) -> DataFrame:
    """Return recent errors with their full `stack_trace`, or an empty string if there is none.

    A trace runs from the first 'Stack Trace:' line after the error up to the next line with a
    log level. Lines are assigned to log entries using running maxima of line numbers.
    """
    line = F.col("line_text")
    line_no = F.col("line_no")
    is_entry = log_text.log_level(line).isNotNull()
    flagged_lines = log_lines.filter(is_log_of("errors")).select(
        "log_path",
        line_no,
        _is_recent_error(as_of, hours).alias("is_error"),
        F.when(~is_entry, line).alias("tail_text"),
    )
    tail_text = F.col("tail_text")
    error_no = F.col("error_no")
    traces = (
        with_running_aggregates(
            flagged_lines,
            ["log_path"],
            line_block(),
            [line_no],
            entry_no=running_max(F.when(tail_text.isNull(), line_no)),
            error_no=running_max(F.when(F.col("is_error"), line_no)),
            mark_no=running_max(
                F.when(tail_text.contains(STACK_TRACE_MARKER), line_no)
            ),
        )
        .filter((F.col("entry_no") == error_no) & (F.col("mark_no") > error_no))
        .groupBy("log_path", error_no)
        .agg(
            F.array_join(collect_sorted_list(tail_text, line_no), "\n").alias(
                "stack_trace"
            )
        )
        .withColumnRenamed("error_no", "line_no")
    )
    return (
        recent_errors(log_lines, as_of, hours)
        .join(traces, ["log_path", "line_no"], "left")
        .fillna({"stack_trace": ""})
    )


def count_by_dimension(
    errors: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Count errors by machine, dimension and label, with each label's `first_seen` location."""
    labels = {
        "type": classify(F.col("message"), MESSAGE_TYPES),
        "component": F.col("component"),
        "message": F.substring("message", 1, MESSAGE_LABEL_LENGTH),
    }
    label_map = F.map_from_arrays(
        F.lit(list(dimensions)), F.array(*map(labels.get, dimensions))
    )
    return (
        errors.select(*LINE_COLUMNS, F.explode(label_map).alias("dimension", "label"))
        .groupBy("source_ip", "dimension", "label")
        .agg(
            F.count("*").alias("error_count"),
            F.min(F.struct("log_path", "line_no")).alias("first_seen"),
        )
    )


def rank_errors(errors: DataFrame) -> DataFrame:
    """Rank each machine's error types, components and messages by count, then first occurrence."""
    # Message cardinality per machine is unbounded, so the ranking is also partitioned into blocks.
    block = F.struct(
        -F.col("error_count"), "first_seen.log_path", line_block("first_seen.line_no")
    )
    ranked = with_running_aggregates(
        count_by_dimension(errors),
        ["source_ip", "dimension"],
        block,
        ["first_seen"],
        place=running_count(),
    )
    return ranked.select(
        "source_ip", "dimension", "label", "error_count", ranked.place.cast("int")
    )


def chain_errors(errors: DataFrame) -> DataFrame:
    """Collect errors into one ordered `chain` per machine and correlation id.

    Each chain must fit in a single row. Use `link_errors` if chains may be too large.
    """
    error_struct = F.struct(
        "logged_at", "log_level", "component", "operation", "message"
    )
    return (
        errors.filter(F.col("correlation_id").isNotNull())
        .groupBy("source_ip", "correlation_id")
        .agg(
            F.count("*").alias("error_count"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
            collect_sorted_list(error_struct, "log_path", "line_no").alias("chain"),
        )
    )


def link_errors(errors: DataFrame) -> DataFrame:
    """Return one row per error with its chain position, `link_no`. Chains may be any length."""
    return with_running_aggregates(
        errors.filter(F.col("correlation_id").isNotNull()),
        ["source_ip", "correlation_id"],
        F.struct("log_path", line_block()),
        ["line_no"],
        link_no=running_count(),
    )


def error_breakdown(
    log_lines: DataFrame, as_of: datetime, hours: float = 24
) -> DataFrame:
    """Rank each machine's recent errors by type, component and message."""
    return rank_errors(recent_errors(log_lines, as_of, hours))


def correlation_chains(
    log_lines: DataFrame, as_of: datetime, hours: float = 24
) -> DataFrame:
    """Collect recent errors into one list per machine and correlation id."""
    return chain_errors(recent_errors(log_lines, as_of, hours))


def correlation_links(
    log_lines: DataFrame, as_of: datetime, hours: float = 24
) -> DataFrame:
    """Number recent errors sequentially per machine and correlation id."""
    return link_errors(recent_errors(log_lines, as_of, hours))


def error_causes(log_lines: DataFrame) -> DataFrame:
    """Count the error lines in each machine's main logs by likely cause, regardless of age."""
    line = F.col("line_text")
    is_error = contains_any(line, (f" {level} " for level in ERROR_LEVELS))
    return (
        log_lines.filter(is_log_of("main") & is_error)
        .groupBy("source_ip", classify(line, LINE_CAUSES).alias("cause"))
        .agg(F.count("*").alias("line_count"))
    )


def _is_recent_error(as_of: datetime, hours: float) -> Column:
    line = F.col("line_text")
    is_before_cutoff = log_text.logged_at(line) < hours_before(as_of, hours)
    return log_text.log_level(line).isin(*ERROR_LEVELS) & ~is_before_cutoff.eqNullSafe(
        True
    )
