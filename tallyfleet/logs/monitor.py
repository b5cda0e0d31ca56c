"""Monitoring views showing the status and latest lines of each daily log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions import log_text
from tallyfleet.functions.text import first_match
from tallyfleet.logs.lines import is_log_of
from tallyfleet.operators.ordered import top_n_per_group
from tallyfleet.schemas import LOG_LINES

# Patterns that the monitor matches against log lines.
DATABASE_COMPLETED = r"(?s)Database.*processing completed"
RATE = r"[0-9]*\.[0-9]*/sec"
NOTABLE_LINE_PATTERN = r"(?s)Progress:|COMPLETED|ERROR|Database.*completed|Started|IPFS"
ERROR_PREFIX = r"(?s)ERROR.*:"
# Error logs with more lines than this are considered noisy.
QUIET_LINES = 10


def daily_status(log_lines: DataFrame) -> DataFrame:
    """Summarise each main log: latest progress, session start, rate and error log line count."""
    line = F.col("line_text")
    in_main = F.col("in_main")

    def last_line_with(phrase: str) -> Column:
        return F.max(
            F.when(in_main & line.contains(phrase), F.struct("line_no", line))
        ).line_text

    # Group error log lines under the main log for the same directory and day.
    main_path = F.regexp_replace(
        "log_path", r"(?<![^/])sync_errors_(?=[^/]*\z)", "sync_main_"
    )
    return (
        log_lines.withColumn("in_main", is_log_of("main"))
        .filter(in_main | is_log_of("errors"))
        .groupBy(
            F.when(in_main, F.col("log_path")).otherwise(main_path).alias("log_path")
        )
        .agg(
            F.bool_or(in_main).alias("has_main"),
            last_line_with("Progress:").alias("latest_progress"),
            log_text.logged_at(last_line_with("Started sync session")).alias(
                "session_started"
            ),
            first_match(last_line_with("Rate:"), RATE).alias("latest_rate"),
            F.count_if(in_main & line.rlike(DATABASE_COMPLETED)).alias(
                "databases_completed"
            ),
            F.count_if(~in_main).alias("error_lines"),
        )
        .filter("has_main")
        .drop("has_main")
    )


def recent_activity(
    log_lines: DataFrame, count: int = 10, among_last: int = 50
) -> DataFrame:
    """Return the last `count` notable lines within each main log's last `among_last` lines."""
    tail = _tail(log_lines.filter(is_log_of("main")), among_last)
    return _tail(tail.filter(F.col("line_text").rlike(NOTABLE_LINE_PATTERN)), count)


def error_log_tails(log_lines: DataFrame, count: int = 5) -> DataFrame:
    """Return the last `count` lines of each error log."""
    return _tail(log_lines.filter(is_log_of("errors")), count)


def error_prefixes(log_lines: DataFrame, count: int = 3) -> DataFrame:
    """Return the most frequent prefixes (from 'ERROR' to the last colon) per noisy error log."""
    lines = log_lines.filter(is_log_of("errors"))
    noisy_logs = lines.groupBy("log_path").count().filter(F.col("count") > QUIET_LINES)
    prefixes = (
        lines.groupBy(
            "log_path", first_match(F.col("line_text"), ERROR_PREFIX).alias("prefix")
        )
        .agg(F.count("*").alias("line_count"))
        .filter(F.col("prefix").isNotNull())
    )
    return (
        top_n_per_group(
            prefixes, ["log_path"], [F.desc("line_count"), F.desc("prefix")], count
        )
        .join(noisy_logs, "log_path", "left_semi")
        .select("log_path", "place", "prefix", "line_count")
    )


def _tail(lines: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(lines, ["log_path"], [F.desc("line_no")], count).select(
        *LOG_LINES.columns
    )
