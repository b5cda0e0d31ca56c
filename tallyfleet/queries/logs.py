"""Log analysis and monitoring."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyfleet.logs import errors, lines, monitor, performance, search, summary
from tallyfleet.plans import log_reports
from tallyfleet.queries.snapshot import SNAPSHOT_TIME, create_temp_report_folder
from tallyfleet.schemas import LOG_LINES
from tallyfleet.sources.tables import read_table


def log_parse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into timestamp, level, component, operation, correlation id and message."""
    return lines.parse_lines(read_table(spark, data_dir, LOG_LINES))


def log_parse_numbered_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log lines, allowing digits in operation names."""
    return lines.parse_lines(
        read_table(spark, data_dir, LOG_LINES), numbered_operations=True
    )


def log_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract progress metrics, outcomes and bulk inserts from the main logs."""
    return lines.extract_facts(read_table(spark, data_dir, LOG_LINES))


def log_summary_report(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write the log report and read back throughput, success rates and errors per machine."""
    log_lines = read_table(spark, data_dir, LOG_LINES)
    report = log_reports.write_log_report(
        log_lines, create_temp_report_folder(spark), as_of
    )
    return report.select("source_ip", *summary.METRIC_COLUMNS)


def log_recommendations(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return recommended actions for machines that need attention."""
    return summary.recommendations(read_table(spark, data_dir, LOG_LINES), as_of)


def log_hourly_rates_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export hourly processing rates per machine to CSV and read them back."""
    path = create_temp_report_folder(spark).child("hourly_rates")
    return log_reports.export_hourly_rates(read_table(spark, data_dir, LOG_LINES), path)


def log_component_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success rates per machine from the store and database component logs."""
    return performance.component_outcomes(read_table(spark, data_dir, LOG_LINES))


def log_token_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged fetch and validation history of tokens with at least one failure."""
    return performance.token_history(read_table(spark, data_dir, LOG_LINES))


def log_operation_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged operation's duration and whether it failed or never finished."""
    return performance.operation_durations(read_table(spark, data_dir, LOG_LINES))


def log_error_timeline(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write the error report and read back the last day's errors with their stack traces."""
    log_lines = read_table(spark, data_dir, LOG_LINES)
    return log_reports.write_error_report(
        log_lines, create_temp_report_folder(spark), as_of
    )


def log_error_breakdown(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Rank each machine's errors from the last day by type, component and message."""
    return errors.error_breakdown(read_table(spark, data_dir, LOG_LINES), as_of)


def log_correlation_chains(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Group the last day's errors by machine and correlation id."""
    return errors.correlation_chains(read_table(spark, data_dir, LOG_LINES), as_of)


def log_chain_links(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return correlation chains as one numbered row per error, to support any chain length."""
    return errors.correlation_links(read_table(spark, data_dir, LOG_LINES), as_of)


def log_error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the error lines in each machine's main logs by likely cause."""
    return errors.error_causes(read_table(spark, data_dir, LOG_LINES))


def log_timeout_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timeout in the error logs with five lines of context before and after."""
    return search.search_with_context(read_table(spark, data_dir, LOG_LINES))


def monitor_daily_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest progress, completed databases and error volume for each daily log."""
    return monitor.daily_status(read_table(spark, data_dir, LOG_LINES))


def log_recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ten notable lines of each daily main log."""
    return monitor.recent_activity(read_table(spark, data_dir, LOG_LINES))


def log_error_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five lines of each daily error log."""
    return monitor.error_log_tails(read_table(spark, data_dir, LOG_LINES))


def log_error_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent error prefixes in each high-volume error log."""
    return monitor.error_prefixes(read_table(spark, data_dir, LOG_LINES))
