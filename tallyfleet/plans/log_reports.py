"""Log analysis and monitoring jobs that write their results to a report folder."""

from datetime import datetime

from pyspark.sql import DataFrame

from tallyfleet.logs import errors, monitor
from tallyfleet.logs.performance import hourly_rates
from tallyfleet.logs.summary import build_machine_reports
from tallyfleet.sources.exports import ReportFolder, export_csv


def write_log_report(
    log_lines: DataFrame, folder: ReportFolder, as_of: datetime, hours: float = 24
) -> DataFrame:
    """Write and return each machine's metrics, top errors, hourly rates and recommendations."""
    return folder.rows("machines", build_machine_reports(log_lines, as_of, hours))


def write_error_report(
    log_lines: DataFrame, folder: ReportFolder, as_of: datetime, hours: float = 24
) -> DataFrame:
    """Write the error timeline, rankings and correlation chains, and return the timeline."""
    timeline = folder.rows("timeline", errors.error_timeline(log_lines, as_of, hours))
    folder.rows("counts", errors.rank_errors(timeline))
    folder.rows("correlation_chains", errors.link_errors(timeline.drop("stack_trace")))
    return timeline


def export_hourly_rates(log_lines: DataFrame, path: str) -> DataFrame:
    """Export each machine's hourly processing rates to CSV, if there are any, and return them."""
    return export_csv(hourly_rates(log_lines), path)


def write_monitor_report(log_lines: DataFrame, folder: ReportFolder) -> DataFrame:
    """Write each daily log's status, recent activity and errors, and return the status."""
    folder.rows("recent_activity", monitor.recent_activity(log_lines))
    folder.rows("last_error_lines", monitor.error_log_tails(log_lines))
    folder.rows("error_prefixes", monitor.error_prefixes(log_lines))
    return folder.rows("status", monitor.daily_status(log_lines))
