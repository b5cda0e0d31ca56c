"""Incremental, exactly-once ingestion of text logs."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfleet.functions.numbers import zero_if_null, total
from tallyfleet.functions.paths import parent_folder
from tallyfleet.schemas import LOG_LINES, Table
from tallyfleet.sources.exports import ReportFolder
from tallyfleet.sources.growing_files import (
    FINGERPRINTS_DDL,
    RANGE_KEY,
    count_newlines,
    detect_file_growth,
    list_logs,
    read_lines,
)
from tallyfleet.sources.scratch import Scratch
from tallyfleet.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RANGE_BYTES = 32 * 2**20

# Checkpoint for each log: the read offsets of its files and the number of lines ingested.
LOG_OFFSETS = Table(
    "log_positions",
    {"log_path": "string", "marks": FINGERPRINTS_DDL, "line_count": "bigint"},
    key=("log_path",),
)


def load_new_lines(
    warehouse: Warehouse,
    folder: str,
    pattern: str = "*.log",
    source_ip: str | None = None,
    range_bytes: int = RANGE_BYTES,
) -> int:
    """Append new lines from the logs under `folder` to `log_lines`, and return their count.

    Line numbers continue across log rotations. Only a line feed terminates a line; a partial
    line is deferred to a later run. New bytes are split into ranges so that large files are
    read in parallel: tasks first count newlines, then write numbered lines without a shuffle.
    Lines and offsets are committed atomically. Logs whose files were replaced before they
    could be read are listed in a report.

    If `source_ip` is not set, each log's parent folder identifies its machine.
    """
    with Scratch(warehouse.spark) as scratch, warehouse.transaction() as transaction:
        offsets = transaction.read(LOG_OFFSETS)
        logs = list_logs(warehouse.spark, folder, pattern).join(
            offsets, "log_path", "left"
        )
        changed_logs, log_counts = scratch.keep_and_measure(
            detect_file_growth(logs).join(offsets.drop("marks"), "log_path", "left"),
            logs=F.count("*"),
            replaced=F.count_if("replaced"),
        )
        if not log_counts["logs"]:
            return 0
        if log_counts["replaced"]:
            log.warning(
                "%d logs were replaced, and may have lost last lines",
                log_counts["replaced"],
            )
            report = ReportFolder.of_job(warehouse, "collect_logs")
            report.rows(
                "replaced_logs",
                changed_logs.filter("replaced").select("log_path", "line_count"),
            )

        ranges, totals = scratch.keep_and_measure(
            _split_byte_ranges(changed_logs, range_bytes), lines=total("lines")
        )
        machine = F.lit(source_ip) if source_ip else parent_folder(F.col("log_path"))
        lines = read_lines(ranges.filter(F.col("lines") > 0)).withColumn(
            "source_ip", machine
        )
        transaction.append(LOG_LINES, lines)

        new_line_counts = ranges.groupBy("log_path").agg(F.sum("lines").alias("lines"))
        line_count = (zero_if_null("line_count") + zero_if_null("lines")).alias(
            "line_count"
        )
        new_offsets = changed_logs.join(new_line_counts, "log_path", "left").select(
            "log_path", "marks", line_count
        )
        transaction.upsert(LOG_OFFSETS, new_offsets)
    return totals["lines"]


def _split_byte_ranges(changed_logs: DataFrame, range_bytes: int) -> DataFrame:
    """Split new bytes into ranges with a line count (`lines`) and line offset (`lines_before`)."""
    starts = F.sequence("start", F.col("size") - 1, F.lit(range_bytes).cast("bigint"))
    ranges = (
        changed_logs.select("log_path", "line_count", F.inline("growth"))
        .withColumn("start", F.explode(starts))
        .withColumn("end", F.least(F.col("start") + range_bytes, "size"))
    )
    cumulative_window = Window.partitionBy("log_path").orderBy(
        F.desc("generation"), "start"
    )
    lines_before = (
        zero_if_null("line_count")
        + F.sum("lines").over(cumulative_window)
        - F.col("lines")
    )
    return ranges.join(count_newlines(ranges), list(RANGE_KEY)).withColumn(
        "lines_before", lines_before
    )
