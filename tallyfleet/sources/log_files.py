"""Read directories of text log files into a table of numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.functions.paths import parent_folder
from tallyfleet.operators.ordered import running_count, with_running_aggregates
from tallyfleet.schemas import LOG_LINES
from tallyfleet.sources.tables import conform_to_schema


def read_log_files(
    spark: SparkSession,
    log_dir: str,
    pattern: str = "*.log",
    source_ip: str | None = None,
) -> DataFrame:
    """Read the files under `log_dir` whose names match the glob `pattern` as `log_lines`."""
    return _number_lines(_read_text_lines(spark, log_dir, pattern), source_ip)


def _read_text_lines(spark: SparkSession, log_dir: str, pattern: str) -> DataFrame:
    """Read each line of the matching files along with its file path and input split offset."""
    lines_df = spark.read.options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    ).text(log_dir)
    # The path is a URI, so escape literal plus signs to avoid decoding them as spaces.
    decoded_uri = F.url_decode(
        F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    )
    return lines_df.select(
        F.regexp_replace(decoded_uri, "^file:/+", "/").alias("log_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.make_valid_utf8("value").alias("line_text"),
    )


def _number_lines(lines_df: DataFrame, source_ip: str | None) -> DataFrame:
    """Add line numbers and conform to `log_lines`. The input must still be in read order.

    Spark reads a large file as multiple splits and preserves order within each, so a line's
    number is its position in its split plus the line counts of all preceding splits. Without
    `source_ip`, each log directory is treated as one machine.
    """
    numbered_df = with_running_aggregates(
        lines_df.withColumn("read_order", F.monotonically_increasing_id()),
        ["log_path"],
        F.col("split_start"),
        ["read_order"],
        line_no=running_count(),
    )
    source_ip_col = F.lit(source_ip) if source_ip else parent_folder(F.col("log_path"))
    return conform_to_schema(
        numbered_df.withColumn("source_ip", source_ip_col), LOG_LINES
    )
