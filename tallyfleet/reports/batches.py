"""Reports on database sync batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.errors import is_lock_error, is_retryable
from tallyfleet.functions.numbers import percent, integer_divide
from tallyfleet.functions.times import seconds_between
from tallyfleet.operators.joins import lookup
from tallyfleet.operators.ordered import (
    running_count,
    running_min,
    running_sum,
    with_running_aggregates,
)
from tallyfleet.operators.runs import deduplicate_batches, aggregate_run_totals
from tallyfleet.operators.state import compare_with_state
from tallyfleet.reports.sources import enriched_rows
from tallyfleet.schemas import BATCH_RESULTS, RUN_KEY
from tallyfleet.sources.scratch import Scratch

BATCH_SIZE = 1000
# A single task sorts at most 2^bits rows of a database, or 2^bits batches of a run.
ROW_BLOCK_BITS = 18
BATCH_BLOCK_BITS = 12


def batch_fetch_summary(
    fs_entries: DataFrame,
    node_tokens: DataFrame,
    fetch_attempts: DataFrame,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Split each database's synced rows into consecutive batches and aggregate fetch metrics."""
    # Row numbering takes several passes, so materialize just four columns to run the joins once.
    rows_df = Scratch(node_tokens.sparkSession).keep(
        enriched_rows(fs_entries, node_tokens, fetch_attempts).select(
            "db_path",
            "row_id",
            "ipfs_fetched",
            is_lock_error(F.col("ipfs_error")).alias("locked"),
        )
    )

    def to_batch_no(position: Column) -> Column:
        return (integer_divide(position - 1, F.lit(batch_size)) + 1).cast("int")

    block = F.shiftright("row_id", ROW_BLOCK_BITS)
    row_count = F.count("*")
    fetched_count = F.count_if("ipfs_fetched")
    batches_df = (
        with_running_aggregates(
            rows_df, ["db_path"], block, ["row_id"], position=running_count()
        )
        .groupBy("db_path", to_batch_no(F.col("position")).alias("batch_no"))
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            row_count.alias("token_count"),
            fetched_count.alias("fetched_count"),
            (row_count - fetched_count).alias("failed_count"),
            F.count_if("locked").alias("lock_conflicts"),
            percent(fetched_count, row_count).alias("success_rate"),
        )
    )
    batch_counts_df = rows_df.groupBy("db_path").agg(
        to_batch_no(row_count).alias("total_batches")
    )
    return lookup(batches_df, batch_counts_df, ["db_path"]).select(
        "db_path", "batch_no", "total_batches", *batches_df.columns[2:]
    )


def batch_progress(batch_results: DataFrame) -> DataFrame:
    """Return the cumulative rows written, throughput and ETA after each batch of a run."""
    rows_written = F.when(F.col("insert_errors") == 0, F.col("token_count"))
    progress_df = with_running_aggregates(
        deduplicate_batches(batch_results),
        RUN_KEY,
        F.shiftright("batch_no", BATCH_BLOCK_BITS),
        ["batch_no"],
        processed_rows=running_sum(rows_written),
        first_batch=running_min(F.struct("batch_no", "started_at")),
    )
    n_rows = F.col("processed_rows")
    batch_no = F.col("batch_no")
    n_batches = F.col("total_batches")
    duration = seconds_between("started_at", "finished_at")
    elapsed = seconds_between("first_batch.started_at", "finished_at")
    throughput = (
        F.when((n_rows > 0) & (elapsed > 0), n_rows / elapsed)
        .when(duration > 0, F.col("token_count") / duration)
        .otherwise(0.0)
    )
    eta_minutes = F.when(
        duration > 0, (n_batches.cast("bigint") - batch_no) * duration / 60
    )
    return progress_df.select(
        *BATCH_RESULTS.key,
        n_rows,
        percent(batch_no, n_batches).alias("progress_pct"),
        duration.alias("batch_seconds"),
        elapsed.alias("elapsed_seconds"),
        throughput.alias("avg_rate"),
        eta_minutes.otherwise(0.0).alias("eta_minutes"),
    )


def source_run_summary(batch_results: DataFrame) -> DataFrame:
    """Summarize each run's successfully written batches and rows, and whether it succeeded."""
    return aggregate_run_totals(deduplicate_batches(batch_results)).select(
        *RUN_KEY,
        "planned_batches",
        "reported_batches",
        "good_batches",
        "processed_rows",
        "ipfs_success",
        "ipfs_failed",
        "success_rate",
        "succeeded",
    )


def retryable_errors(batch_results: DataFrame) -> DataFrame:
    """Return batches that have an error message, with an `is_retryable` flag."""
    message = F.col("error_message")
    return deduplicate_batches(batch_results.filter(message.isNotNull())).select(
        *BATCH_RESULTS.key,
        "error_type",
        message,
        is_retryable(message).alias("is_retryable"),
    )


def verify_saved_state(batch_results: DataFrame, processed_dbs: DataFrame) -> DataFrame:
    """Check the state table against the latest file versions that workers reported reading."""
    latest_versions_df = batch_results.groupBy("db_path").agg(
        F.max("db_last_modified").alias("last_modified")
    )
    return compare_with_state(latest_versions_df, processed_dbs)
