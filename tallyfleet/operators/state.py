"""Build rows for the state table, which tracks the last synced version of each database."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.times import floor_time, timestamp_literal, seconds_between
from tallyfleet.operators.ordered import top_n_per_group
from tallyfleet.operators.runs import deduplicate_batches, aggregate_run_totals


def state_from_rows(
    prepared_rows: DataFrame, as_of: datetime, seconds_per_row: float
) -> DataFrame:
    """Build a state row for each source that contributed rows to a sync.

    Sources are processed together, so the duration is prorated by row count.
    """
    row_count = F.count("*")
    fetched_count = F.count_if("ipfs_fetched")
    return prepared_rows.groupBy("db_path").agg(
        F.max("db_last_modified").alias("last_modified"),
        timestamp_literal(as_of).alias("last_processed"),
        row_count.alias("record_count"),
        fetched_count.alias("ipfs_success_count"),
        (row_count - fetched_count).alias("ipfs_fail_count"),
        F.count("validation_errors").alias("validation_error_count"),
        (row_count * seconds_per_row).alias("processing_duration_seconds"),
    )


def with_empty_sources(
    state: DataFrame, sources: DataFrame, as_of: datetime
) -> DataFrame:
    """Add a row with zero counts for each source missing from `state`."""
    missing_df = sources.join(state, "db_path", "left_anti").select(
        "db_path",
        F.col("modified_at").alias("last_modified"),
        timestamp_literal(as_of).alias("last_processed"),
    )
    return state.unionByName(missing_df, allowMissingColumns=True).fillna(0)


def state_from_batches(batch_results: DataFrame) -> DataFrame:
    """Build each database's state row from its latest finished run in the batch results."""
    finished_df = aggregate_run_totals(deduplicate_batches(batch_results)).filter(
        "reached_last_batch"
    )
    latest_first = [F.desc("finished_at"), F.desc("session_id")]
    return top_n_per_group(finished_df, ["db_path"], latest_first, 1).select(
        "db_path",
        F.col("db_last_modified").alias("last_modified"),
        F.col("finished_at").alias("last_processed"),
        F.col("processed_rows").alias("record_count"),
        F.col("ipfs_success").alias("ipfs_success_count"),
        F.col("ipfs_failed").alias("ipfs_fail_count"),
        F.col("invalid_rows").alias("validation_error_count"),
        F.col("duration_seconds").alias("processing_duration_seconds"),
    )


def compare_with_state(expected: DataFrame, state: DataFrame) -> DataFrame:
    """Compare the expected `last_modified` of each `db_path` with the saved value.

    The saved timestamp is truncated to whole seconds. A difference under one second is a 'match'.
    """
    saved_df = state.select(
        "db_path", floor_time("last_modified", 1).alias("saved_modified")
    )
    diff = seconds_between("expected_modified", "saved_modified")
    status = (
        F.when(diff.isNull(), "missing")
        .when(F.abs(diff) < 1, "match")
        .otherwise("mismatch")
    )
    return (
        expected.select("db_path", F.col("last_modified").alias("expected_modified"))
        .join(saved_df, "db_path", "left")
        .withColumns({"gap_seconds": diff, "verdict": status})
    )
