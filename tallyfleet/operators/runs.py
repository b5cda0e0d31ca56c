"""Aggregate worker batch results into runs. A run is one database within one session."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.numbers import percent, total
from tallyfleet.functions.times import seconds_between
from tallyfleet.schemas import BATCH_RESULTS, RUN_KEY

# A run succeeded if at least this percentage of its planned batches had no insert errors.
MIN_RUN_SUCCESS_PERCENT = 80


def deduplicate_batches(batch_results: DataFrame) -> DataFrame:
    """Drop duplicate results, keeping one row per batch."""
    return batch_results.dropDuplicates(list(BATCH_RESULTS.key))


def aggregate_run_totals(batches: DataFrame) -> DataFrame:
    """Aggregate deduplicated batches into one row per run. Supports streaming input.

    A batch is successful if all its rows were written. `processed_rows`, `ipfs_success`,
    `ipfs_failed` and `invalid_rows` cover successful batches; the `all_` totals cover every
    batch. Batches that were planned but never reported count as failed.
    """
    is_success = F.col("insert_errors") == 0

    def sum_successful(name: str) -> Column:
        return total(F.when(is_success, F.col(name)))

    planned = F.max("total_batches")
    success_rate = F.when(
        planned > 0, percent(F.count_if(is_success), planned)
    ).otherwise(0.0)
    return batches.groupBy(*RUN_KEY).agg(
        planned.alias("planned_batches"),
        F.count("*").alias("reported_batches"),
        F.count_if(is_success).alias("good_batches"),
        sum_successful("token_count").alias("processed_rows"),
        sum_successful("fetched_count").alias("ipfs_success"),
        (sum_successful("token_count") - sum_successful("fetched_count")).alias(
            "ipfs_failed"
        ),
        sum_successful("invalid_count").alias("invalid_rows"),
        total("token_count").alias("all_rows"),
        total("fetched_count").alias("all_fetched"),
        total("invalid_count").alias("all_invalid"),
        total("insert_errors").alias("all_insert_errors"),
        success_rate.alias("success_rate"),
        (success_rate >= MIN_RUN_SUCCESS_PERCENT).alias("succeeded"),
        F.bool_or(F.col("batch_no") == F.col("total_batches")).alias(
            "reached_last_batch"
        ),
        F.bool_or(F.col("error_type").eqNullSafe("system")).alias("had_system_error"),
        F.max("db_last_modified").alias("db_last_modified"),
        F.max("finished_at").alias("finished_at"),
        seconds_between(F.min("started_at"), F.max("finished_at")).alias(
            "duration_seconds"
        ),
    )
