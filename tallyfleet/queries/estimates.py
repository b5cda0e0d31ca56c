"""Sketch-based approximate aggregations and machine learning queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyfleet.learning.batch_duration import predict_recent_batches
from tallyfleet.learning.error_templates import error_templates
from tallyfleet.learning.fetch_risk import rate_recent_records
from tallyfleet.queries.snapshot import SNAPSHOT_TIME, read_tables
from tallyfleet.reports import estimates
from tallyfleet.schemas import BATCH_RESULTS, FETCH_ATTEMPTS, LOG_LINES, TOKEN_RECORDS
from tallyfleet.sources.tables import read_table


def approx_distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct token and owner counts, per sync day and overall."""
    return estimates.distinct_tokens(read_table(spark, data_dir, TOKEN_RECORDS))


def approx_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report timeouts and approximate fetch latency per store."""
    return estimates.fetch_latency(read_table(spark, data_dir, FETCH_ATTEMPTS))


def approx_heavy_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return owners that hold at least one percent of all records."""
    return estimates.heavy_owners(read_table(spark, data_dir, TOKEN_RECORDS))


def learn_batch_duration(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the actual and predicted duration of each batch from the last day."""
    return predict_recent_batches(read_table(spark, data_dir, BATCH_RESULTS), as_of)


def learn_fetch_failure_risk(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Predict the failure risk of each fetch from the last day, using only earlier data."""
    return rate_recent_records(read_table(spark, data_dir, TOKEN_RECORDS), as_of)


def learn_error_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group error messages into templates, flagging those that match no keyword list."""
    return error_templates(*read_tables(spark, data_dir, LOG_LINES, TOKEN_RECORDS))
