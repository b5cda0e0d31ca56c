"""Reporting queries over the central table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyfleet.operators import duplicates
from tallyfleet.queries.snapshot import SNAPSHOT_TIME
from tallyfleet.reports import records
from tallyfleet.schemas import TOKEN_RECORDS
from tallyfleet.sources.tables import read_table


def node_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the content fetch success rate per node."""
    return records.node_health(read_table(spark, data_dir, TOKEN_RECORDS))


def overall_fetch_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet-wide content fetch success rate."""
    return records.overall_fetch_success(read_table(spark, data_dir, TOKEN_RECORDS))


def node_sync_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's record count, distinct token count, and first and last sync times."""
    return records.node_sync_summary(read_table(spark, data_dir, TOKEN_RECORDS))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in the owner, token id and creation time columns."""
    return records.null_profile(read_table(spark, data_dir, TOKEN_RECORDS))


def records_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records overall, per machine and per database file."""
    return records.records_by_source(read_table(spark, data_dir, TOKEN_RECORDS))


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows, distinct token ids and rows that deduplication would remove."""
    return duplicates.duplicate_summary(read_table(spark, data_dir, TOKEN_RECORDS))


def duplicate_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tokens with duplicate records for the same node."""
    return duplicates.duplicate_keys(read_table(spark, data_dir, TOKEN_RECORDS))


def duplicate_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token ids that occur more than once across the whole table."""
    return records.duplicate_token_ids(read_table(spark, data_dir, TOKEN_RECORDS))


def content_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group fetched records by the name, number and creator in their content."""
    return records.content_breakdown(read_table(spark, data_dir, TOKEN_RECORDS))


def fetch_error_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count occurrences of each fetch error, overall and in the last day."""
    return records.fetch_error_counts(read_table(spark, data_dir, TOKEN_RECORDS), as_of)


def lock_errors_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stores with lock conflicts and the number of records a purge would delete."""
    return records.lock_errors_by_store(read_table(spark, data_dir, TOKEN_RECORDS))


def node_errors_last_day(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count fetch failures and invalid records per node over the last day."""
    return records.node_errors(read_table(spark, data_dir, TOKEN_RECORDS), as_of)


def machine_errors_last_day(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count records, successful fetches and invalid records per machine over the last day."""
    return records.machine_errors(read_table(spark, data_dir, TOKEN_RECORDS), as_of)


def sync_rate_by_hour(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count records written per hour over the last day."""
    return records.sync_rate_by_hour(read_table(spark, data_dir, TOKEN_RECORDS), as_of)


def recently_synced_records(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return records written in the last hour."""
    return records.recently_synced(read_table(spark, data_dir, TOKEN_RECORDS), as_of)


def failed_fetch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose content fetch failed, with the error."""
    return records.failed_fetches(read_table(spark, data_dir, TOKEN_RECORDS))


def latest_fetched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently synced records with fetched content."""
    return records.latest_fetched(read_table(spark, data_dir, TOKEN_RECORDS))


def latest_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently synced records with validation errors."""
    return records.latest_invalid(read_table(spark, data_dir, TOKEN_RECORDS))
