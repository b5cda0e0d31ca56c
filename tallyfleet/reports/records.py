"""Reports on the central table. Records are counted as stored, without deduplication."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.content import CONTENT_FIELDS, split_content
from tallyfleet.functions.errors import is_lock_error
from tallyfleet.functions.numbers import rounded_percent
from tallyfleet.functions.times import hour_of_day, hours_before
from tallyfleet.operators.validation import validate


def node_health(token_records: DataFrame) -> DataFrame:
    """Return the content fetch success rate per node name."""
    return token_records.groupBy("node_name").agg(*_fetch_metric_columns("health_pct"))


def overall_fetch_success(token_records: DataFrame) -> DataFrame:
    """Return a single row with the content fetch success rate across all records."""
    return token_records.agg(*_fetch_metric_columns("success_rate_pct"))


def node_sync_summary(token_records: DataFrame) -> DataFrame:
    """Return record counts, distinct token counts and first and last sync times per node name."""
    return token_records.groupBy("node_name").agg(
        F.count("*").alias("record_count"),
        F.count_distinct("token_id").alias("unique_tokens"),
        F.min("synced_at").alias("first_sync"),
        F.max("synced_at").alias("last_sync"),
    )


def null_profile(token_records: DataFrame) -> DataFrame:
    """Return a single row with null counts for `did`, `token_id` and `created_at`."""
    return token_records.agg(
        F.count("*").alias("total_rows"),
        *(
            F.count_if(F.isnull(name)).alias(f"null_{name}")
            for name in ("did", "token_id", "created_at")
        ),
    )


def records_by_source(token_records: DataFrame) -> DataFrame:
    """Count records per machine, per database file and overall in a single table scan."""
    grouping_map = F.create_map(
        *(F.lit("machine"), F.col("source_ip")),
        *(F.lit("database"), F.col("db_path")),
        *(F.lit("all"), F.lit("all")),
    )
    counts_df = (
        token_records.groupBy("source_ip", "db_path")
        .count()
        .select(F.explode(grouping_map).alias("grouped_by", "origin"), "count")
    )
    zero_total_df = token_records.limit(0).agg(F.lit("all"), F.lit("all"), F.count("*"))
    return (
        counts_df.union(zero_total_df)
        .groupBy("grouped_by", "origin")
        .agg(F.sum("count").alias("record_count"))
    )


def duplicate_token_ids(token_records: DataFrame) -> DataFrame:
    """Return token IDs with more than one record, within or across nodes."""
    return (
        token_records.filter(F.col("token_id").isNotNull())
        .groupBy("token_id")
        .agg(F.count("*").alias("record_count"))
        .filter(F.col("record_count") > 1)
    )


def content_breakdown(token_records: DataFrame) -> DataFrame:
    """Count fetched records by the name, number and creator in their content, even if malformed."""
    return (
        token_records.filter(F.col("ipfs_fetched") & F.col("ipfs_data").isNotNull())
        .select(split_content(F.col("ipfs_data")).alias("content"))
        .select("content.*")
        .groupBy(*CONTENT_FIELDS)
        .agg(F.count("*").alias("record_count"))
    )


def fetch_error_counts(
    token_records: DataFrame, as_of: datetime, hours: float = 24
) -> DataFrame:
    """Count all-time failed fetches and recently synced records (fetched or not) per IPFS error."""
    failed = ~F.col("ipfs_fetched")
    recent = F.col("ipfs_error").isNotNull() & _synced_within(as_of, hours)
    return (
        token_records.filter(failed | recent)
        .groupBy("ipfs_error")
        .agg(
            F.count_if(failed).alias("failed_count"),
            F.count_if(recent).alias("last_day_count"),
        )
    )


def lock_errors_by_store(token_records: DataFrame) -> DataFrame:
    """Return IPFS stores with lock errors, and how many records a purge would delete and retain."""
    has_lock_error = is_lock_error(F.col("ipfs_error"))
    return (
        token_records.groupBy("ipfs_path")
        .agg(
            F.count("*").alias("total_records"),
            F.count_if(has_lock_error).alias("lock_errors"),
            F.count_if(~has_lock_error).alias("remaining_records"),
            F.max(F.when(has_lock_error, F.col("synced_at"))).alias("last_conflict"),
        )
        .filter(F.col("lock_errors") > 0)
    )


def node_errors(
    token_records: DataFrame, as_of: datetime, hours: float = 24
) -> DataFrame:
    """Count recent fetch successes, fetch failures and invalid records per node name.

    The fetch counts are null (unknown) if `ipfs_fetched` is null for all of the node's records.
    """
    fetched_count = F.sum(F.col("ipfs_fetched").cast("int"))
    return (
        recently_synced(token_records, as_of, hours)
        .groupBy("node_name")
        .agg(
            F.count("*").alias("total_records"),
            fetched_count.alias("ipfs_success"),
            (F.count("*") - fetched_count).alias("ipfs_failures"),
            F.count("validation_errors").alias("invalid_records"),
        )
    )


def machine_errors(
    token_records: DataFrame, as_of: datetime, hours: float = 24
) -> DataFrame:
    """Count recent records, fetch successes and invalid records per machine."""
    return (
        recently_synced(token_records, as_of, hours)
        .groupBy("source_ip")
        .agg(
            F.count("*").alias("total_records"),
            F.count_if("ipfs_fetched").alias("ipfs_success"),
            F.count("validation_errors").alias("invalid_records"),
        )
    )


def sync_rate_by_hour(
    token_records: DataFrame, as_of: datetime, hours: float = 24
) -> DataFrame:
    """Count recent records by hour of day, combining the same hour across dates."""
    return (
        recently_synced(token_records, as_of, hours)
        .groupBy(hour_of_day("synced_at").alias("hour_of_day"))
        .agg(
            F.count("*").alias("records_processed"),
            (F.count("*") / 60).alias("avg_records_per_minute"),
        )
    )


def recently_synced(
    token_records: DataFrame, as_of: datetime, hours: float = 1
) -> DataFrame:
    """Return records synced after `as_of` minus `hours`, with no upper bound."""
    return token_records.filter(_synced_within(as_of, hours))


def failed_fetches(token_records: DataFrame) -> DataFrame:
    """Return records where `ipfs_fetched` is false, with their fetch errors."""
    failed_df = token_records.filter(~F.col("ipfs_fetched"))
    return failed_df.select("id", "node_name", "token_id", "ipfs_error")


def latest_fetched(token_records: DataFrame, count: int = 100) -> DataFrame:
    """Return the most recently synced records with fetched content."""
    latest_df = _get_latest_records(token_records.filter("ipfs_fetched"), count)
    return latest_df.select("id", "node_name", "token_id", "ipfs_data", "synced_at")


def latest_invalid(token_records: DataFrame, count: int = 10) -> DataFrame:
    """Return the most recently synced records with stored validation errors."""
    latest_df = _get_latest_records(
        token_records.filter(F.col("validation_errors").isNotNull()), count
    )
    return latest_df.select("id", "token_id", "validation_errors", "synced_at")


def validation_findings(token_records: DataFrame, fs_entries: DataFrame) -> DataFrame:
    """Revalidate the records and count them per validation error and warning."""
    severity_map = F.create_map(
        F.lit("error"), F.col("errors"), F.lit("warning"), F.col("warnings")
    )
    return (
        validate(token_records, fs_entries)
        .select(F.explode(severity_map).alias("severity", "findings"))
        .select("severity", F.explode("findings").alias("finding"))
        .groupBy("severity", "finding")
        .agg(F.count("*").alias("record_count"))
    )


def _fetch_metric_columns(rate_alias: str) -> list[Column]:
    """Build the fetch aggregates. Records with a null `ipfs_fetched` count only in the total."""
    fetched_count = F.count_if("ipfs_fetched")
    return [
        F.count("*").alias("total_tokens"),
        fetched_count.alias("ipfs_success"),
        F.count_if(~F.col("ipfs_fetched")).alias("ipfs_failed"),
        rounded_percent(fetched_count, F.count("*")).alias(rate_alias),
    ]


def _synced_within(as_of: datetime, hours: float) -> Column:
    return F.col("synced_at") > hours_before(as_of, hours)


def _get_latest_records(df: DataFrame, count: int) -> DataFrame:
    return df.orderBy(F.desc_nulls_last("synced_at"), F.desc("id")).limit(count)
