"""Queries for the fungible token catalogue."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyfleet.plans.catalogue import sync_catalogue
from tallyfleet.queries.snapshot import (
    SNAPSHOT_TIME,
    read_tables,
    load_recorded_content,
    create_temp_warehouse,
)
from tallyfleet.reports import catalogue
from tallyfleet.schemas import FETCH_ATTEMPTS, FT_TOKENS, TOKEN_INFO
from tallyfleet.sources.tables import read_table


def catalogue_sync(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Parse and upsert the content of every fungible token, then return the full catalogue."""
    warehouse = create_temp_warehouse(spark, data_dir)
    ft_tokens = read_table(spark, data_dir, FT_TOKENS)
    sync_catalogue(warehouse, ft_tokens, load_recorded_content(spark, data_dir), as_of)
    return warehouse.read(TOKEN_INFO)


def catalogue_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ids parsed and skipped by a catalogue run, with the skip reasons."""
    return catalogue.run_summary(
        *read_tables(spark, data_dir, FT_TOKENS, FETCH_ATTEMPTS)
    )


def catalogue_sync_rate(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count all catalogue entries and those updated in the last hour."""
    return catalogue.sync_rate(read_table(spark, data_dir, TOKEN_INFO), as_of)


def catalogue_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalogued tokens per name."""
    return catalogue.name_counts(read_table(spark, data_dir, TOKEN_INFO))


def catalogue_top_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten creators by number of catalogued tokens."""
    return catalogue.top_creators(read_table(spark, data_dir, TOKEN_INFO))


def catalogue_latest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently updated entries."""
    return catalogue.latest_entries(read_table(spark, data_dir, TOKEN_INFO))
