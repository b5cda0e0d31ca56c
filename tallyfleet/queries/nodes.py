"""Standalone queries for each ingestion stage, from node files to merge-ready rows."""

from pyspark.sql import DataFrame, SparkSession

from tallyfleet.operators.discovery import plan_sources
from tallyfleet.operators.enrichment import resolve_attempts
from tallyfleet.queries.snapshot import read_tables, create_temp_report_folder
from tallyfleet.reports import sources
from tallyfleet.schemas import (
    DB_IMAGES,
    FETCH_ATTEMPTS,
    FS_ENTRIES,
    NODE_TOKENS,
    SOURCE_STATE,
)
from tallyfleet.sources import sqlite_files
from tallyfleet.sources.scratch import Scratch
from tallyfleet.sources.tables import read_or_empty, read_table


def plan_changed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label databases as new, changed, current or vanished. Without a state table, all are new."""
    state = read_or_empty(spark, data_dir, SOURCE_STATE)
    return plan_sources(read_table(spark, data_dir, FS_ENTRIES), state)


def sync_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of databases pending sync and the maximum lag per machine."""
    state = read_or_empty(spark, data_dir, SOURCE_STATE)
    return sources.sync_backlog(read_table(spark, data_dir, FS_ENTRIES), state)


def map_content_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each database to its content store."""
    return sources.content_stores(read_table(spark, data_dir, FS_ENTRIES))


def map_store_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each database to the store executable its node would use."""
    return sources.store_programs(read_table(spark, data_dir, FS_ENTRIES))


def store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the databases that have a store and those sharing each store, per machine."""
    return sources.store_coverage(read_table(spark, data_dir, FS_ENTRIES))


def probe_database_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each SQLite file for readability, the token table and missing columns."""
    return sqlite_files.probe_files(read_table(spark, data_dir, DB_IMAGES))


def scan_database_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read token rows from all SQLite files into a common schema and report skipped files."""
    scan = Scratch(spark).keep(
        sqlite_files.scan_files(read_table(spark, data_dir, DB_IMAGES))
    )
    create_temp_report_folder(spark).rows(
        "skipped_files", sqlite_files.skipped_files(scan)
    )
    return sqlite_files.scanned_rows(scan)


def scan_fungible_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read fungible token ids from the SQLite files and report skipped files."""
    scan = Scratch(spark).keep(
        sqlite_files.scan_fungible(read_table(spark, data_dir, DB_IMAGES))
    )
    create_temp_report_folder(spark).rows(
        "skipped_files", sqlite_files.skipped_files(scan)
    )
    return sqlite_files.scanned_rows(scan)


def skipped_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SQLite files that yield no fungible token ids, with the skip reason."""
    return sqlite_files.skipped_id_files(read_table(spark, data_dir, DB_IMAGES))


def clean_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter node rows by status, trim values, parse timestamps and add source metadata."""
    return sources.cleaned_rows(*read_tables(spark, data_dir, FS_ENTRIES, NODE_TOKENS))


def resolve_fetch_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve fetch attempts to a single outcome per token and store."""
    return resolve_attempts(read_table(spark, data_dir, FETCH_ATTEMPTS))


def enrich_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich cleaned rows with their content, or the reason it is missing."""
    tables = read_tables(spark, data_dir, FS_ENTRIES, NODE_TOKENS, FETCH_ATTEMPTS)
    return sources.enriched_rows(*tables)
