"""Shared query helpers: snapshot timestamp, table readers and temporary output locations."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.plans.content import ContentProvider
from tallyfleet.plans.fleet import DatabaseFiles, PreloadedNodes
from tallyfleet.plans.records import with_old_id
from tallyfleet.schemas import (
    CENTRAL_TABLES,
    DB_IMAGES,
    FETCH_ATTEMPTS,
    FS_ENTRIES,
    NODE_TOKENS,
    TOKEN_RECORDS,
    Table,
)
from tallyfleet.sources.exports import ReportFolder
from tallyfleet.sources.scratch import Scratch
from tallyfleet.sources.tables import read_table
from tallyfleet.sources.warehouse import Warehouse

# When the snapshot was taken. Queries use it as the current time unless `as_of` is passed.
SNAPSHOT_TIME = datetime(2025, 3, 31, 9, 30, tzinfo=UTC)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read multiple snapshot tables and return them in the requested order."""
    return [read_table(spark, data_dir, table) for table in tables]


def listed_nodes(spark: SparkSession, data_dir: str) -> PreloadedNodes:
    """Return the snapshot's live nodes."""
    return PreloadedNodes(*read_tables(spark, data_dir, FS_ENTRIES, NODE_TOKENS))


def retired_nodes(spark: SparkSession, data_dir: str) -> DatabaseFiles:
    """Return the nodes stored in the snapshot as complete database files."""
    return DatabaseFiles(*read_tables(spark, data_dir, FS_ENTRIES, DB_IMAGES))


def load_recorded_content(spark: SparkSession, data_dir: str) -> ContentProvider:
    """Return a content provider backed by the store responses recorded in the snapshot."""
    return ContentProvider(read_table(spark, data_dir, FETCH_ATTEMPTS))


def create_temp_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a session-scoped warehouse seeded with the snapshot's central tables."""
    warehouse = Warehouse(spark, Scratch(spark).path)
    warehouse.adopt(data_dir, *CENTRAL_TABLES)
    return warehouse


def create_temp_report_folder(spark: SparkSession) -> ReportFolder:
    """Create a session-scoped report folder for a job that does not need a warehouse."""
    return ReportFolder(spark, Scratch(spark).path)


def read_records_with_old_id(
    warehouse: Warehouse, original_records: DataFrame
) -> DataFrame:
    """Read the central table with `old_id`. New ids exceed every id in `original_records`."""
    max_original_id = original_records.agg(F.max("id")).scalar()
    return with_old_id(warehouse.read(TOKEN_RECORDS), F.col("id") <= max_original_id)
