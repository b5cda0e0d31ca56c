"""Discover node databases in a file listing and determine which need syncing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.paths import node_name
from tallyfleet.functions.times import floor_time
from tallyfleet.layout import FLEET_LAYOUT, Layout


def find_sources(fs_entries: DataFrame, layout: Layout = FLEET_LAYOUT) -> DataFrame:
    """List node databases at any depth, with their machine, node, modification time and columns."""
    path = F.col("entry_path")
    is_database = (F.col("entry_kind") == "file") & path.endswith(f"/{layout.database}")
    return fs_entries.filter(is_database).select(
        path.alias("db_path"),
        "source_ip",
        node_name(path).alias("node_name"),
        "modified_at",
        "token_columns",
    )


def with_sync_status(
    sources: DataFrame,
    state: DataFrame,
    whole_seconds: bool = False,
    vanished: bool = False,
) -> DataFrame:
    """Add `last_modified`, `verdict` and `needs_sync` based on the saved sync state.

    A source is 'new' if it has no state, 'changed' if its file is strictly newer than the saved
    timestamp, and 'current' otherwise. `whole_seconds` truncates both timestamps, to support
    state saved by tools without sub-second precision. `vanished` also includes state rows that
    have no matching source.
    """
    modified_at = F.col("modified_at")
    saved_modified_at = F.col("last_modified")
    if whole_seconds:
        modified_at = floor_time(modified_at, 1)
        saved_modified_at = floor_time(saved_modified_at, 1)
    sync_status = (
        F.when(modified_at.isNull(), "vanished")
        .when(saved_modified_at.isNull(), "new")
        .when(modified_at > saved_modified_at, "changed")
        .otherwise("current")
    )
    saved_timestamps = state.select("db_path", "last_modified")
    return (
        sources.join(saved_timestamps, "db_path", "full" if vanished else "left")
        .withColumn("verdict", sync_status)
        .withColumn("needs_sync", F.col("verdict").isin("new", "changed"))
    )


def plan_sources(fs_entries: DataFrame, processed_dbs: DataFrame) -> DataFrame:
    """Return the sync status of every currently listed or previously synced database."""
    sources = find_sources(fs_entries).drop("token_columns")
    return with_sync_status(sources, processed_dbs, vanished=True)
