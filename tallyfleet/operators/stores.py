"""Resolve each node database's content store and store executable from its ancestor directories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.paths import (
    file_name,
    folder_depth,
    leading_folders,
    parent_folder,
)
from tallyfleet.layout import FLEET_LAYOUT, Layout
from tallyfleet.operators.joins import lookup


def with_store_path(
    sources: DataFrame, fs_entries: DataFrame, layout: Layout = FLEET_LAYOUT
) -> DataFrame:
    """Add the nearest store for each `db_path` as `ipfs_path`, and its distance as `levels_up`."""
    nearest_df = find_nearest_ancestor_entry(
        sources,
        find_stores(fs_entries, layout),
        layout.store_name,
        layout.fallback_stores,
        layout,
    )
    return sources.join(
        nearest_df.withColumnRenamed("entry_path", "ipfs_path"), "db_path", "left"
    )


def with_program_path(
    sources: DataFrame, fs_entries: DataFrame, layout: Layout = FLEET_LAYOUT
) -> DataFrame:
    """Add the nearest store executable for each `db_path` as `program_path`, with `levels_up`."""
    executables_df = fs_entries.filter(
        (F.col("entry_kind") == "file")
        & F.col("is_executable")
        & F.col("entry_path").endswith(f"/{layout.program_name}")
    )
    nearest_df = find_nearest_ancestor_entry(
        sources, executables_df, layout.program_name, layout.fallback_programs, layout
    )
    return sources.join(
        nearest_df.withColumnRenamed("entry_path", "program_path"), "db_path", "left"
    )


def find_stores(fs_entries: DataFrame, layout: Layout = FLEET_LAYOUT) -> DataFrame:
    """Return the directories that match the store name and contain a store marker entry."""
    path = F.col("entry_path")
    marker_dirs_df = fs_entries.filter(
        path.contains(f"/{layout.store_name}/")
        & file_name(path).isin(*layout.store_markers)
    ).select(parent_folder(path).alias("entry_path"))
    is_candidate = (F.col("entry_kind") == "dir") & path.endswith(
        f"/{layout.store_name}"
    )
    return fs_entries.filter(is_candidate).join(
        marker_dirs_df, "entry_path", "left_semi"
    )


def find_nearest_ancestor_entry(
    sources: DataFrame,
    entries: DataFrame,
    name: str,
    fallbacks: Sequence[str],
    layout: Layout,
) -> DataFrame:
    """Find the entry called `name` in the nearest ancestor directory of each `db_path`, if any.

    Each source is exploded into about a dozen candidate paths, ranked by preference, which
    turns the search into an equi-join. `levels_up` is null for a fallback.
    """
    db_path = F.col("db_path")
    rank = F.col("choice")
    depth = F.col("depth")
    levels = layout.search_levels
    ancestor_path = F.concat(leading_folders(db_path, depth - rank), F.lit(f"/{name}"))
    fallback_path = F.concat(
        leading_folders(db_path, F.lit(layout.mount_depth)),
        F.get(F.lit([f"/{path}" for path in fallbacks]), rank - levels),
    )
    candidates_df = (
        sources.select(db_path, folder_depth(db_path).alias("depth"))
        .withColumn(
            "choice",
            F.explode(F.sequence(F.lit(0), F.lit(levels + len(fallbacks) - 1))),
        )
        .filter(depth >= F.when(rank < levels, rank).otherwise(layout.mount_depth))
        .withColumn(
            "entry_path", F.when(rank < levels, ancestor_path).otherwise(fallback_path)
        )
    )
    return (
        lookup(candidates_df, entries.select("entry_path"), ["entry_path"], "inner")
        .groupBy("db_path")
        .agg(
            F.min_by("entry_path", rank).alias("entry_path"),
            F.min(F.when(rank < levels, rank)).alias("levels_up"),
        )
    )
