"""List a mounted directory tree on the executors to discover databases, stores and executables.

Spark's built-in file sources are unsuitable: they skip hidden directories, which include the
content stores, and collect the entire listing in a single process.
"""

import errno
import os
import stat
from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.functions.paths import file_name, leading_folders, parent_folder
from tallyfleet.layout import Layout
from tallyfleet.operators.python_tasks import (
    flat_map_partitions,
    repartition_across_cores,
)
from tallyfleet.schemas import FS_ENTRIES
from tallyfleet.sources.scratch import Scratch
from tallyfleet.sources.tables import conform_to_schema

ENTRY_DDL = (
    "entry_path string, entry_kind string, modified_at timestamp, size_bytes bigint,"
    " is_executable boolean, is_link boolean, problem string"
)
LISTED_ENTRIES = replace(FS_ENTRIES, types=FS_ENTRIES.types | {"problem": "string"})
UNREADABLE = "unreadable"


def list_tree(
    spark: SparkSession, root: str, layout: Layout, source_ip: str | None = None
) -> DataFrame:
    """Recursively list `root` as `fs_entries`, running one Spark job per directory level.

    `source_ip` defaults to the name of the machine's mount directory. Symlinked directories and
    a store's subdirectories are listed but not traversed. Files are never opened, so
    `token_columns` is null.

    Inaccessible entries get a row with the error in `problem`. Their kind is 'unreadable' if they
    may hide other entries (e.g. a directory without read permission), and 'other' if not (e.g. a
    broken symlink).
    """
    mount_name = file_name(
        leading_folders(F.col("entry_path"), F.lit(layout.mount_depth))
    )
    source_ip_col = F.lit(source_ip) if source_ip else mount_name
    with Scratch(spark) as scratch:
        entries_df = _walk(spark, root, layout, scratch).withColumn(
            "source_ip", source_ip_col
        )
        return Scratch(spark).keep(conform_to_schema(entries_df, LISTED_ENTRIES))


def _walk(
    spark: SparkSession, root: str, layout: Layout, scratch: Scratch
) -> DataFrame:
    path = F.col("entry_path")
    should_traverse = (
        (F.col("entry_kind") == "dir")
        & ~F.col("is_link")
        & (file_name(parent_folder(path)) != layout.store_name)
    )
    folders = spark.range(1).select(F.lit(os.path.abspath(root)).alias("entry_path"))
    level_dfs = []
    while True:
        entries_df = flat_map_partitions(
            repartition_across_cores(folders, "entry_path"), _list_folders, ENTRY_DDL
        )
        entries_df, metrics = scratch.keep_and_measure(
            entries_df, folders=F.count_if(should_traverse)
        )
        level_dfs.append(entries_df)
        if not metrics["folders"]:
            return reduce(DataFrame.union, level_dfs)
        folders = entries_df.filter(should_traverse).select(path)


def _list_folders(folders: Iterator[dict]) -> Iterator[tuple]:
    for path in (folder["entry_path"] for folder in folders):
        try:
            with os.scandir(path) as entries:
                yield from map(_build_entry_row, entries)
        except OSError as exc:
            yield _build_error_row(path, UNREADABLE, exc.strerror)


def _build_entry_row(entry: os.DirEntry) -> tuple:
    try:
        stat_result = entry.stat()
        path = entry.path.encode()
    except OSError as exc:
        is_dangling = exc.errno in (errno.ENOENT, errno.ELOOP)
        return _build_error_row(
            entry.path, "other" if is_dangling else UNREADABLE, exc.strerror
        )
    except UnicodeError:
        kind = UNREADABLE if stat.S_ISDIR(stat_result.st_mode) else "other"
        return _build_error_row(entry.path, kind, "The name is not UTF-8")
    modified_micros = stat_result.st_mtime_ns // 1000
    if stat.S_ISDIR(stat_result.st_mode):
        return path, "dir", modified_micros, None, None, entry.is_symlink(), None
    kind = "file" if stat.S_ISREG(stat_result.st_mode) else "other"
    is_executable = bool(
        stat_result.st_mode & (stat.S_IXUSR | stat.S_IXGRP | stat.S_IXOTH)
    )
    return (
        path,
        kind,
        modified_micros,
        stat_result.st_size,
        is_executable,
        entry.is_symlink(),
        None,
    )


def _build_error_row(path: str, kind: str, error_message: str) -> tuple:
    return (
        os.fsencode(path).decode(errors="backslashreplace"),
        kind,
        *[None] * 4,
        error_message,
    )
