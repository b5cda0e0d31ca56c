"""Sync inputs: node databases supplied as preloaded tables or as SQLite files."""

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.functions.paths import node_name
from tallyfleet.functions.text import clean_text
from tallyfleet.layout import FLEET_LAYOUT, Layout
from tallyfleet.operators.cleaning import clean_rows, clean_scanned_rows
from tallyfleet.operators.discovery import find_sources, with_sync_status
from tallyfleet.operators.joins import has_hot_key, prefilter_by_keys
from tallyfleet.plans.checks import JobError
from tallyfleet.schemas import MISSING_COLUMN, SYNCED_STATUSES, TOKEN_COLUMNS
from tallyfleet.sources.file_tree import UNREADABLE, list_tree
from tallyfleet.sources.scratch import Scratch
from tallyfleet.sources.sqlite_files import scan_files, scanned_rows, skipped_files


@dataclass(frozen=True)
class ReadOptions:
    """Statuses to sync, the placeholder for missing columns, and file timestamp precision."""

    statuses: tuple[int, ...] = SYNCED_STATUSES
    missing_value: str | None = MISSING_COLUMN
    whole_seconds: bool = False


@dataclass(frozen=True)
class SourceReader:
    """Reader for a fleet's source databases.

    `sources` has the columns `db_path`, `source_ip`, `node_name`, `modified_at`, `needs_sync`
    and `problem`, which is null for readable sources. `clean(raw_rows, sources)` returns the
    cleaned rows and accepts any subset of either input.
    """

    sources: DataFrame
    raw_rows: DataFrame
    clean: Callable[[DataFrame, DataFrame], DataFrame]

    @cached_property
    def has_hot_token(self) -> bool:
        """Whether any token has too many rows for one task. Missing tokens count per source."""
        return has_hot_key(
            self.raw_rows, [F.coalesce(clean_text(F.col("token_id")), "db_path")]
        )

    def rows_of(self, sources: DataFrame) -> DataFrame:
        """Return the cleaned rows of the given sources, skipping unreadable sources."""
        return self.clean(self.raw_rows, sources.filter(F.col("problem").isNull()))


@dataclass(frozen=True)
class PreloadedNodes:
    """Databases whose token tables are already loaded into `node_tokens`."""

    fs_entries: DataFrame
    node_tokens: DataFrame
    layout: Layout = FLEET_LAYOUT
    rules: ReadOptions = ReadOptions()

    def open(
        self, state: DataFrame, scratch: Scratch, columns: Sequence[str] = TOKEN_COLUMNS
    ) -> SourceReader:
        """Return a lazy reader. `columns` is unused because Spark handles column pruning."""
        options = self.rules
        discovered = find_sources(self.fs_entries, self.layout).withColumn(
            "problem",
            F.when(F.col("token_columns").isNull(), "no readable token table"),
        )
        return SourceReader(
            with_sync_status(discovered, state, options.whole_seconds),
            self.node_tokens,
            partial(
                clean_rows,
                statuses=options.statuses,
                missing_value=options.missing_value,
            ),
        )


@dataclass(frozen=True)
class DatabaseFiles:
    """SQLite files embedded in `db_images` or read from a mount, with stores in `fs_entries`."""

    fs_entries: DataFrame
    db_images: DataFrame
    layout: Layout = FLEET_LAYOUT
    rules: ReadOptions = ReadOptions()

    @classmethod
    def below(
        cls,
        spark: SparkSession,
        root: str,
        source_ip: str | None = None,
        layout: Layout = FLEET_LAYOUT,
    ) -> "DatabaseFiles":
        """Recursively discover databases under `root`, which must be mounted on all executors.

        If `source_ip` is set, `root` is that machine's filesystem root. Otherwise, each
        immediate subdirectory is the filesystem root of the machine it is named after.
        """
        if not os.path.isdir(root):
            raise JobError(f"{root} is not a folder.")
        root_depth = len(Path(os.path.abspath(root)).parts) - 1
        layout = replace(
            layout, mount_depth=root_depth if source_ip else root_depth + 1
        )
        fs_entries = list_tree(spark, root, layout, source_ip)
        return cls(fs_entries, find_sources(fs_entries, layout), layout)

    def open(
        self, state: DataFrame, scratch: Scratch, columns: Sequence[str] = TOKEN_COLUMNS
    ) -> SourceReader:
        """Scan `columns` from new and modified files once, and return a reader.

        The scan is eager because it is the only way to detect unreadable files.
        """
        options = self.rules
        discovered = self.db_images.select(
            "db_path",
            "source_ip",
            node_name(F.col("db_path")).alias("node_name"),
            "modified_at",
        )
        files, counts = scratch.keep_and_measure(
            with_sync_status(discovered, state, options.whole_seconds),
            pending=F.count_if("needs_sync"),
        )
        pending = files.filter("needs_sync")
        images = prefilter_by_keys(
            self.db_images, pending, ["db_path"], counts["pending"]
        )
        scan = scratch.keep(
            scan_files(
                images.join(pending, "db_path", "left_semi"),
                columns=columns,
                statuses=options.statuses,
                missing_value=options.missing_value,
            )
        )
        sources = self._with_hidden(files.join(skipped_files(scan), "db_path", "left"))
        null_columns = {
            name: F.lit(None).cast("string")
            for name in TOKEN_COLUMNS
            if name not in columns
        }
        return SourceReader(
            sources, scanned_rows(scan).withColumns(null_columns), clean_scanned_rows
        )

    def _with_hidden(self, sources: DataFrame) -> DataFrame:
        """Add a failed source for each path where a listing error may have hidden a database."""
        if "problem" not in self.fs_entries.columns:
            return sources
        path = F.col("entry_path")
        problem = F.col("problem")
        may_hide_database = (F.col("entry_kind") == UNREADABLE) | path.endswith(
            f"/{self.layout.database}"
        )
        listing_failures = self.fs_entries.filter(
            problem.isNotNull() & may_hide_database
        ).select(
            path.alias("db_path"),
            "source_ip",
            F.lit(True).alias("needs_sync"),
            F.concat(F.lit("cannot be listed: "), problem).alias("problem"),
        )
        return sources.unionByName(listing_failures, allowMissingColumns=True)


Fleet = PreloadedNodes | DatabaseFiles
