"""Parquet storage for the central tables, with atomic multi-table commits.

Data files are immutable and never deleted. A job writes new folders and then publishes a small,
versioned manifest listing the folders of every table, so a failed job leaves the tables
unchanged. Upserts are merge-on-read: each writes only its own rows, as a new layer.

Manifests are published by file rename. Where renames are not exclusive, as on most object
stores, run only one writer at a time.
"""

import json
import threading
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.operators.joins import prefilter_by_keys
from tallyfleet.operators.ordered import top_n_per_group
from tallyfleet.schemas import Table
from tallyfleet.sources import partitions
from tallyfleet.sources.storage import Folder
from tallyfleet.sources.tables import (
    conform_to_schema,
    create_empty_table,
    get_table_filename,
)

# Above this limit, a table's upsert layers are compacted into one to keep reads cheap.
MAX_UPSERTS = 16

# Streaming queries commit from separate threads.
_publish_lock = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Another job modified the same table first. Nothing was committed; retry the job."""


class TableSnapshot:
    """A snapshot of the tables listed in one manifest.

    `layers` maps each table to its layers, oldest first, as lists of folders. `marks` holds small
    metadata values, such as a stream's last batch ID, that must commit atomically with the data.
    """

    def __init__(
        self, spark: SparkSession, layers: dict[str, list[list[str]]], marks: dict
    ):
        self.spark = spark
        self.layers = layers
        self.marks = marks

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this snapshot."""
        return table.name in self.layers

    def folders(self, table: Table) -> list[str]:
        """Return all data folders referenced by the table."""
        return [folder for layer in self.layers.get(table.name, []) for folder in layer]

    def stored_columns(self, table: Table) -> list[str]:
        """Return the columns in the physical schema of the table's oldest files."""
        return (
            self.spark.read.parquet(self.folders(table)[0])
            .drop(partitions.BUCKET_COLUMN)
            .columns
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table, isolated from later commits. A missing table reads as empty."""
        return _merge_layers(table, self._scan_layers(table))

    def read_near(
        self, table: Table, keys_df: DataFrame, keys: Sequence[str], key_count: int
    ) -> DataFrame:
        """Read with `prefilter_by_keys` applied to each layer. Upserts must never change `keys`."""
        layers = self._scan_layers(
            table, partitions.find_matching_buckets(table, keys_df, keys)
        )
        return _merge_layers(
            table, [prefilter_by_keys(df, keys_df, keys, key_count) for df in layers]
        )

    def read_all_versions(self, table: Table) -> DataFrame:
        """Scan all rows without merging layers, including rows superseded by upserts."""
        return partitions.scan_folders(self.spark, table, self.folders(table))

    def _scan_layers(
        self, table: Table, buckets: list[int] | None = None
    ) -> list[DataFrame]:
        layers = self.layers.get(table.name, [[]])
        return [
            partitions.scan_folders(self.spark, table, folders, buckets)
            for folders in layers
        ]


class Transaction(TableSnapshot):
    """Staged, uncommitted changes that are visible to reads within the transaction.

    `append` and `upsert` return the written rows. Columns outside the table schema appear only in
    that result, so a job can report on its changes without recomputing them. For `gathered`, see
    `partitions.write_folder`.
    """

    def __init__(self, snapshot: TableSnapshot, root: Folder):
        super().__init__(snapshot.spark, dict(snapshot.layers), dict(snapshot.marks))
        self._root = root

    def replace(self, table: Table, rows: DataFrame, gathered: bool = False) -> None:
        """Overwrite the table with `rows`."""
        folder, _ = self._write(table, conform_to_schema(rows, table), gathered)
        self.layers[table.name] = [[folder]]

    def clear(self, table: Table) -> None:
        """Truncate the table, writing one empty, unpartitioned file to preserve its schema."""
        self.replace(
            partitions.choose_layout(table, 0), create_empty_table(self.spark, table)
        )

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows. Their keys must not already exist in the table."""
        folder, written_df = self._write(table, rows)
        base, *upserts = self.layers.get(table.name, [[]])
        self.layers[table.name] = [[*base, folder], *upserts]
        return written_df

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        row_count: int | None = None,
        gathered: bool = False,
    ) -> DataFrame:
        """Upsert rows with unique keys. `row_count` is an estimate used to choose the layout."""
        folder, written_df = self._write(
            partitions.choose_layout(table, row_count), rows, gathered
        )
        self.layers[table.name] = layers = [*self.layers.get(table.name, []), [folder]]
        if len(layers) > 1 + MAX_UPSERTS:
            merged, _ = self._write(
                table, _merge_layers(table, self._scan_layers(table)[1:])
            )
            self.layers[table.name] = [layers[0], [merged]]
        return written_df

    def compact(self, table: Table) -> None:
        """Compact the table into a single warehouse-managed folder, if it is not one already."""
        folders = self.folders(table)
        managed_prefix = f"{self._root.uri(table.name)}/"
        if len(folders) > 1 or not all(
            folder.startswith(managed_prefix) for folder in folders
        ):
            self.replace(table, self.read(table))

    def _write(
        self, table: Table, rows: DataFrame, gathered: bool = False
    ) -> tuple[str, DataFrame]:
        folder = self._root.uri(f"{table.name}/{uuid.uuid4().hex}")
        casts = {
            name: F.col(name).cast(dtype)
            for name, dtype in table.types.items() - rows.dtypes
        }
        rows = rows.withColumns(casts)
        return folder, partitions.write_folder(
            self.spark, table, rows, folder, gathered
        )


class Warehouse(TableSnapshot):
    """The tables under `root` as of the last `refresh`, plus this instance's own commits."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, {}, {})
        self.root = Folder(spark, root)
        self.version = 0
        self.refresh()

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other jobs."""
        with _publish_lock:
            latest = self._latest_manifest()
            self.layers, self.marks = latest["layers"], latest["marks"]

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's changes atomically on exit, or discard them if it raises.

        Jobs that write to different tables do not conflict.
        """
        snapshot = TableSnapshot(self.spark, self.layers, self.marks)
        txn = Transaction(snapshot, self.root)
        yield txn
        layers = _get_changed_entries(snapshot.layers, txn.layers)
        marks = _get_changed_entries(snapshot.marks, txn.marks)
        with _publish_lock:
            published = not (layers or marks)
            while not published:
                latest = self._latest_manifest()
                if conflicts := layers.keys() & _get_changed_entries(
                    snapshot.layers, latest["layers"]
                ):
                    raise ConcurrentWriteError(
                        f"Another job has changed {', '.join(conflicts)}."
                    )
                published = self._publish(
                    latest["layers"] | layers, latest["marks"] | marks
                )
            self.layers, self.marks = self.layers | layers, self.marks | marks

    def create_missing(self, *tables: Table) -> None:
        """Create an empty table for each of `tables` that does not exist yet."""
        with self.transaction() as transaction:
            for table in tables:
                if not self.has(table):
                    transaction.clear(table)

    def adopt(self, data_dir: str, *tables: Table) -> None:
        """Register missing tables from existing files in `data_dir`, without copying data."""
        data_folder = Folder(self.spark, data_dir)
        with self.transaction() as transaction:
            for table in tables:
                if not self.has(table) and data_folder.has(get_table_filename(table)):
                    transaction.layers[table.name] = [
                        [data_folder.uri(get_table_filename(table))]
                    ]

    def unused_folders(self, table: Table) -> list[str]:
        """Return the table's unreferenced folders, safe to delete once no job is running."""
        written = {
            self.root.uri(f"{table.name}/{name}")
            for name in self.root.names(table.name)
        }
        return sorted(written.difference(self.folders(table)))

    def _publish(self, layers: dict, marks: dict) -> bool:
        """Try to publish the next manifest version. Return False if another job did so first."""
        temp_path = f"commits/draft-{uuid.uuid4().hex}"
        self.root.write_text(
            temp_path, json.dumps({"layers": layers, "marks": marks}, indent=1)
        )
        published = self.root.rename_if_free(
            temp_path, _get_manifest_path(self.version + 1)
        )
        self.version += published
        return published

    def _latest_manifest(self) -> dict:
        """Advance `version` to the latest manifest and return its contents.

        Versions are contiguous, so exponential search finds it without listing the directory.
        """

        def is_unpublished(version: int) -> bool:
            return not self.root.has(_get_manifest_path(version))

        step = 1
        while not is_unpublished(self.version + step):
            step *= 2
        candidates = range(self.version + 1, self.version + step)
        self.version += bisect_left(candidates, True, key=is_unpublished)
        if not self.version:
            return {"layers": {}, "marks": {}}
        return json.loads(self.root.read_text(_get_manifest_path(self.version)))


def _merge_layers(table: Table, layers: list[DataFrame]) -> DataFrame:
    """Merge the layers, keeping each key's row from the latest layer that contains it."""
    base_df, *upserts = layers
    if not upserts:
        return base_df
    indexed_dfs = (
        df.withColumn("layer", F.lit(index)) for index, df in enumerate(upserts)
    )
    updates_df = reduce(DataFrame.union, indexed_dfs)
    unchanged_df = base_df.join(
        updates_df.select(*table.key), list(table.key), "left_anti"
    )
    if len(upserts) > 1:
        updates_df = top_n_per_group(updates_df, table.key, [F.desc("layer")], 1)
    return unchanged_df.select(*table.columns).union(updates_df.select(*table.columns))


def _get_manifest_path(version: int) -> str:
    return f"commits/{version:010d}.json"


def _get_changed_entries(before: dict, after: dict) -> dict:
    return {name: value for name, value in after.items() if before.get(name) != value}
