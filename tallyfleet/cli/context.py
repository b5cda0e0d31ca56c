"""Resolve command-line options into the tables and dependencies that jobs need."""

import inspect
from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import cached_property
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from tallyfleet.layout import FLEET_LAYOUT
from tallyfleet.operators.fetching import Fetcher, StoreProgram
from tallyfleet.plans.checks import JobError
from tallyfleet.plans.content import ContentProvider
from tallyfleet.plans.fleet import DatabaseFiles, Fleet, PreloadedNodes, ReadOptions
from tallyfleet.schemas import (
    CENTRAL_TABLES,
    DB_IMAGES,
    FETCH_ATTEMPTS,
    FS_ENTRIES,
    INPUT_TABLES,
    LOG_LINES,
    NODE_TOKENS,
    Table,
)
from tallyfleet.sources.exports import export_csv, export_json
from tallyfleet.sources.log_files import read_log_files
from tallyfleet.sources.storage import Folder
from tallyfleet.sources.tables import create_empty_table, read_table, get_table_filename
from tallyfleet.sources.warehouse import Warehouse

TABLES = {table.name: table for table in (*INPUT_TABLES, *CENTRAL_TABLES)}


@dataclass
class Context:
    """State of one CLI invocation. Options the command does not define are treated as unset."""

    spark: SparkSession
    options: Namespace
    stop_requested: Event = field(default_factory=Event)

    def option(self, name: str):
        return getattr(self.options, name, None)

    @cached_property
    def as_of(self) -> datetime:
        return self.option("as_of") or datetime.now(UTC)

    @cached_property
    def warehouse(self) -> Warehouse | None:
        return self.option("warehouse") and Warehouse(
            self.spark, self.options.warehouse
        )

    def find_table(self, table: Table) -> DataFrame | None:
        """Look up a table in the text logs, the warehouse or the data folder, in that order.

        Fetch attempts saved in the warehouse are combined with those in the data folder.
        """
        if table == LOG_LINES and self.option("logs_dir"):
            options = self.options
            return read_log_files(
                self.spark, options.logs_dir, options.pattern, options.source_ip
            )
        if not (self.warehouse and self.warehouse.has(table)):
            return self._gathered(table)
        if table == FETCH_ATTEMPTS:
            return ContentProvider(self._gathered(table)).recorded(self.warehouse)
        return self.warehouse.read(table)

    def table(self, table: Table) -> DataFrame:
        """Like `find_table`, but a missing central table is empty and any other raises an error."""
        df = self.find_table(table)
        if df is not None:
            return df
        if table in CENTRAL_TABLES:
            return create_empty_table(self.spark, table)
        raise JobError(f"This needs a --data folder with {get_table_filename(table)}.")

    @cached_property
    def fleet(self) -> Fleet:
        options = self.options
        layout = replace(FLEET_LAYOUT, database=options.database_path)
        read_options = ReadOptions(
            tuple(options.statuses), whole_seconds=options.whole_seconds
        )
        if options.root:
            db_files = DatabaseFiles.below(
                self.spark, options.root, options.source_ip, layout
            )
            return replace(db_files, rules=read_options)
        if options.images:
            return DatabaseFiles(
                self.table(FS_ENTRIES), self.table(DB_IMAGES), layout, read_options
            )
        return PreloadedNodes(
            self.table(FS_ENTRIES), self.table(NODE_TOKENS), layout, read_options
        )

    @cached_property
    def fetcher(self) -> Fetcher | None:
        if not (self.option("program") or self.option("node_programs")):
            return None
        return Fetcher(StoreProgram(self.options.program), self.options.fetch_timeout)

    @cached_property
    def content(self) -> ContentProvider:
        if not self.fetcher and self.find_table(FETCH_ATTEMPTS) is None:
            raise JobError(
                f"Name a store program, or put {get_table_filename(FETCH_ATTEMPTS)} in --data."
            )
        provider = ContentProvider(self._gathered(FETCH_ATTEMPTS), self.fetcher)
        if self.option("node_programs"):
            return replace(
                provider, fs_entries=self.fleet.fs_entries, layout=self.fleet.layout
            )
        return provider

    def call(self, func: Callable, **kwargs):
        """Call a library function, injecting tables and options by parameter name."""
        for name, parameter in inspect.signature(func).parameters.items():
            if name in kwargs:
                continue
            if name in TABLES:
                kwargs[name] = self.table(TABLES[name])
            elif name == "as_of" and parameter.default is parameter.empty:
                kwargs[name] = self.as_of
            elif name in ("as_of", "hours") and self.option(name) is not None:
                kwargs[name] = self.option(name)
        return func(**kwargs)

    def emit(self, df: DataFrame) -> None:
        """Export all rows as CSV or JSON if requested; otherwise print the first rows."""
        if self.options.csv:
            export_csv(df, self.options.csv)
        elif self.options.json:
            export_json(df, self.options.json)
        else:
            df.show(self.options.show, truncate=80)

    def _gathered(self, table: Table) -> DataFrame | None:
        """Read a table from the data folder, unless the warehouse already references its files."""
        data_dir = self.option("data") and Folder(self.spark, self.options.data)
        if not (data_dir and data_dir.has(get_table_filename(table))):
            return None
        if self.warehouse and data_dir.uri(
            get_table_filename(table)
        ) in self.warehouse.folders(table):
            return None
        return read_table(self.spark, data_dir.path, table)
