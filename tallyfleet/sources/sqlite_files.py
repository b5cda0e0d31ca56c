"""Read many SQLite files in parallel without modifying them.

Input DataFrames have a `db_path` and either embed each file in `file_bytes` or reference it on a
mount shared by all executors. An embedded file is limited to 2 GB, Spark's maximum for a single
value, and is read by one task. A mounted file can be any size and is read in parallel by row range.
"""

import os
import sqlite3
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.operators.python_tasks import (
    flat_map_partitions,
    repartition_across_cores,
)
from tallyfleet.schemas import MISSING_COLUMN, SYNCED_STATUSES, TOKEN_COLUMNS

# Table names in a node's database.
TOKEN_TABLE = "TokensTable"
FUNGIBLE_TABLE = "FTTokenTable"

# SQLite file header: the magic string and the two bytes that indicate the journal mode.
SQLITE_MAGIC = b"SQLite format 3\x00"
JOURNAL_BYTES = slice(18, 20)
ROLLBACK_JOURNAL = b"\x01\x01"
WRITE_AHEAD_LOG = b"\x02\x02"
ROWID_NAMES = ("rowid", "_rowid_", "oid")
LAST_ROWID = 2**63 - 1

ROWS_PER_RANGE = 1_000_000
FILE_READ_ERRORS = (sqlite3.Error, OSError, UnicodeDecodeError)


def probe_files(db_images: DataFrame) -> DataFrame:
    """Report whether a sync could read each file, along with its missing columns and row counts."""

    def probe_file(file: dict) -> tuple:
        with _open_database(file) as conn:
            fungible_id_count = None
            if fungible_columns := _get_column_names(conn, FUNGIBLE_TABLE):
                count_expr = "token_id" if "token_id" in fungible_columns else "NULL"
                fungible_id_count = _query_scalar(
                    conn, f"SELECT count({count_expr}) FROM {FUNGIBLE_TABLE}"
                )
            existing_columns = _get_column_names(conn, TOKEN_TABLE)
            if not existing_columns:
                return "no_table", None, None, fungible_id_count
            row_count = _query_scalar(conn, f"SELECT count(*) FROM {TOKEN_TABLE}")
            missing_columns = [
                name for name in TOKEN_COLUMNS if name not in existing_columns
            ]
            return (
                "ok" if row_count else "empty",
                missing_columns,
                row_count,
                fungible_id_count,
            )

    def probe_partition(files: Iterator[dict]) -> Iterator[tuple]:
        for file in files:
            try:
                yield file["db_path"], *probe_file(file)
            except FILE_READ_ERRORS:
                yield file["db_path"], "unreadable", None, None, None

    return flat_map_partitions(
        _distribute_files(db_images),
        probe_partition,
        "db_path string, verdict string, missing_columns array<string>, token_rows bigint,"
        " fungible_ids bigint",
    )


def scan_files(
    files_df: DataFrame,
    table: str = TOKEN_TABLE,
    columns: Sequence[str] = TOKEN_COLUMNS,
    statuses: Sequence[int] | None = SYNCED_STATUSES,
    missing_value: str | None = MISSING_COLUMN,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Read one table from every file, returning `row_id` and the requested `columns` as strings.

    Column projection is pushed down to SQLite, as is the `statuses` filter if the table has a
    `token_status` column. Missing columns are filled with `missing_value`. An unusable file
    yields a single row with the error in `problem`; see `scanned_rows` and `skipped_files`.
    """

    def scan_partition(splits: Iterator[dict]) -> Iterator[tuple]:
        for split in splits:
            error_message = split.get("problem")
            if error_message is None:
                try:
                    for row_id, *values in _select_rows(
                        split, table, columns, statuses, missing_value
                    ):
                        yield split["db_path"], None, row_id, *map(_to_string, values)
                except FILE_READ_ERRORS as exc:
                    error_message = str(exc)
            if error_message is not None:
                yield split["db_path"], error_message, *[None] * (1 + len(columns))

    splits_df = _distribute_files(files_df)
    if "file_bytes" not in files_df.columns:
        splits_df = repartition_across_cores(
            _split_row_ranges(splits_df, table, rows_per_range), "db_path", "first_row"
        )
    columns_ddl = ", ".join(f"{name} string" for name in columns)
    return flat_map_partitions(
        splits_df,
        scan_partition,
        f"db_path string, problem string, row_id bigint, {columns_ddl}",
    )


def scanned_rows(scan_df: DataFrame) -> DataFrame:
    """Return the successfully read rows from a `scan_files` result."""
    return scan_df.filter(F.col("problem").isNull()).drop("problem")


def skipped_files(scan_df: DataFrame) -> DataFrame:
    """Return one row per file that `scan_files` failed to read, with the error in `problem`."""
    errors_df = scan_df.filter(F.col("problem").isNotNull())
    return errors_df.groupBy("db_path").agg(F.min("problem").alias("problem"))


def token_rows(db_images: DataFrame) -> DataFrame:
    """Return the token rows of all readable files as strings with a common schema."""
    return scanned_rows(scan_files(db_images))


def scan_fungible(files_df: DataFrame) -> DataFrame:
    """Run `scan_files` on the fungible token ID table."""
    return scan_files(files_df, FUNGIBLE_TABLE, ["token_id"], statuses=None)


def fungible_ids(db_images: DataFrame) -> DataFrame:
    """Return the fungible token IDs of all readable files, as input for the catalogue."""
    return scanned_rows(scan_fungible(db_images))


def skipped_id_files(db_images: DataFrame) -> DataFrame:
    """Return the files whose fungible token IDs cannot be read, each with its error."""
    return skipped_files(scan_fungible(db_images))


def _distribute_files(files_df: DataFrame) -> DataFrame:
    if "file_bytes" in files_df.columns:
        return files_df.select("db_path", "file_bytes")
    return repartition_across_cores(files_df.select("db_path"), "db_path")


def _split_row_ranges(
    files_df: DataFrame, table: str, rows_per_range: int
) -> DataFrame:
    """Validate each mounted file once and split its table into row ID ranges."""

    def compute_ranges(conn: sqlite3.Connection) -> list[tuple]:
        rowid_alias = _find_rowid_alias(conn, table)
        start = rowid_alias and _query_scalar(
            conn, f"SELECT min({rowid_alias}) FROM {table}"
        )
        if start is None:
            return [(None, None)]
        boundary_query = f"SELECT {rowid_alias} FROM {table} WHERE {rowid_alias} >= ? ORDER BY 1 LIMIT 1 OFFSET ?"
        ranges = []
        while (
            next_start := _query_scalar(conn, boundary_query, start, rows_per_range)
        ) is not None:
            ranges.append((start, next_start - 1))
            start = next_start
        return [*ranges, (start, LAST_ROWID)]

    def generate_splits(files: Iterator[dict]) -> Iterator[tuple]:
        for file in files:
            try:
                with _open_database(file) as conn:
                    yield from (
                        (file["db_path"], None, *bounds)
                        for bounds in compute_ranges(conn)
                    )
            except FILE_READ_ERRORS as exc:
                yield file["db_path"], str(exc), None, None

    return flat_map_partitions(
        files_df,
        generate_splits,
        "db_path string, problem string, first_row bigint, last_row bigint",
    )


def _select_rows(
    split: dict,
    table: str,
    columns: Sequence[str],
    statuses: Sequence[int] | None,
    missing_value: str | None,
) -> Iterator[tuple]:
    """Yield the matching rows from a whole file, or from one range of an already validated file."""
    with _open_database(split, check="first_row" not in split) as conn:
        existing_columns = _get_column_names(conn, table)
        if not existing_columns:
            raise sqlite3.DatabaseError(f"no table {table}")
        rowid_expr = _find_rowid_alias(conn, table) or "row_number() OVER ()"
        select_exprs = [
            name if name in existing_columns else ":missing" for name in columns
        ]
        conditions = ["1"]
        if statuses is not None and "token_status" in existing_columns:
            conditions.append("typeof(token_status) IN ('integer', 'real')")
            conditions.append(f"token_status IN ({', '.join(map(str, statuses))})")
        if split.get("first_row") is not None:
            conditions.append(
                f"{rowid_expr} BETWEEN {split['first_row']} AND {split['last_row']}"
            )
        yield from conn.execute(
            f"SELECT {rowid_expr}, {', '.join(select_exprs)} FROM {table} WHERE {' AND '.join(conditions)}",
            {"missing": missing_value},
        )


@contextmanager
def _open_database(file: dict, check: bool = True) -> Iterator[sqlite3.Connection]:
    """Open a connection for reading. If `check` is set, raise on a corrupt or truncated file."""
    image = file.get("file_bytes")
    path = file["db_path"]
    if image is None:
        with open(path, "rb") as stream:
            header = stream.read(JOURNAL_BYTES.stop)
        # Open a cleanly closed WAL database as immutable to avoid leaving sidecar files behind.
        is_closed_wal = header[JOURNAL_BYTES] == WRITE_AHEAD_LOG and not os.path.exists(
            f"{path}-wal"
        )
        db_uri = f"{Path(path).as_uri()}?mode=ro&immutable={int(is_closed_wal)}"
    else:
        header, db_uri = image, ":memory:"
    if header and not header.startswith(SQLITE_MAGIC):
        raise sqlite3.DatabaseError("file is not a database")
    with closing(sqlite3.connect(db_uri, uri=True)) as conn:
        if image:
            conn.deserialize(_disable_wal(image))
        conn.text_factory = bytes
        if check:
            _check_integrity(
                conn, os.path.getsize(path) if image is None else len(image)
            )
        yield conn


def _disable_wal(image: bytes) -> bytes:
    """Return the image in rollback journal mode, since in-memory databases do not support WAL."""
    if image[JOURNAL_BYTES] != WRITE_AHEAD_LOG:
        return image
    return image[: JOURNAL_BYTES.start] + ROLLBACK_JOURNAL + image[JOURNAL_BYTES.stop :]


def _check_integrity(conn: sqlite3.Connection, file_size: int) -> None:
    if _query_scalar(conn, "PRAGMA quick_check(1)") != b"ok":
        raise sqlite3.DatabaseError("file is damaged")
    if file_size % _query_scalar(conn, "PRAGMA page_size"):
        raise sqlite3.DatabaseError("file is cut short")


def _get_column_names(conn: sqlite3.Connection, table: str) -> list[str]:
    """Return the column names of `table` (case-sensitive), or an empty list if it is missing."""
    exists_query = "SELECT 1 FROM sqlite_master WHERE type = 'table' AND name = ?"
    if not _query_scalar(conn, exists_query, table):
        return []
    return [
        _to_string(column[1]) for column in conn.execute(f"PRAGMA table_xinfo({table})")
    ]


def _find_rowid_alias(conn: sqlite3.Connection, table: str) -> str | None:
    """Return a row ID alias that no column shadows, or None if the table has no row IDs."""
    existing_columns = {name.lower() for name in _get_column_names(conn, table)}
    alias = next((name for name in ROWID_NAMES if name not in existing_columns), None)
    try:
        conn.execute(f"SELECT {alias} FROM {table} LIMIT 0")
    except sqlite3.OperationalError:
        return None
    return alias


def _query_scalar(conn: sqlite3.Connection, statement: str, *parameters):
    row = conn.execute(statement, parameters).fetchone()
    return row and row[0]


def _to_string(value: bytes | int | float | None) -> str | None:
    if isinstance(value, bytes):
        return value.decode(errors="replace")
    if isinstance(value, float):
        return np.format_float_positional(value, trim="0")
    return None if value is None else str(value)
