"""Reading SQLite files. The damaged ones here are damaged on purpose."""

import sqlite3
from contextlib import closing, suppress

import pyarrow as pa
import pytest

from tallyfleet.queries import nodes
from tallyfleet.schemas import (
    DB_IMAGES,
    FETCH_ATTEMPTS,
    FS_ENTRIES,
    NODE_TOKENS,
    PROCESSED_DBS,
    SYNCED_STATUSES,
    TOKEN_COLUMNS,
    TOKEN_RECORDS,
)
from tallyfleet.sources.sqlite_files import (
    probe_files,
    scan_files,
    scanned_rows,
    skipped_files,
)
from tests.helpers import (
    assert_same_rows,
    index_by_key,
    create_dataframe,
    read_stored_rows,
    write_table,
)
from tests.sqlite_builder import database, build_token_database

LARGE_TOKEN_DATABASE = build_token_database(
    {"token_id": f"t{i:099}", "token_status": 0} for i in range(300)
)
CORRUPT_FILES = {
    "noise": b"not a database at all" * 50,
    "one_byte": b"S",
    "header_only": LARGE_TOKEN_DATABASE[:100],
    "pages_missing": LARGE_TOKEN_DATABASE[:-4096],
    "last_byte_missing": LARGE_TOKEN_DATABASE[:-1],
    "page_overwritten": LARGE_TOKEN_DATABASE[:-8192]
    + b"\xff" * 4096
    + LARGE_TOKEN_DATABASE[-4096:],
}


@pytest.fixture(params=["carried", "mounted"])
def files_of(request, spark, tmp_path):
    """Return a factory for DataFrames of SQLite files, stored inline or on disk."""

    def create_files_df(images: dict[str, bytes]):
        rows = [
            {"db_path": str(tmp_path / n), "file_bytes": image}
            for n, image in images.items()
        ]
        if request.param == "carried":
            return create_dataframe(spark, DB_IMAGES, rows)
        for name, image in images.items():
            (tmp_path / name).write_bytes(image)
        return create_dataframe(spark, DB_IMAGES, rows).drop("file_bytes")

    return create_files_df


def index_by_filename(df, *value_columns: str) -> dict:
    return {
        path.rsplit("/")[-1]: value
        for path, value in index_by_key(df, "db_path", *value_columns).items()
    }


def test_invalid_files_are_reported_without_affecting_valid_files(files_of):
    missing_table_files = {
        "zero": b"",
        "other": database("CREATE TABLE tokenstable (token_id)"),
    }
    files_df = files_of(
        CORRUPT_FILES
        | missing_table_files
        | {"good": LARGE_TOKEN_DATABASE, "bare": build_token_database([])}
    )
    assert index_by_filename(probe_files(files_df), "verdict", "token_rows") == {
        **dict.fromkeys(CORRUPT_FILES, ("unreadable", None)),
        **dict.fromkeys(missing_table_files, ("no_table", None)),
        "good": ("ok", 300),
        "bare": ("empty", 0),
    }
    scan_df = scan_files(files_df)
    assert index_by_filename(
        scanned_rows(scan_df).groupBy("db_path").count(), "count"
    ) == {"good": 300}
    assert (
        index_by_filename(skipped_files(scan_df), "problem").keys()
        == CORRUPT_FILES.keys() | missing_table_files.keys()
    )


def test_scan_casts_values_to_strings_and_requires_numeric_status(files_of):
    values = {" a ": " a ", 7: "7", 1.0: "1.0", None: None}
    values |= {1e-7: "0.0000001", 1e22: f"1{'0' * 22}.0"}
    rows = [{"token_value": value, "token_status": 12} for value in values]
    rows += [
        {"token_value": "dropped", "token_status": status}
        for status in ("1", 4, 0.5, None)
    ]
    scan_df = scan_files(
        files_of({"a b?#": build_token_database(rows, ("token_status", "token_value"))})
    )
    expected = {
        row_id: (text, "c not found")
        for row_id, text in enumerate(values.values(), start=1)
    }
    assert (
        index_by_key(scanned_rows(scan_df), "row_id", "token_value", "did") == expected
    )


def test_scan_supports_shadowed_rowid_missing_rowid_and_utf16(files_of):
    scripts = {
        "hidden_rowid": "CREATE TABLE TokensTable (rowid DEFAULT 'x', token_id)",
        "no_rowid": "CREATE TABLE TokensTable (token_id PRIMARY KEY) WITHOUT ROWID",
        "utf16": "PRAGMA encoding = 'UTF-16'; CREATE TABLE TokensTable (token_id)",
    }
    insert_sql = "; INSERT INTO TokensTable (token_id) VALUES ('é')"
    scan_df = scan_files(
        files_of({name: database(ddl + insert_sql) for name, ddl in scripts.items()})
    )
    assert index_by_filename(scan_df, "row_id", "token_id") == dict.fromkeys(
        scripts, (1, "é")
    )


def test_range_scan_returns_each_row_once(files_of):
    scan_df = scan_files(files_of({"large": LARGE_TOKEN_DATABASE}), rows_per_range=30)
    assert sorted(index_by_key(scanned_rows(scan_df), "row_id", "token_id")) == list(
        range(1, 301)
    )


def test_scan_reads_wal_databases_without_modifying_them(spark, tmp_path):
    path = tmp_path / "ledger.db"
    mounted_df = spark.createDataFrame(pa.table({"db_path": [str(path)]}))
    with closing(sqlite3.connect(path)) as connection:
        connection.executescript(
            "PRAGMA journal_mode = WAL; CREATE TABLE TokensTable (token_id);"
            "INSERT INTO TokensTable VALUES ('t')"
        )
        assert index_by_key(scan_files(mounted_df), "row_id", "token_id") == {1: "t"}
    image = path.read_bytes()
    for files_df in (
        mounted_df,
        create_dataframe(spark, DB_IMAGES, [{"db_path": "x", "file_bytes": image}]),
    ):
        assert index_by_key(scan_files(files_df), "row_id", "token_id") == {1: "t"}
    assert list(tmp_path.iterdir()) == [path] and path.read_bytes() == image


def read_sqlite_tables(image: bytes) -> dict[str, tuple[list[str], list[dict]]] | None:
    """Read each table's columns and rows with sqlite3, or return None for a corrupt image."""
    with closing(sqlite3.connect(":memory:")) as connection, suppress(
        sqlite3.DatabaseError
    ):
        if image:
            connection.deserialize(image)
        tables = {}
        for (name,) in connection.execute("SELECT name FROM sqlite_master").fetchall():
            cursor = connection.execute(f"SELECT rowid AS row_id, * FROM {name}")
            columns = [column[0] for column in cursor.description]
            tables[name] = columns, [dict(zip(columns, row)) for row in cursor]
        return None if len(image) % 512 else tables
    return None


def run_reference_scan(data_dir: str) -> list[dict]:
    def to_string(value):
        return None if value is None else str(value)

    return [
        {"db_path": file["db_path"], "row_id": row["row_id"]}
        | {name: to_string(row.get(name, "c not found")) for name in TOKEN_COLUMNS}
        for file in read_stored_rows(data_dir, DB_IMAGES)
        for row in (read_sqlite_tables(file["file_bytes"]) or {}).get(
            "TokensTable", ([], [])
        )[1]
        if row.get("token_status", 0) in SYNCED_STATUSES
    ]


def test_scan_and_probe_match_reference_on_snapshot(spark, any_snapshot):
    expected_probes, expected_fungible_rows = [], []
    for file in read_stored_rows(any_snapshot, DB_IMAGES):
        tables, file_key = read_sqlite_tables(file["file_bytes"]), {
            "db_path": file["db_path"]
        }
        probe = file_key | dict.fromkeys(
            ["missing_columns", "token_rows", "fungible_ids"]
        )
        probe["verdict"] = "unreadable" if tables is None else "no_table"
        if "TokensTable" in (tables or {}):
            columns, rows = tables["TokensTable"]
            probe["missing_columns"] = [
                name for name in TOKEN_COLUMNS if name not in columns
            ]
            probe |= {"verdict": "ok" if rows else "empty", "token_rows": len(rows)}
        if "FTTokenTable" in (tables or {}):
            _, rows = tables["FTTokenTable"]
            probe["fungible_ids"] = sum(row["token_id"] is not None for row in rows)
            expected_fungible_rows += [file_key | row for row in rows]
        expected_probes.append(probe)
    assert_same_rows(nodes.probe_database_files(spark, any_snapshot), expected_probes)
    assert_same_rows(
        nodes.scan_fungible_ids(spark, any_snapshot), expected_fungible_rows
    )
    skip_reasons = index_by_key(
        nodes.skipped_id_files(spark, any_snapshot), "db_path", "problem"
    )
    assert set(skip_reasons) == {
        probe["db_path"] for probe in expected_probes if probe["fungible_ids"] is None
    }
    assert all(skip_reasons.values())
    assert_same_rows(
        nodes.scan_database_files(spark, any_snapshot), run_reference_scan(any_snapshot)
    )
