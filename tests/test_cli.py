"""End-to-end tests for the CLI commands."""

import json
import os
import signal
import threading
from pathlib import Path
from unittest.mock import Mock

import pytest

from tallyfleet.cli import main
from tallyfleet.cli.arguments import build_parser
from tallyfleet.cli.context import Context
from tallyfleet.cli.registry import REPORTS, STREAMS
from tallyfleet.schemas import (
    FETCH_ATTEMPTS,
    FS_ENTRIES,
    NODE_TOKENS,
    SESSIONS,
    SOURCE_STATE,
    TOKEN_INFO,
    TOKEN_RECORDS,
)
from tallyfleet.sources import file_tree
from tests.helpers import (
    NOW,
    assert_same_rows,
    index_by_key,
    read_report_rows,
    run_named_query,
    read_stored_rows,
    write_table,
)
from tests.sqlite_builder import build_token_database

# A fake IPFS executable that reads content from plain files named by token ID.
FAKE_IPFS_SCRIPT = """#!/bin/sh
cat "$IPFS_PATH/blocks/$3" 2>/dev/null || { echo absent >&2; exit 1; }
"""


@pytest.fixture
def run(warehouse):
    def run_command(*args) -> int:
        common_args = ["--warehouse", warehouse.root.path, "--as-of", NOW.isoformat()]
        try:
            return main([*map(str, args), *common_args])
        finally:
            warehouse.refresh()

    return run_command


def write_file(path: Path, content: bytes | str) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return path


def make_token(token_id: str, updated_at: int = 1, did: str = "first") -> dict:
    return {
        "token_id": token_id,
        "updated_at": updated_at,
        "did": did,
        "token_status": 0,
    }


@pytest.fixture
def fleet(tmp_path) -> Path:
    root = tmp_path / "fleet"
    write_file(
        root / "m1/deep/down/n1/Ledger/ledger.db",
        build_token_database([make_token("a"), make_token("b")]),
    )
    write_file(root / "m1/deep/.ipfs/blocks/a", "COIN 1 me\n")
    write_file(root / "m1/usr/bin/ipfs", FAKE_IPFS_SCRIPT).chmod(0o755)
    write_file(
        root / "m2/.hidden/n2/Ledger/ledger.db",
        build_token_database([make_token("c")], fungible=["a", "b"]),
    )
    write_file(root / "m2/n3/Ledger/ledger.db", "damaged on purpose")
    write_file(root / os.fsdecode(b"m2/\xff"), "a name that is not UTF-8")
    (root / "m2/loop").symlink_to(root)
    return root


def test_sync_reads_mounted_directory_and_live_stores(run, warehouse, fleet, tmp_path):
    def read_records(*columns):
        return index_by_key(warehouse.read(TOKEN_RECORDS), "token_id", *columns)

    assert run("sync", "--root", fleet, "--node-programs") == 0
    assert read_records("source_ip", "node_name", "ipfs_data", "ipfs_error") == {
        "a": ("m1", "n1", "COIN 1 me", None),
        "b": ("m1", "n1", None, "absent"),
        "c": ("m2", "n2", None, "No IPFS path found"),
    }
    (failed_source,) = read_report_rows(tmp_path / "warehouse", "failed_sources")
    assert failed_source["problem"] == "file is not a database"
    assert warehouse.read(SOURCE_STATE).count() == 2

    modified_db = write_file(
        fleet / "m2/.hidden/n2/Ledger/ledger.db",
        build_token_database([make_token("c", 2, "next")]),
    )
    os.utime(modified_db, (0, modified_db.stat().st_mtime + 1))
    write_file(fleet / "m1/deep/.ipfs/blocks/b", "COIN 2 me")
    assert (
        run(
            "sync", "--root", fleet, "--program", fleet / "m1/usr/bin/ipfs", "--refetch"
        )
        == 0
    )
    assert read_records("did", "ipfs_data") == {
        "a": ("first", "COIN 1 me"),
        "b": ("first", "COIN 2 me"),
        "c": ("next", None),
    }

    full_refresh_args = [
        "sync",
        "--root",
        fleet / "m2",
        "--source-ip",
        "::1",
        "--clear",
        "--metadata-only",
    ]
    assert run(*full_refresh_args) == 1 and len(read_records("did")) == 3
    assert run(*full_refresh_args, "--yes") == 0
    assert read_records("source_ip", "token_status") == {"c": ("::1", "essential_only")}


def test_unlistable_paths_are_reported_as_failed_sources(
    run, warehouse, fleet, tmp_path
):
    write_file(
        fleet / os.fsdecode(b"m3/n\xff/Ledger/ledger.db"),
        build_token_database([make_token("hidden")]),
    )
    (fleet / "m3/n4/Ledger").mkdir(parents=True)
    (fleet / "m3/n4/Ledger/ledger.db").symlink_to(fleet / "unmounted")
    assert (
        run("sync", "--root", fleet / "m3", "--source-ip", "ip", "--node-programs") == 0
    )
    failed_sources = read_report_rows(tmp_path / "warehouse", "failed_sources")
    assert {
        row["db_path"].removeprefix(f"{fleet}/m3/"): row["problem"]
        for row in failed_sources
    } == {
        "n\\xff": "cannot be listed: The name is not UTF-8",
        "n4/Ledger/ledger.db": "cannot be listed: No such file or directory",
    }
    assert len(json.loads(warehouse.read(SESSIONS).first().error_summary)) == 2


def test_unreadable_directory_is_listed_with_permission_error(monkeypatch):
    monkeypatch.setattr(
        os, "scandir", Mock(side_effect=PermissionError(13, "Permission denied"))
    )
    ((path, kind, *_, error),) = file_tree._list_folders([{"entry_path": "/fleet/m"}])
    assert (path, kind, error) == ("/fleet/m", "unreadable", "Permission denied")


def test_missing_content_is_fetched_and_recorded(run, warehouse, fleet):
    assert run("fetch-missing", "--root", fleet) == 1
    assert (
        run(
            "fetch-missing",
            "--root",
            fleet / "m1",
            "--source-ip",
            "ip",
            "--node-programs",
        )
        == 0
    )
    assert index_by_key(warehouse.read(FETCH_ATTEMPTS), "token_id", "exit_code") == {
        "a": 0,
        "b": 1,
    }


def test_catalogue_reads_database_file_and_live_store(run, warehouse, fleet):
    store_args = [
        "--store",
        fleet / "m1/deep/.ipfs",
        "--program",
        fleet / "m1/usr/bin/ipfs",
    ]
    assert (
        run("catalogue", "--database", fleet / "m2/n3/Ledger/ledger.db", *store_args)
        == 1
    )
    assert (
        run(
            "catalogue",
            "--database",
            fleet / "m2/.hidden/n2/Ledger/ledger.db",
            *store_args,
        )
        == 0
    )
    assert index_by_key(warehouse.read(TOKEN_INFO), "token_id", "token_number") == {
        "a": 1
    }


def test_maintenance_commands_run_in_sequence(run, warehouse, odd_snapshot, tmp_path):
    data_args = ["--data", odd_snapshot]
    assert run("init", *data_args) == 0
    assert run("sync", "--data", tmp_path / "mistyped", "--clear", "--yes") == 1
    assert run("cleanup") == run("purge-locks") == run("restart", *data_args) == 1
    assert run("retry-locks", *data_args) == 1
    for command in (
        ["load", "--policy", "append", *data_args],
        ["save-state", *data_args],
        ["close-sessions", *data_args],
        ["export-sessions", "--out", tmp_path / "sessions"],
        ["restart", "--yes", *data_args],
        ["complete-metadata", *data_args],
        ["retry-fetches", *data_args],
        ["archive", "--days", 1.5],
        ["restore", "2025-03-29"],
        ["purge-locks", "--yes"],
        ["cleanup", "--yes"],
        ["compact"],
        ["report", "duplicate_summary", "--json", tmp_path / "duplicates"],
        [
            "sql",
            "SELECT count(*) AS n FROM rejected_records",
            "--json",
            tmp_path / "answer",
        ],
    ):
        assert run(*command) == 0
    (summary,) = read_report_rows(tmp_path, "duplicates")
    assert summary["total_rows"] > 0 and summary["excess_rows"] == 0
    rejected_count = sum(
        not row["appended"]
        for row in run_named_query(odd_snapshot, "append_with_rejects")
    )
    assert read_report_rows(tmp_path, "answer") == [{"n": rejected_count}]
    assert all(len(layers) == 1 for layers in warehouse.layers.values())


def test_export_import_round_trips_arrays_as_strings(
    run, warehouse, odd_snapshot, tmp_path
):
    settings_path = write_file(
        tmp_path / "settings.json", json.dumps({"path": str(tmp_path / "copy")})
    )
    connector_args = ["--format", "orc", "--settings", str(settings_path)]
    source_args = ["--warehouse", str(tmp_path / "origin")]
    assert main(["init", "--data", odd_snapshot, *source_args]) == 0
    assert main(["export-table", "token_records", *connector_args, *source_args]) == 0
    exported_df = warehouse.spark.read.orc(str(tmp_path / "copy"))
    assert ("validation_errors", "string") in exported_df.dtypes

    assert run("import-table", "token_records", *connector_args) == 0
    assert_same_rows(
        warehouse.read(TOKEN_RECORDS), read_stored_rows(odd_snapshot, TOKEN_RECORDS)
    )
    assert run("import-table", "token_records", *connector_args) == 1
    assert run(
        "import-table", "token_info", *connector_args
    ) == 1 and not warehouse.has(TOKEN_INFO)


def test_logs_and_monitor_analyse_text_log_directory(run, tmp_path):
    format_line = "2025-03-31 0{}:00:00 - {} - SQL:INSERT [ab12] - {}\n".format
    progress_line = format_line(
        8, "INFO", "Progress: 5% | Records: 1,500 | Rate: 2.5/sec"
    )
    write_file(tmp_path / "logs/sync_main_20250331.log", progress_line)
    error_log = (
        format_line(1, "ERROR", "early")
        + format_line(9, "ERROR", "timeout")
        + "Stack Trace:\n  frame\n"
    )
    write_file(tmp_path / "logs/sync_errors_20250331.log", error_log)
    log_args = [
        "--logs-dir",
        tmp_path / "logs",
        "--source-ip",
        "ip",
        "--out",
        tmp_path / "out",
    ]

    assert run("logs", *log_args, "--export-csv", tmp_path / "rates") == 0
    assert (
        run(
            "logs",
            *log_args,
            "--errors-only",
            "--hours",
            2,
            "--pattern",
            "sync_errors_*",
        )
        == 0
    )
    assert run("monitor", *log_args) == 0

    (machine,) = read_report_rows(tmp_path, "machines")
    assert (
        machine.items()
        >= {"source_ip": "ip", "max_records": 1500, "total_errors": 2}.items()
    )
    (rates_csv,) = (tmp_path / "rates").glob("*.csv")
    assert rates_csv.read_text().splitlines() == [
        "source_ip,hour_label,avg_rate,min_rate,max_rate,samples",
        "ip,2025-03-31 08:00,2.5,2.5,2.5,1",
    ]
    (error,) = read_report_rows(tmp_path, "timeline")
    assert (error["line_no"], error["stack_trace"]) == (2, "Stack Trace:\n  frame")
    assert len(read_report_rows(tmp_path, "counts")) == 3
    assert [
        status["error_lines"] for status in read_report_rows(tmp_path, "status")
    ] == [4]


def test_shipped_logs_are_ingested_once_and_searchable(run, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    for day in ("20250330", "20250331"):
        lines = (f"line {number} of {day}" for number in range(1, 101))
        write_file(tmp_path / f"shipped/sync_ipfs_{day}.log", "\n".join(lines))
        assert run("collect-logs", tmp_path / "shipped") == 0
    search_args = ["--kind", "ipfs", "--context", 1, "--json", tmp_path / "found"]
    assert run("search", "line 77 ", *search_args) == 0
    line_numbers = sorted(
        line["line_no"] for line in read_report_rows(tmp_path, "found")
    )
    assert line_numbers == [76, 76, 77, 77, 78, 78]


def test_sigterm_during_spark_job_marks_sessions_interrupted(
    run, warehouse, odd_snapshot, monkeypatch
):
    def run_long_job_with_sigterm(*args):
        main_thread_id = threading.main_thread().ident
        threading.Timer(
            1, signal.pthread_kill, (main_thread_id, signal.SIGTERM)
        ).start()
        warehouse.spark.range(10**11).selectExpr("max(hash(id))").first()

    monkeypatch.setattr("tallyfleet.plans.sync.merge_newest", run_long_job_with_sigterm)
    assert run("sync", "--data", odd_snapshot) == 130
    assert set(
        index_by_key(warehouse.read(SESSIONS), "session_id", "status").values()
    ) == {"INTERRUPTED"}


def test_failed_sync_can_fall_back_to_metadata(run, warehouse, odd_snapshot, tmp_path):
    for table in (FS_ENTRIES, NODE_TOKENS):
        write_table(tmp_path, table, read_stored_rows(odd_snapshot, table))
    write_file(tmp_path / "fetch_attempts.parquet", "damaged on purpose")
    with pytest.raises(Exception, match="fetch_attempts"):
        run("sync", "--data", tmp_path, "--fall-back-to-metadata")
    status_counts_df = warehouse.read(TOKEN_RECORDS).groupBy("token_status").count()
    assert list(index_by_key(status_counts_df, "token_status", "count")) == [
        "essential_only"
    ]


@pytest.mark.parametrize("name", STREAMS)
def test_every_stream_starts(run, empty_snapshot, name):
    assert run("stream", name, "--data", empty_snapshot) == 0


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans_avoid_quadratic_joins_and_python_udfs(
    spark, odd_snapshot, capsys, name
):
    options = build_parser().parse_args(
        ["report", name, "--data", odd_snapshot, "--hours", "2"]
    )
    Context(spark, options).call(REPORTS[name]).explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )
