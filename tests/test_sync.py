import json
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tallyfleet.operators.discovery import find_sources, with_sync_status
from tallyfleet.plans.checks import JobError, verify_state
from tallyfleet.plans.fleet import PreloadedNodes, ReadOptions
from tallyfleet.plans.metadata_sync import sync_metadata
from tallyfleet.plans.sync import sync
from tallyfleet.queries import nodes, syncs
from tallyfleet.queries.snapshot import (
    listed_nodes,
    load_recorded_content,
    retired_nodes,
)
from tallyfleet.schemas import FS_ENTRIES, SESSIONS, SOURCE_STATE, TOKEN_RECORDS
from tallyfleet.sources.warehouse import Warehouse
from tests import row_by_row
from tests.helpers import (
    NOW,
    assert_same_rows,
    at,
    index_by_key,
    overwrite_table,
    create_dataframe,
    read_report_rows,
    rows_of,
    run_named_query,
    read_stored_rows,
    drop_columns,
    write_table,
)
from tests.odd_snapshot import EMPTY_DATABASE


@pytest.fixture
def run(spark, odd_snapshot, odd_warehouse):
    """Return a function that runs a sync from persisted tables only, as a new process would."""

    def run_sync(**options):
        warehouse = Warehouse(spark, odd_warehouse.root.path)
        fleet = listed_nodes(spark, odd_snapshot)
        content = load_recorded_content(spark, odd_snapshot)
        try:
            return sync(warehouse, fleet, content, NOW, **options)
        finally:
            odd_warehouse.refresh()

    return run_sync


def count_new_session_statuses(warehouse) -> Counter:
    warehouse.refresh()
    sessions = rows_of(warehouse.read(SESSIONS).filter(F.length("session_id") == 36))
    return Counter(session["status"] for session in sessions)


def counts(rows: list[dict]) -> tuple[int, int, int, int]:
    fetched_count = sum(row["ipfs_fetched"] for row in rows)
    invalid_count = sum(row["validation_errors"] is not None for row in rows)
    return len(rows), fetched_count, len(rows) - fetched_count, invalid_count


def test_sync_is_idempotent(run, odd_warehouse):
    assert not run().changes.isEmpty()
    first_run_records = rows_of(odd_warehouse.read(TOKEN_RECORDS))
    assert run().changes.isEmpty()
    assert_same_rows(odd_warehouse.read(TOKEN_RECORDS), first_run_records)
    assert len({record["id"] for record in first_run_records}) == len(first_run_records)


def test_failed_sources_are_reported_with_their_session(run, odd_warehouse):
    result = run()
    (failed_source,) = read_report_rows(Path(result.report_folder), "failed_sources")
    assert failed_source["db_path"] == "/fleet/e/n8/Ledger/ledger.db"
    (session,) = rows_of(
        odd_warehouse.read(SESSIONS).filter(F.col("source_ip") == "ip-e")
    )
    (error,) = json.loads(session["error_summary"])
    assert (error["type"], error["context"]) == (
        "database",
        {"db_path": failed_source["db_path"]},
    )
    assert (
        session["status"] == "COMPLETED"
        and session["end_time"] > session["start_time"] == NOW
    )


def test_sync_applies_custom_read_options(spark, odd_snapshot, warehouse):
    read_options = ReadOptions(statuses=(4,), missing_value=None)
    content = load_recorded_content(spark, odd_snapshot)
    for load_fleet in (listed_nodes, retired_nodes):
        fleet = replace(load_fleet(spark, odd_snapshot), rules=read_options)
        result = sync(warehouse, fleet, content, NOW, remember_empty=True)
        assert {record["token_status"] for record in rows_of(result.changes)} == {
            "4",
            None,
        }
    assert (
        index_by_key(warehouse.read(SOURCE_STATE), "db_path", "record_count")[
            EMPTY_DATABASE
        ]
        == 0
    )


def test_resumed_sync_saves_source_state(spark, any_snapshot):
    ingested_rows = run_named_query(any_snapshot, "stream_ingest_source_rows")
    expected_state = {
        row["db_path"]: row for row in read_stored_rows(any_snapshot, SOURCE_STATE)
    }
    for db_path in {row["db_path"] for row in ingested_rows}:
        rows = [row for row in ingested_rows if row["db_path"] == db_path]
        values = (db_path, rows[0]["db_last_modified"], NOW, *counts(rows))
        expected_state[db_path] = dict(zip(SOURCE_STATE.columns, values))
    saved_state = rows_of(syncs.sync_resume_after_stop(spark, any_snapshot))
    ignored_column = "processing_duration_seconds"
    assert_same_rows(
        drop_columns(saved_state, ignored_column),
        drop_columns(expected_state.values(), ignored_column),
    )


def test_run_report_aggregates_metrics_by_source_ip(spark, any_snapshot):
    ingested_rows = run_named_query(any_snapshot, "stream_ingest_source_rows")
    sources = run_named_query(any_snapshot, "source_files")
    plan = run_named_query(any_snapshot, "plan_changed_sources")
    pending_paths = {row["db_path"] for row in plan if row["needs_sync"]}
    expected = []
    for source_ip in {source["source_ip"] for source in sources}:
        host_sources = [
            source for source in sources if source["source_ip"] == source_ip
        ]
        failure_flags = [
            source["token_columns"] is None
            for source in host_sources
            if source["db_path"] in pending_paths
        ]
        total, fetched, unfetched, invalid = counts(
            [row for row in ingested_rows if row["source_ip"] == source_ip]
        )
        expected.append(
            {
                "source_ip": source_ip,
                "status": "COMPLETED",
                "databases_found": len(host_sources),
                "databases_processed": failure_flags.count(False),
                "databases_failed": failure_flags.count(True),
                "records_processed": total,
                "ipfs_success": fetched,
                "ipfs_failures": unfetched,
                "invalid_records": invalid,
                "ipfs_success_rate": 100 * fetched / max(total, 1),
            }
        )
    report = rows_of(syncs.sync_run_report(spark, any_snapshot))
    assert_same_rows(drop_columns(report, "session_id"), expected)
    assert len({row["session_id"] for row in report}) == len(report)


def test_full_reload_discards_existing_records(spark, any_snapshot):
    incoming_rows = sorted(
        run_named_query(any_snapshot, "all_rows_in_turn"), key=lambda row: row["turn"]
    )
    reloaded_records = rows_of(syncs.sync_reset_and_reload(spark, any_snapshot))
    expected = row_by_row.newest_wins([], incoming_rows)
    assert_same_rows(
        drop_columns(reloaded_records, "id"), drop_columns(expected, "old_id")
    )
    assert len({record["id"] for record in reloaded_records}) == len(reloaded_records)


def test_metadata_sync_is_idempotent_and_saves_no_state(
    spark, odd_snapshot, odd_warehouse
):
    fleet = listed_nodes(spark, odd_snapshot)
    state_folders = odd_warehouse.folders(SOURCE_STATE)
    metrics = sync_metadata(odd_warehouse, fleet, NOW)
    assert metrics == {
        "sources_succeeded": 12,
        "sources_failed": 1,
        "success_rate": 1200 / 13,
    }
    first_run_records = rows_of(odd_warehouse.read(TOKEN_RECORDS))
    sync_metadata(odd_warehouse, fleet, NOW)
    assert_same_rows(odd_warehouse.read(TOKEN_RECORDS), first_run_records)
    assert odd_warehouse.folders(SOURCE_STATE) == state_folders


def test_metadata_sync_can_preserve_token_status(spark, odd_snapshot, warehouse):
    sync_metadata(warehouse, retired_nodes(spark, odd_snapshot), NOW, real_status=True)
    statuses = {
        record["token_status"] for record in rows_of(warehouse.read(TOKEN_RECORDS))
    }
    assert "13" in statuses and "essential_only" not in statuses


def test_metadata_sync_fails_if_no_source_is_readable(spark, odd_snapshot, warehouse):
    fleet = listed_nodes(spark, odd_snapshot)
    unreadable_fleet = PreloadedNodes(
        fleet.fs_entries.filter(F.isnull("token_columns")), fleet.node_tokens
    )
    with pytest.raises(JobError, match="None of the 1 databases"):
        sync_metadata(warehouse, unreadable_fleet, NOW)


def test_verify_state_detects_mismatched_or_missing_state(spark, warehouse):
    overwrite_table(
        warehouse, SOURCE_STATE, [{"db_path": "/a", "last_modified": at(0.9)}]
    )
    verify_state(warehouse, warehouse.read(SOURCE_STATE))
    for db_path, seconds, expected_error in [
        ("/a", 1, "mismatch"),
        ("/b", 0, "missing"),
    ]:
        expected_df = create_dataframe(
            spark, SOURCE_STATE, [{"db_path": db_path, "last_modified": at(seconds)}]
        )
        with pytest.raises(JobError, match=expected_error):
            verify_state(warehouse, expected_df)


def test_change_detection(spark, tmp_path):
    path = "/m/n/Ledger/ledger.db"
    fs_entries = [{"entry_path": path, "entry_kind": "file", "modified_at": at(0.5)}]
    sources_df = find_sources(create_dataframe(spark, FS_ENTRIES, fs_entries))
    state_df = create_dataframe(
        spark, SOURCE_STATE, [{"db_path": path, "last_modified": at(0)}]
    )
    write_table(tmp_path, FS_ENTRIES, fs_entries)
    plans = {
        "changed": with_sync_status(sources_df, state_df),
        "current": with_sync_status(sources_df, state_df, whole_seconds=True),
        "new": nodes.plan_changed_sources(spark, str(tmp_path)),
    }
    for expected_status, plan_df in plans.items():
        assert index_by_key(plan_df, "db_path", "verdict") == {path: expected_status}
