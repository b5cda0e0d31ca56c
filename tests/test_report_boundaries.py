"""Boundary tests for reports, using manually calculated expected values."""

from tallyfleet.logs.monitor import daily_status
from tallyfleet.operators.sessions import with_rates
from tallyfleet.reports import audits, batches, sessions
from tallyfleet.schemas import (
    BATCH_RESULTS,
    FS_ENTRIES,
    LOG_LINES,
    NODE_TOKENS,
    SYNC_SESSIONS,
    TOKEN_COLUMNS,
    TOKEN_INFO,
    TOKEN_RECORDS,
)
from tests.helpers import NOW, at, index_by_key, create_dataframe, rows_of


def create_df_from_tuples(spark, table, columns: str, *rows: tuple, **defaults):
    return create_dataframe(
        spark, table, [defaults | dict(zip(columns.split(), row)) for row in rows]
    )


def test_session_rate_counts_second_boundaries_and_truncates(spark):
    sessions_df = create_df_from_tuples(
        spark,
        SYNC_SESSIONS,
        "session_id start_time end_time total_records_processed total_ipfs_success",
        ("one tick", at(0.9), at(1.1), 8, 2),
        ("no tick", at(0.1), at(0.9), 8, None),
        ("backwards", at(2), at(0), 7, 7),
        ("idle", at(0), at(4), 0, 0),
        ("open", at(0), None, 5, 10),
    )
    columns = ("session_id", "records_per_second", "ipfs_success_rate")
    assert index_by_key(sessions.session_performance(sessions_df), *columns) == {
        "one tick": (8, 25.0),
        "no tick": (None, None),
        "backwards": (-3, 100.0),
        "idle": (0, None),
        "open": (None, 200.0),
    }
    assert index_by_key(with_rates(sessions_df), *columns) == {
        "one tick": (8.0, 25.0),
        "no tick": (8.0, 0.0),
        "backwards": (7.0, 100.0),
        "idle": (0.0, 0.0),
        "open": (5.0, 200.0),
    }


def test_running_sessions_handles_current_future_and_null_start_times(spark):
    sessions_df = create_df_from_tuples(
        spark,
        SYNC_SESSIONS,
        "session_id start_time status",
        ("earlier", at(-2.5), "RUNNING"),
        ("now", at(0.5), "RUNNING"),
        ("later", at(4), "RUNNING"),
        ("never", None, "RUNNING"),
        ("lower case", at(-1), "running"),
        total_records_processed=10,
    )
    running_df = sessions.running_sessions(sessions_df, NOW)
    assert index_by_key(
        running_df, "session_id", "running_seconds", "current_rate"
    ) == {
        "earlier": (3, 3),
        "now": (0, None),
        "later": (-4, -2),
        "never": (None, None),
    }


def test_progress_skips_failed_missing_and_duplicate_batches(spark):
    batch_results_df = create_df_from_tuples(
        spark,
        BATCH_RESULTS,
        "batch_no started_at finished_at token_count insert_errors",
        (1, at(0), at(30), 600, 1),
        (2, at(30), at(40), 1000, 0),
        (2, at(30), at(40), 1000, 0),
        (4, at(50), at(50), 500, 0),
        session_id="s",
        db_path="/d",
        total_batches=5,
    )
    columns = ("batch_no", "processed_rows", "progress_pct", "avg_rate", "eta_minutes")
    assert index_by_key(batches.batch_progress(batch_results_df), *columns) == {
        1: (0, 20.0, 20.0, 2.0),
        2: (1000, 40.0, 25.0, 0.5),
        4: (1500, 80.0, 30.0, 0.0),
    }


def test_run_succeeds_at_exactly_80_percent_of_planned_batches(spark):
    planned_batches = {"/just": 5, "/short": 6, "/unplanned": 0}
    rows = [
        (*plan, batch_no)
        for plan in planned_batches.items()
        for batch_no in (1, 2, 3, 4, 4)
    ]
    defaults = {
        "session_id": "s",
        "insert_errors": 0,
        "token_count": 10,
        "fetched_count": 7,
    }
    batch_results_df = create_df_from_tuples(
        spark, BATCH_RESULTS, "db_path total_batches batch_no", *rows, **defaults
    )
    assert index_by_key(
        batches.source_run_summary(batch_results_df),
        "db_path",
        "succeeded",
        "ipfs_failed",
    ) == {
        "/just": (True, 12),
        "/short": (False, 12),
        "/unplanned": (False, 12),
    }


def test_reconciliation_assigns_one_status_per_key_by_latest_timestamps(spark):
    path = "/m/n/Ledger/ledger.db"
    now = "2025-03-31 09:30:00"
    fs_entry = {
        "entry_path": path,
        "entry_kind": "file",
        "token_columns": TOKEN_COLUMNS,
    }
    source_rows = [
        (token_id, now)
        for token_id in ("missing", "undated", "behind", "ahead", "equal", None)
    ]
    source_df = create_df_from_tuples(
        spark,
        NODE_TOKENS,
        "token_id updated_at",
        *source_rows,
        db_path=path,
        token_status=0,
    )
    central_df = create_df_from_tuples(
        spark,
        TOKEN_RECORDS,
        "token_id updated_at",
        *[
            ("extra", NOW),
            ("undated", None),
            ("behind", at(-1e-6)),
            ("ahead", at(1e-6)),
        ],
        *[("equal", NOW), ("equal", at(-5)), ("equal", None), ("c not found", NOW)],
        source_ip="ip",
        node_name="n",
    )
    fs_entries_df = create_dataframe(
        spark, FS_ENTRIES, [fs_entry | {"source_ip": "ip"}]
    )
    (node_summary,) = rows_of(
        audits.reconcile_sources(fs_entries_df, source_df, central_df)
    )
    assert [
        node_summary[f"{status}_keys"] for status in audits.RECONCILIATION_STATUSES
    ] == [1] * 6


def test_catalogue_compares_numbers_by_value_and_names_exactly(spark):
    entry = {"token_name": "COIN", "token_number": 7, "creator_did": "me"}
    catalogue_df = create_df_from_tuples(
        spark, TOKEN_INFO, "token_id", *zip("abc"), **entry
    )
    records_df = create_df_from_tuples(
        spark,
        TOKEN_RECORDS,
        "token_id ipfs_data ipfs_fetched",
        *[
            ("a", " COIN\t+007\u2003me\n", True),
            ("a", "other", False),
            ("c", "COIN 7 me", None),
        ],
        *[("b", "COIN 7 me", True), ("b", "coin 7 me", True), ("b", None, True)],
    )
    columns = ("token_id", "fetched_copies", "agreeing_copies", "verdict")
    assert index_by_key(
        audits.reconcile_catalogue(catalogue_df, records_df), *columns
    ) == {
        "a": (1, 1, "agrees"),
        "b": (3, 1, "differs"),
        "c": (0, 0, "unseen"),
    }


def test_token_holders_requires_multiple_node_names_or_conflicting_fetched_content(
    spark,
):
    records_df = create_df_from_tuples(
        spark,
        TOKEN_RECORDS,
        "token_id source_ip node_name ipfs_data ipfs_fetched",
        *[("namesakes", "1", "n", "x", True), ("namesakes", "2", "n", "y", False)],
        *[("shared", "3", "n", None, True), ("shared", "4", "m", "", True)],
        *[("disputed", "5", "n", "x", True), ("disputed", "5", "n", "x", None)],
        ("disputed", "6", "n", "X", True),
    )
    columns = (
        "source_ip",
        "record_count",
        "fetched_count",
        "node_count",
        "is_mismatch",
    )
    assert index_by_key(audits.token_holders(records_df), *columns) == {
        "3": (1, 1, 2, False),
        "4": (1, 1, 2, False),
        "5": (2, 1, 1, True),
        "6": (1, 1, 1, True),
    }


def test_daily_status_uses_highest_numbered_progress_line_even_without_rate(spark):
    main_log = "/m/sync_main_20250331.log"
    error_log = "/m/sync_errors_20250331.log"
    lines_df = create_df_from_tuples(
        spark,
        LOG_LINES,
        "log_path line_no line_text",
        (main_log, 2, "2025-03-31 09:30:00 - INFO - A:B [c] - Started sync session"),
        (main_log, 9, "Progress: 90% | Rate: 2.5/sec"),
        (main_log, 10, "Progress: 10% | Rate: unknown"),
        (main_log, 11, "Database a processing completed"),
        (main_log, 12, "processing completed for Database b"),
        *[
            (error_log, 1, "ERROR"),
            (error_log, 2, ""),
            ("/other/sync_errors_20250331.log", 1, "ERROR"),
        ],
        source_ip="ip",
    )
    assert rows_of(daily_status(lines_df)) == [
        {
            "log_path": main_log,
            "latest_progress": "Progress: 10% | Rate: unknown",
            "session_started": NOW,
            "latest_rate": None,
            "databases_completed": 1,
            "error_lines": 2,
        }
    ]
