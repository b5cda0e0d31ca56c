import json
import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tallyfleet.operators.catalogue import ISSUER_STORE
from tallyfleet.plans import bookkeeping, maintenance, retention
from tallyfleet.plans.catalogue import sync_catalogue
from tallyfleet.plans.checks import JobError, NotConfirmedError
from tallyfleet.plans.content import ContentProvider, refetch_content
from tallyfleet.queries.snapshot import load_recorded_content
from tallyfleet.schemas import (
    BATCH_RESULTS,
    FETCH_ATTEMPTS,
    FT_TOKENS,
    SESSIONS,
    SOURCE_STATE,
    TOKEN_INFO,
    TOKEN_RECORDS,
    Table,
)
from tallyfleet.sources.tables import read_table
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
)


def test_cleanup_deduplicates_records_and_writes_reports(
    odd_snapshot, odd_warehouse, tmp_path
):
    maintenance.clean_up(odd_warehouse)
    deduplicated_rows = run_named_query(odd_snapshot, "dedup_keep_latest")
    assert_same_rows(odd_warehouse.read(TOKEN_RECORDS), deduplicated_rows)
    assert odd_warehouse.read(SOURCE_STATE).isEmpty()
    duplicate_groups = run_named_query(odd_snapshot, "duplicate_key_groups")
    assert_same_rows(read_report_rows(tmp_path, "duplicate_keys"), duplicate_groups)
    assert sum(
        node["record_count"] for node in read_report_rows(tmp_path, "nodes")
    ) == len(deduplicated_rows)
    before, after = rows_of(maintenance.clean_up(odd_warehouse).drop("stage"))
    assert before == after


def test_cleanup_does_not_commit_when_validation_fails(odd_warehouse, monkeypatch):
    monkeypatch.setattr(maintenance, "keep_latest", lambda df: df)
    initial_version = odd_warehouse.version
    with pytest.raises(JobError, match="still repeated"):
        maintenance.clean_up(odd_warehouse)
    odd_warehouse.refresh()
    assert odd_warehouse.version == initial_version


@pytest.mark.parametrize("job", [maintenance.purge_lock_errors, maintenance.clear_all])
def test_delete_requires_confirmation_and_reports_deleted_count(odd_warehouse, job):
    initial_count = odd_warehouse.read(TOKEN_RECORDS).count()
    with pytest.raises(NotConfirmedError, match=r"\d+ records"):
        job(odd_warehouse, confirmed=False)
    assert odd_warehouse.read(TOKEN_RECORDS).count() == initial_count
    deleted_count = job(odd_warehouse, confirmed=True)["deleted"]
    assert (
        0 < deleted_count == initial_count - odd_warehouse.read(TOKEN_RECORDS).count()
    )
    assert job(odd_warehouse, confirmed=True)["deleted"] == 0
    assert odd_warehouse.stored_columns(TOKEN_RECORDS) == TOKEN_RECORDS.columns


def test_refetch_is_idempotent(spark, odd_snapshot, odd_warehouse):
    provider = load_recorded_content(spark, odd_snapshot)
    assert not refetch_content(odd_warehouse, provider).isEmpty()
    assert refetch_content(odd_warehouse, provider).isEmpty()


def test_close_open_sessions_stores_errors_and_preserves_other_sessions(
    spark, odd_snapshot, odd_warehouse
):
    bookkeeping.close_open_sessions(
        odd_warehouse, read_table(spark, odd_snapshot, BATCH_RESULTS)
    )
    closed_sessions = {
        row["session_id"]: row
        for row in run_named_query(odd_snapshot, "close_open_sessions")
    }
    written_sessions = {
        row["session_id"]: row for row in rows_of(odd_warehouse.read(SESSIONS))
    }
    for expected in read_stored_rows(odd_snapshot, SESSIONS):
        actual = written_sessions.pop(expected["session_id"])
        if updates := closed_sessions.get(expected["session_id"]):
            summary = actual["error_summary"]
            messages = summary and [error["message"] for error in json.loads(summary)]
            assert messages == (updates.pop("last_errors") or None)
            expected |= updates | {"error_summary": summary}
        assert actual == expected
    assert closed_sessions and not written_sessions


def test_catalogue_sync_migrates_schema_and_accounts_for_every_id(
    spark, warehouse, tmp_path
):
    old_types = TOKEN_INFO.types_of(["token_id", "token_name"])
    old_table = Table(TOKEN_INFO.name, old_types, TOKEN_INFO.key)
    overwrite_table(warehouse, old_table, [{"token_id": "old", "token_name": "KEPT"}])
    ids_df = create_dataframe(
        spark,
        FT_TOKENS,
        [{"token_id": token_id} for token_id in ("good", "good", "bad", None)],
    )
    base_attempt = {"ipfs_path": ISSUER_STORE, "attempt_no": 1, "exit_code": 0}
    responses = {"good": "COIN 1 me", "bad": "COIN one me"}
    attempts = [
        base_attempt | {"token_id": token_id, "stdout_text": text}
        for token_id, text in responses.items()
    ]

    metrics = sync_catalogue(
        warehouse,
        ids_df,
        ContentProvider(create_dataframe(spark, FETCH_ATTEMPTS, attempts)),
        NOW,
    )

    assert metrics == {"total_ids": 4, "succeeded": 2, "failed": 2}
    entries_df = warehouse.read(TOKEN_INFO).filter(F.col("last_updated") == NOW)
    assert index_by_key(entries_df, "token_id", "token_name") == {
        "old": "KEPT",
        "good": "COIN",
    }
    skipped = {
        row["token_id"]: row["outcome"]
        for row in read_report_rows(tmp_path, "skipped_ids")
    }
    assert skipped == {"bad": "bad_number", None: "fetch_failed"}


def test_incremental_archiving_after_crash_matches_single_run(
    warehouse, monkeypatch, capsys
):
    age_days_by_id = {1: None, 2: 0, 3: 7, 4: 7.000001, 5: 7.5, 6: 9, 7: 30}
    sync_times = {
        record_id: age if age is None else at(-86_400 * age)
        for record_id, age in age_days_by_id.items()
    }
    overwrite_table(
        warehouse,
        TOKEN_RECORDS,
        [
            {"id": record_id, "synced_at": synced_at}
            for record_id, synced_at in sync_times.items()
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(retention, "keep_only", Mock(side_effect=OSError))
        retention.archive_old_records(warehouse, NOW)
    archived_counts = [
        retention.archive_old_records(warehouse, NOW, days)["archived"]
        for days in (8, 7, 7)
    ]

    archive_df = warehouse.read(retention.ARCHIVED_RECORDS)
    archive_days = {
        record_id: day.day
        for record_id, day in index_by_key(archive_df, "id", "archive_day").items()
    }
    assert (archived_counts, archive_days) == ([2, 2, 0], {4: 24, 5: 23, 6: 22, 7: 1})
    assert sorted(index_by_key(warehouse.read(TOKEN_RECORDS), "id", "did")) == [1, 2, 3]
    archive_df.filter("archive_day = '2025-03-23'").explain("formatted")
    assert re.search(
        r"PartitionFilters: .*archive_day.* = 2025-03-23", capsys.readouterr().out
    )


def test_restoring_partition_avoids_duplicate_keys_and_preserves_other_folders(
    warehouse,
):
    token_and_age_by_id = {
        1: ("a", 0),
        2: ("a", 9),
        3: ("b", 9),
        4: ("b", 9.1),
        5: (None, 9),
        6: (None, 9),
    }
    token_and_age_by_id |= {7: ("c", 8), 8: ("d", 30), 9: (None, 0)}
    node = {"source_ip": "ip", "node_name": "node"}
    records = [
        node | {"id": record_id, "token_id": token, "synced_at": at(-86_400 * age)}
        for record_id, (token, age) in token_and_age_by_id.items()
    ]
    original_rows = rows_of(overwrite_table(warehouse, TOKEN_RECORDS, records))
    archive_day = at(-86_400 * 9).date()
    assert retention.restore_archived_records(warehouse, archive_day) == {
        "restored": 0,
        "superseded": 0,
    }
    for retention_days in (20, 7):
        retention.archive_old_records(warehouse, NOW, retention_days)
    oldest_folder = warehouse.folders(retention.ARCHIVED_RECORDS)[0]

    assert retention.restore_archived_records(warehouse, archive_day) == {
        "restored": 3,
        "superseded": 2,
    }
    assert retention.restore_archived_records(warehouse, archive_day) == {
        "restored": 0,
        "superseded": 2,
    }

    records_df, archive_df = map(
        warehouse.read, (TOKEN_RECORDS, retention.ARCHIVED_RECORDS)
    )
    assert sorted(index_by_key(records_df, "id", "did")) == [1, 3, 5, 6, 9]
    assert_same_rows(
        records_df.unionByName(archive_df.drop("archive_day")), original_rows
    )
    assert oldest_folder in warehouse.folders(retention.ARCHIVED_RECORDS)
