"""Test jobs that fetch from live stores: persistence, retries and unreachable-store handling."""

import uuid
from collections import Counter
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tallyfleet.operators.enrichment import resolve_attempts
from tallyfleet.operators.fetching import FetchInvocationError, Fetcher, FetchRequest
from tallyfleet.operators.retries import replay_retry_attempts, find_transient_failures
from tallyfleet.plans import preparation
from tallyfleet.plans.content import ContentProvider, retry_transient_fetches
from tallyfleet.plans.fleet import PreloadedNodes
from tallyfleet.plans.metadata_sync import sync_metadata, complete_stubs
from tallyfleet.plans.recovery import retry_lock_errors
from tallyfleet.plans.sync import sync
from tallyfleet.schemas import (
    FETCH_ATTEMPTS,
    FS_ENTRIES,
    NODE_TOKENS,
    SOURCE_STATE,
    TOKEN_COLUMNS,
    TOKEN_RECORDS,
)
from tests.helpers import NOW, at, index_by_key, create_dataframe, read_report_rows


def database_of(node: str) -> str:
    return f"/fleet/m/{node}/Ledger/ledger.db"


def build_fleet(
    spark, tokens_by_node: dict[str, str], version: int = 1
) -> PreloadedNodes:
    """Build a fleet with one store per node and one token per character of its token string."""
    entries, rows = [], []
    for node, tokens in tokens_by_node.items():
        base_entry = {
            "source_ip": "ip",
            "entry_kind": "file",
            "modified_at": at(version),
        }
        entries += [
            base_entry
            | {"entry_path": database_of(node), "token_columns": TOKEN_COLUMNS},
            base_entry | {"entry_path": f"/fleet/m/{node}/.ipfs", "entry_kind": "dir"},
            base_entry | {"entry_path": f"/fleet/m/{node}/.ipfs/config"},
        ]
        base_row = {
            "db_path": database_of(node),
            "token_status": 0,
            "updated_at": str(version),
        }
        rows += [
            base_row | {"row_id": i, "token_id": token}
            for i, token in enumerate(tokens)
        ]
    return PreloadedNodes(
        create_dataframe(spark, FS_ENTRIES, entries),
        create_dataframe(spark, NODE_TOKENS, rows),
    )


@pytest.fixture
def stores(tmp_path):
    """Return a ContentProvider factory whose fake stores record calls and fail for given tokens."""
    (tmp_path / "calls").mkdir()

    def make_provider(**errors_by_token: Exception) -> ContentProvider:
        def fetch(request, timeout_seconds):
            (tmp_path / "calls" / f"{request.token_id}.{uuid.uuid4().hex}").touch()
            if request.token_id in errors_by_token:
                raise errors_by_token[request.token_id]
            return request.token_id.upper()

        return ContentProvider(fetcher=Fetcher(fetch, backoff_seconds=0))

    return make_provider


def calls(folder: Path) -> dict:
    return Counter(call_file.stem for call_file in (folder / "calls").iterdir())


def read_values_by_token(warehouse, column: str = "ipfs_data") -> dict:
    return index_by_key(warehouse.read(TOKEN_RECORDS), "token_id", column)


def test_sync_fetches_only_new_tokens_from_changed_database(
    spark, warehouse, stores, tmp_path
):
    sync(warehouse, build_fleet(spark, {"n": "ab"}), stores(), NOW)
    sync(warehouse, build_fleet(spark, {"n": "abc"}, version=2), stores(), NOW)
    assert calls(tmp_path) == {"a": 1, "b": 1, "c": 1}
    assert read_values_by_token(warehouse) == {"a": "A", "b": "B", "c": "C"}


def test_retries_only_lock_errors_and_timeouts(spark, warehouse, stores, tmp_path):
    lock_error = OSError("repo.lock")
    errors_by_token = {
        "b": lock_error,
        "c": TimeoutError(),
        "d": KeyError(),
        "e": lock_error,
    }
    sync(warehouse, build_fleet(spark, {"n": "abcde"}), stores(**errors_by_token), NOW)
    retried_df = retry_transient_fetches(warehouse, stores(e=TimeoutError()))
    outcomes = index_by_key(
        retried_df, "token_id", "calls_made", "ipfs_error", "records_repaired"
    )
    assert outcomes == {
        "b": (1, None, 1),
        "c": (1, None, 1),
        "e": (5, "IPFS timeout", 0),
    }
    assert read_values_by_token(warehouse) == {
        "a": "A",
        "b": "B",
        "c": "C",
        "d": None,
        "e": None,
    }

    updated_fleet = build_fleet(spark, {"n": "abcde"}, version=2)
    recovered_df = retry_lock_errors(
        warehouse, updated_fleet, stores(), NOW, confirmed=True
    )
    assert index_by_key(recovered_df, "token_id", "outcome") == {"e": "fetched"}
    assert read_values_by_token(warehouse) == {
        "a": "A",
        "b": "B",
        "c": "C",
        "d": None,
        "e": "E",
    }
    assert calls(tmp_path) == {"a": 1, "b": 3 + 1, "c": 5 + 1, "d": 1, "e": 3 + 5 + 1}


def test_replayed_attempts_match_live_fetch_behavior(spark, warehouse):
    rng = Random(0)
    outcomes = [(None, "repo.lock"), (1, "repo.lock"), (0, "repo.lock"), (1, "no")]
    histories = {
        str(token): rng.choices(outcomes, [8, 8, 1, 1], k=rng.choice([1, 4, 9, 25]))
        for token in range(300)
    }
    rows = [
        {
            "ipfs_path": "/s",
            "token_id": token,
            "attempt_no": 3 * i,
            "stdout_text": "content",
        }
        | {"exit_code": exit_code, "stderr_text": error}
        for token, history in histories.items()
        for i, (exit_code, error) in enumerate(history)
    ]
    recorded_df = create_dataframe(spark, FETCH_ATTEMPTS, rows + rows[::5])
    failures_df = find_transient_failures(recorded_df)
    expected = set()
    for token, attempts_used in index_by_key(
        failures_df, "token_id", "attempts_used"
    ).items():
        responses = iter(histories[token][attempts_used:] + histories[token][-1:] * 15)

        def fetch(request, timeout_seconds, responses=responses):
            exit_code, error = next(responses)
            if exit_code != 0:
                raise TimeoutError if exit_code is None else OSError(error)

        live_attempts = Fetcher(fetch, backoff_seconds=0).attempts(
            FetchRequest("/s", token)
        )
        expected |= {
            (token, attempt_no, exit_code, count)
            for _, _, attempt_no, exit_code, *_, count, _ in live_attempts
        }
    replayed = replay_retry_attempts(failures_df, recorded_df).collect()
    assert {
        (row.token_id, row.attempt_no, row.exit_code, row.calls) for row in replayed
    } == expected

    provider = ContentProvider(recorded_df)
    retry_errors = index_by_key(
        retry_transient_fetches(warehouse, provider), "token_id", "ipfs_error"
    )
    final_errors = index_by_key(
        resolve_attempts(provider.recorded(warehouse)), "token_id", "ipfs_error"
    )
    assert (
        final_errors
        == index_by_key(resolve_attempts(recorded_df), "token_id", "ipfs_error")
        | retry_errors
    )


def test_unreachable_store_leaves_stubs_for_backfill(
    spark, warehouse, stores, tmp_path
):
    fleet = build_fleet(spark, {"good": "a", "bad": "bc"})
    result = sync(
        warehouse,
        fleet,
        stores(b=FetchInvocationError("no socket")),
        NOW,
        fall_back=True,
    )
    assert read_values_by_token(warehouse, "token_status") == dict(
        a="0", b="essential_only", c="essential_only"
    )
    state = index_by_key(warehouse.read(SOURCE_STATE), "db_path", "record_count")
    assert state == {database_of("good"): 1}
    (failed_source,) = read_report_rows(Path(result.report_folder), "failed_sources")
    assert failed_source["problem"] == "only metadata was saved: no socket"

    assert complete_stubs(warehouse, fleet, stores()).count() == 2
    assert read_values_by_token(warehouse) == {"a": "A", "b": "B", "c": "C"}
    assert calls(tmp_path) == {"a": 1, "b": 2, "c": 1}


@pytest.mark.parametrize("fallen", ["c", "abcd"])
def test_sync_isolates_and_reports_failing_sources(
    spark, warehouse, monkeypatch, fallen
):
    def inject_failure(df):
        error_expr = F.when(
            F.col("token_id").isin(*fallen), F.raise_error("made-up crash")
        )
        return df.withColumn("validation_errors", error_expr.cast("array<string>"))

    monkeypatch.setattr(preparation, "with_validation_errors", inject_failure)
    fleet = build_fleet(spark, {name: name for name in "abcd"})
    result = sync(
        warehouse, fleet, ContentProvider(), NOW, remember_empty=True, fall_back=True
    )
    expected_statuses = {
        name: "essential_only" if name in fallen else "0" for name in "abcd"
    }
    assert read_values_by_token(warehouse, "token_status") == expected_statuses
    assert warehouse.read(SOURCE_STATE).count() == 4 - len(fallen)
    failed_sources = read_report_rows(Path(result.report_folder), "failed_sources")
    assert sorted(row["db_path"] for row in failed_sources) == list(
        map(database_of, fallen)
    )
    assert all("made-up crash" in row["problem"] for row in failed_sources)


def test_healthy_sources_are_prepared_regardless_of_failure_count(monkeypatch):
    paths = list(range(160))
    failing_paths = set(paths[::2])

    # Use lists in place of DataFrames, since each bisection would trigger several Spark jobs.
    def make_batch(paths):
        batch = Mock(paths=paths)
        batch.join.return_value, batch.select.return_value = batch, paths
        return batch

    def bisect_batch(batch):
        midpoint = len(batch.paths) // 2
        return (
            [make_batch(batch.paths[:midpoint]), make_batch(batch.paths[midpoint:])]
            if midpoint
            else []
        )

    def enrich(batch, attempts):
        if failing_paths.intersection(batch.paths):
            raise RuntimeError("made-up crash")
        return preparation.PreparationResult(batch.paths, len(batch.paths))

    monkeypatch.setattr(preparation, "_halves", bisect_batch)
    monkeypatch.setattr(preparation, "_with_broken_store", lambda batch, attempts: [])
    monkeypatch.setattr(preparation, "DataFrame", Mock(union=list.__add__))
    monkeypatch.setattr(preparation, "F", Mock())
    preparer = Mock(_enrich=enrich, scratch=Mock(keep=lambda rows: rows))
    preparer.content.out_of_reach.return_value = []
    result = preparation.SourcePreparer.all_but_broken(preparer, make_batch(paths))
    assert (sorted(result.rows), sorted(result.broken)) == (paths[1::2], paths[::2])


def test_stub_backfill_is_idempotent_and_retains_unmatched_stubs(
    spark, warehouse, stores
):
    sync_metadata(warehouse, build_fleet(spark, {"n": "ab"}), NOW)
    original_ids = read_values_by_token(warehouse, "id")
    for expected_count in (1, 0):
        assert (
            complete_stubs(warehouse, build_fleet(spark, {"n": "a"}), stores()).count()
            == expected_count
        )
    assert (read_values_by_token(warehouse), read_values_by_token(warehouse, "id")) == (
        {"a": "A", "b": None},
        original_ids,
    )
