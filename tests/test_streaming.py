"""Tests that streaming jobs produce the expected results across micro-batches and restarts."""

import os
from itertools import permutations, product
from random import Random
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyfleet.plans.feed import merge_feed
from tallyfleet.plans.records import with_old_id
from tallyfleet.queries import streams
from tallyfleet.queries.snapshot import read_tables
from tallyfleet.schemas import (
    BATCH_RESULTS,
    FETCH_ATTEMPTS,
    FS_ENTRIES,
    FT_TOKENS,
    LOG_LINES,
    NODE_TOKENS,
    PROCESSED_DBS,
    RECORD_FEED,
    RECORD_KEY,
    SYNC_SESSIONS,
    TOKEN_RECORDS,
)
from tallyfleet.sources.scratch import Scratch
from tallyfleet.sources.tables import stream_table
from tallyfleet.sources.warehouse import Warehouse
from tallyfleet.streaming import batches, feed, ingest, logs, sessions
from tallyfleet.streaming.sink import Sink
from tests import row_by_row
from tests.helpers import (
    NOW,
    create_arrow_table,
    assert_same_rows,
    at,
    index_by_key,
    create_dataframe,
    rows_of,
    run_named_query,
    read_stored_rows,
)


@pytest.fixture
def deliver(spark, odd_warehouse, tmp_path):
    """Write each list of rows to a file and run the job as if restarted, one file per batch."""

    def run(job, table, *files: list[dict], arguments=()) -> Sink:
        input_dir = tmp_path / "arrivals [1]" / f"{table.name}.parquet"
        input_dir.mkdir(parents=True, exist_ok=True)
        for rows in files:
            file_index = len(list(input_dir.iterdir()))
            pq.write_table(
                create_arrow_table(table, rows), input_dir / f"{file_index}.parquet"
            )
            os.utime(
                input_dir / f"{file_index}.parquet", (file_index + 1, file_index + 1)
            )
        sink = Sink(Warehouse(spark, odd_warehouse.root.path), "test")
        stream_df = stream_table(spark, str(input_dir.parent), table, files_per_batch=1)
        job(stream_df, sink, *arguments).awaitTermination()
        return sink

    return run


@pytest.fixture
def deliver_in_pieces(deliver, odd_snapshot):
    """Stream a table from `odd_snapshot` in three micro-batches, restarting after the first."""

    def run(job, table, *arguments) -> Sink:
        rows = read_stored_rows(odd_snapshot, table)
        Random(0).shuffle(rows)
        batch_size = len(rows) // 3
        deliver(job, table, rows[:batch_size], arguments=arguments)
        return deliver(
            job,
            table,
            rows[batch_size:-batch_size],
            rows[-batch_size:],
            arguments=arguments,
        )

    return run


def test_ingest_resolves_fetch_attempts_once_per_start(
    spark, odd_snapshot, deliver_in_pieces, monkeypatch
):
    monkeypatch.setattr(ingest, "resolve_attempts", Mock(wraps=ingest.resolve_attempts))
    tables = read_tables(spark, odd_snapshot, FS_ENTRIES, FETCH_ATTEMPTS, PROCESSED_DBS)
    sink = deliver_in_pieces(ingest.ingest_source_rows, NODE_TOKENS, *tables)
    prepared_df = sink.warehouse.read(ingest.PREPARED_ROWS)
    assert_same_rows(
        prepared_df, run_named_query(odd_snapshot, "stream_ingest_source_rows")
    )
    assert ingest.resolve_attempts.call_count == 2


def test_merge_is_independent_of_arrival_order_without_state_store(deliver, tmp_path):
    scenarios = product(product([None, at(1), at(2)], repeat=3), permutations(range(3)))
    micro_batches = [[], [], []]
    for scenario_id, (timestamps, batch_indices) in enumerate(scenarios):
        for offset, (updated_at, batch_index) in enumerate(
            zip(timestamps, batch_indices)
        ):
            key = {
                "token_id": f"fresh{scenario_id}",
                "source_ip": "ip",
                "node_name": "n",
            }
            values = {
                "feed_id": 3 * scenario_id + offset,
                "did": str(offset),
                "db_path": str(offset),
            }
            micro_batches[batch_index].append(key | values | {"updated_at": updated_at})
    warehouse = deliver(
        feed.merge_records, RECORD_FEED, *micro_batches, arguments=[NOW]
    ).warehouse
    input_rows = create_arrow_table(RECORD_FEED, sum(micro_batches, [])).to_pylist()
    expected = row_by_row.newest_wins(
        [], row_by_row.deduplicate_and_sort_feed(input_rows)
    )
    assert_same_rows(
        with_old_id(feed.read_merged_feed_records(warehouse), F.lit(False)), expected
    )
    assert not (tmp_path / "warehouse/streams/test/checkpoint/state").exists()


def test_redelivery_does_not_overwrite_update_from_another_job(spark, deliver):
    key = {"token_id": "fresh", "source_ip": "ip", "node_name": "n"}
    row = key | {"feed_id": 1, "updated_at": NOW}
    warehouse = deliver(feed.merge_records, RECORD_FEED, [row]).warehouse
    merge_feed(
        warehouse,
        create_dataframe(spark, RECORD_FEED, [row | {"updated_at": at(5)}]),
        NOW,
    )
    warehouse = deliver(feed.merge_records, RECORD_FEED, [row]).warehouse
    assert index_by_key(
        feed.read_merged_feed_records(warehouse), "token_id", "updated_at"
    ) == {"fresh": at(5)}


def assert_each_version_once(output_rows: list[dict], input_rows: list[dict]) -> None:
    def get_dedup_key(row: dict) -> tuple:
        fallback_id = row["feed_id"] if row["token_id"] is None else None
        return *(row[name] for name in RECORD_KEY), row["updated_at"], fallback_id

    assert sorted(map(get_dedup_key, output_rows), key=repr) == sorted(
        set(map(get_dedup_key, input_rows)), key=repr
    )
    deliveries = {(row["feed_id"], get_dedup_key(row)) for row in input_rows}
    assert all(
        (row["feed_id"], get_dedup_key(row)) in deliveries for row in output_rows
    )


def test_redeliveries_are_dropped_across_restarts(odd_snapshot, deliver_in_pieces):
    deduplicated_df = deliver_in_pieces(feed.drop_redeliveries, RECORD_FEED).appended()
    assert_each_version_once(
        rows_of(deduplicated_df), read_stored_rows(odd_snapshot, RECORD_FEED)
    )


def test_redeliveries_are_dropped_from_snapshot(spark, any_snapshot):
    deduplicated_df = streams.stream_drop_redeliveries(spark, any_snapshot)
    assert_each_version_once(
        rows_of(deduplicated_df), read_stored_rows(any_snapshot, RECORD_FEED)
    )


def test_hourly_rates(odd_snapshot, deliver_in_pieces):
    rates_df = deliver_in_pieces(logs.track_hourly_rates, LOG_LINES).warehouse.read(
        logs.HOURLY_RATES
    )
    assert_same_rows(rates_df, run_named_query(odd_snapshot, "stream_hourly_rates"))


def test_progress_alerts(odd_snapshot, deliver_in_pieces):
    alerts_df = logs.read_progress_alerts(
        deliver_in_pieces(logs.send_progress_alerts, LOG_LINES).warehouse
    )
    assert_same_rows(alerts_df, run_named_query(odd_snapshot, "stream_progress_alerts"))


def test_progress_alerts_with_interleaved_files(snapshot, deliver):
    lines = read_stored_rows(snapshot, LOG_LINES)
    deliver(logs.send_progress_alerts, LOG_LINES, lines[1::3])
    sink = deliver(logs.send_progress_alerts, LOG_LINES, lines[2::3], lines[::3])
    expected = run_named_query(snapshot, "stream_progress_alerts")
    assert_same_rows(logs.read_progress_alerts(sink.warehouse), expected)


def test_only_late_arriving_lines_retract_progress_alerts(deliver):
    def stream_progress_lines(*minutes: int) -> dict:
        template = "2025-03-31 09:{:02}:00 - INFO - A:B [c] - Progress: 1% | Records: 1 | Rate: 1/sec"
        file_key = {"log_path": "/m/sync_main_20250331.log", "source_ip": "ip"}
        lines = [
            file_key | {"line_no": minute, "line_text": template.format(minute)}
            for minute in minutes
        ]
        warehouse = deliver(logs.send_progress_alerts, LOG_LINES, lines).warehouse
        return index_by_key(
            warehouse.read(logs.PROGRESS_ALERTS), "line_no", "withdrawn"
        )

    assert stream_progress_lines(10, 14) == {10: False}
    assert stream_progress_lines(15, 16) == {10: False, 15: False}
    assert stream_progress_lines(8) == {8: False, 10: True, 14: False, 15: True}
    assert stream_progress_lines(5) == {
        5: False,
        8: True,
        10: False,
        14: True,
        15: False,
    }


def test_error_alerts(spark, odd_snapshot, deliver_in_pieces):
    (sessions_df,) = read_tables(spark, odd_snapshot, SYNC_SESSIONS)
    sink = deliver_in_pieces(batches.raise_error_alerts, BATCH_RESULTS, sessions_df)
    alerts_df = sink.warehouse.read(batches.ERROR_ALERTS)
    assert_same_rows(alerts_df, run_named_query(odd_snapshot, "stream_error_alerts"))


def test_each_error_alerts_once_beyond_1000_errors(spark, deliver):
    def make_batch_result(batch_no: int, error_type: str = "system") -> dict:
        key = {"session_id": "s", "db_path": "/d", "batch_no": batch_no}
        return key | {"error_type": error_type, "error_message": "🙂" * batch_no}

    arguments = [create_dataframe(spark, SYNC_SESSIONS, [])]
    first_rows = list(map(make_batch_result, range(1100)))
    second_rows = [
        make_batch_result(7),
        make_batch_result(1100),
        make_batch_result(1101, "System"),
    ]
    for rows in (first_rows, second_rows):
        sink = deliver(
            batches.raise_error_alerts, BATCH_RESULTS, rows, arguments=arguments
        )
    messages = index_by_key(
        sink.warehouse.read(batches.ERROR_ALERTS), "batch_no", "message"
    )
    assert sorted(messages) == list(range(1101))
    assert (messages[500], messages[501]) == ("🙂" * 500, "🙂" * 500 + "...")


def test_session_events(odd_snapshot, deliver_in_pieces):
    warehouse = deliver_in_pieces(sessions.announce_sessions, SYNC_SESSIONS).warehouse
    events_df = warehouse.read(sessions.SESSION_EVENTS)
    assert_same_rows(events_df, run_named_query(odd_snapshot, "stream_session_events"))


def test_session_redelivered_as_completed_emits_one_start_event(deliver):
    running = {
        "session_id": "s",
        "source_ip": "ip",
        "start_time": NOW,
        "status": "RUNNING",
    }
    completed = running | {
        "status": "COMPLETED",
        "end_time": at(4),
        "total_records_processed": 10,
    }
    for session in (running, completed, completed):
        warehouse = deliver(
            sessions.announce_sessions, SYNC_SESSIONS, [session]
        ).warehouse
    events_df = warehouse.read(sessions.SESSION_EVENTS)
    assert index_by_key(
        events_df, "event", "event_at", "records_per_second", "had_errors"
    ) == {
        "started": (NOW, None, None),
        "completed": (at(4), 2.5, False),
    }


def test_completion_notifications(odd_snapshot, deliver_in_pieces):
    sink = deliver_in_pieces(batches.announce_completions, BATCH_RESULTS)
    notifications_df = batches.read_completion_notifications(sink.warehouse)
    assert_same_rows(
        notifications_df, run_named_query(odd_snapshot, "stream_source_completions")
    )


def test_completion_notification_is_retracted_when_total_batches_increases(deliver):
    defaults = {
        "session_id": "s",
        "db_path": "/d",
        "token_count": 1000,
        "insert_errors": 0,
    }
    notifications = []
    for batch_no, total_batches in [(1, 1), (2, 3), (3, 3)]:
        batch_result = defaults | {"batch_no": batch_no, "total_batches": total_batches}
        sink = deliver(
            batches.announce_completions, BATCH_RESULTS, [batch_result, batch_result]
        )
        notifications.append(
            index_by_key(
                batches.read_completion_notifications(sink.warehouse),
                "db_path",
                "records",
            )
        )
    assert notifications == [{"/d": 1000}, {}, {"/d": 3000}]


def test_session_errors(odd_snapshot, deliver_in_pieces):
    sink = deliver_in_pieces(batches.track_session_errors, BATCH_RESULTS)
    expected = run_named_query(odd_snapshot, "stream_session_errors")
    assert_same_rows(batches.get_latest_session_errors(sink.warehouse), expected)
    assert max(row["error_no"] for row in expected) == 1000


def test_file_with_old_modification_time_is_processed(spark, warehouse, tmp_path):
    input_dir = tmp_path / "ft_tokens.parquet"
    sink = Sink(warehouse, "test")
    input_dir.mkdir()
    for row_id, days_old in enumerate([0, 1, 400]):
        path = input_dir / f"{row_id}.parquet"
        pq.write_table(create_arrow_table(FT_TOKENS, [{"row_id": row_id}]), path)
        os.utime(path, (0, at(-86_400 * days_old).timestamp()))
        sink.append(stream_table(spark, str(tmp_path), FT_TOKENS)).awaitTermination()
    assert sorted(index_by_key(sink.appended(), "row_id", "token_id")) == [0, 1, 2]


def test_committed_batch_is_skipped_on_replay(deliver, monkeypatch):
    applied_row_counts = []

    def start_job(stream_df, sink):
        return sink.commit(
            stream_df,
            lambda transaction, batch_df, row_count: applied_row_counts.append(
                row_count
            ),
        )

    def simulate_crash(*args):
        raise OSError("lost power")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost power"
    ):
        patch.setattr(Scratch, "__exit__", simulate_crash)
        deliver(start_job, FT_TOKENS, [{"row_id": 1}])
    deliver(start_job, FT_TOKENS, [{"row_id": 2}, {"row_id": 3}])
    assert applied_row_counts == [1, 2]
