import threading
from unittest.mock import Mock

import pytest

from tallyfleet.operators.fetching import Fetcher, FetchRequest, StoreProgram
from tallyfleet.plans.content import fetch_missing_content
from tallyfleet.queries.snapshot import listed_nodes
from tallyfleet.schemas import FETCH_ATTEMPTS
from tests.helpers import rows_of, run_named_query, read_stored_rows

REQUEST = FetchRequest("/store", "-token")


def collect_fetch_outcomes(fetch, **options) -> list[tuple]:
    attempts = Fetcher(fetch, backoff_seconds=0, **options).attempts(REQUEST)
    return [attempt[2:6] for attempt in attempts]


def test_retries_only_timeouts_up_to_max_attempts():
    timeout_then_success = Mock(side_effect=[TimeoutError, "content"])
    assert collect_fetch_outcomes(timeout_then_success) == [
        (1, None, None, None),
        (2, 0, "content", None),
    ]
    assert collect_fetch_outcomes(Mock(side_effect=[ValueError("no"), "content"])) == [
        (1, 1, None, "no")
    ]
    assert len(collect_fetch_outcomes(Mock(side_effect=TimeoutError))) == 5


def test_lock_errors_have_limited_retries_within_one_attempt():
    lock_error = OSError("repo.lock is held")
    assert collect_fetch_outcomes(
        Mock(side_effect=[lock_error, lock_error, "content"])
    ) == [(1, 0, "content", None)]
    assert collect_fetch_outcomes(Mock(side_effect=[*[lock_error] * 3, "content"])) == [
        (1, 1, None, str(lock_error))
    ]


def test_timeout_is_enforced_when_fetch_function_ignores_it():
    release = threading.Event()
    outcomes = collect_fetch_outcomes(
        lambda request, timeout: release.wait(), timeout_seconds=0.01
    )
    release.set()
    assert [exit_code for _, exit_code, _, _ in outcomes] == [None] * 5


@pytest.mark.parametrize(
    ("script", "expected"),
    [
        ('printf "%s" "$IPFS_PATH $*"', [(1, 0, "/store cat -- -token", None)]),
        ("printf broken >&2; exit 3", [(1, 1, None, "broken")]),
        (
            "exec sleep 5",
            [(attempt_no, None, None, None) for attempt_no in range(1, 6)],
        ),
    ],
)
def test_store_program(tmp_path, script, expected):
    program = tmp_path / "store"
    program.write_text(f"#!/bin/sh\n{script}\n")
    program.chmod(0o755)
    assert (
        collect_fetch_outcomes(StoreProgram(str(program)), timeout_seconds=0.5)
        == expected
    )


def test_fetches_only_unattempted_tokens_exactly_once(spark, odd_snapshot, warehouse):
    def get_fetch_keys(rows):
        return {(row["ipfs_path"], row["token_id"]) for row in rows}

    required_keys = {
        key
        for key in get_fetch_keys(run_named_query(odd_snapshot, "enrich_source_rows"))
        if all(key)
    }
    missing_keys = required_keys - get_fetch_keys(
        read_stored_rows(odd_snapshot, FETCH_ATTEMPTS)
    )
    warehouse.adopt(odd_snapshot, FETCH_ATTEMPTS)
    fleet = listed_nodes(spark, odd_snapshot)
    echo_fetcher = Fetcher(lambda request, timeout: f" {request.token_id}\n")

    fetched = rows_of(fetch_missing_content(warehouse, fleet, echo_fetcher))

    assert (
        missing_keys
        and get_fetch_keys(fetched) == missing_keys
        and len(fetched) == len(missing_keys)
    )
    assert all(row["ipfs_data"] == row["token_id"] for row in fetched)
    assert fetch_missing_content(warehouse, fleet, echo_fetcher).isEmpty()
