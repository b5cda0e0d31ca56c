"""Fetch content from live stores using a user-supplied function."""

import os
import subprocess
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.errors import STORE_LOCK
from tallyfleet.operators.enrichment import CONTENT_KEY, MAX_ATTEMPTS
from tallyfleet.operators.joins import lookup
from tallyfleet.operators.python_tasks import (
    flat_map_partitions,
    repartition_across_cores,
)
from tallyfleet.schemas import FETCH_ATTEMPTS

# Number of requests a task submits to its thread pool at a time.
REQUESTS_PER_CHUNK = 1000
# Maximum number of calls per attempt when the store is locked.
MAX_LOCK_ATTEMPTS = 3
# Fetch attempt schema, plus the call count and a flag for invocation failures.
ATTEMPT_DDL = f"{FETCH_ATTEMPTS.ddl}, calls int, broke_down boolean"
NO_PROGRAM_ERROR = "No store program found"


class FetchInvocationError(Exception):
    """Raised when the store cannot be called at all, as opposed to returning an error."""


class FetchRequest(NamedTuple):
    """A request for a token from a store. `program_path` is the node's store executable, if any."""

    ipfs_path: str
    token_id: str
    program_path: str | None = None


class _FetchResponse(NamedTuple):
    exit_code: int | None
    content: str | None = None
    error: str | None = None
    broke_down: bool = False


@dataclass(frozen=True)
class Fetcher:
    """A fetch function `(request, timeout_seconds) -> content` with its timeout and retry policy.

    The function runs on the executors and must be idempotent. Raising `TimeoutError` or missing
    the deadline counts as a timeout and is retried. Any other exception except
    `FetchInvocationError` is treated as the store's response, although a locked store is first
    tried up to `lock_tries` times.
    """

    fetch: Callable[[FetchRequest, float], str]
    timeout_seconds: float = 12.0
    lock_tries: int = MAX_LOCK_ATTEMPTS
    backoff_seconds: float = 0.1
    threads_per_task: int = 4

    def call_all(self, requests: DataFrame) -> DataFrame:
        """Run all requests and return `fetch_attempts` rows with `calls` and `broke_down` added.

        Responses are non-deterministic, so write the result to storage before reusing it.
        """

        def fetch_partition(rows: Iterator[dict]) -> Iterator[tuple]:
            with ThreadPoolExecutor(self.threads_per_task) as pool:
                while chunk := [
                    FetchRequest(**row) for row in islice(rows, REQUESTS_PER_CHUNK)
                ]:
                    for attempts in pool.map(self.attempts, chunk):
                        yield from attempts

        return flat_map_partitions(
            repartition_across_cores(requests, *CONTENT_KEY),
            fetch_partition,
            ATTEMPT_DDL,
        )

    def attempts(self, request: FetchRequest) -> list[tuple]:
        """Retry until the store responds or `MAX_ATTEMPTS` is reached, and return all attempts."""
        attempt_rows = []
        for attempt_no in range(1, MAX_ATTEMPTS + 1):
            time.sleep(self.backoff_seconds * len(attempt_rows))
            start_time = time.monotonic()
            (*response, invocation_failed), call_count = self._call_past_locks(request)
            duration_ms = int((time.monotonic() - start_time) * 1000)
            attempt_key = (request.ipfs_path, request.token_id, attempt_no)
            attempt_rows.append(
                (*attempt_key, *response, duration_ms, call_count, invocation_failed)
            )
            if response[0] is not None:
                break
        return attempt_rows

    def _call_past_locks(self, request: FetchRequest) -> tuple[_FetchResponse, int]:
        for call_count in range(1, self.lock_tries + 1):
            time.sleep(self.backoff_seconds * (call_count - 1))
            response = self._call(request)
            if STORE_LOCK not in (response.error or ""):
                break
        return response, call_count

    def _call(self, request: FetchRequest) -> _FetchResponse:
        try:
            return _FetchResponse(0, self._call_in_time(request))
        except TimeoutError:
            return _FetchResponse(None)
        except Exception as exc:
            return _FetchResponse(
                1, error=str(exc), broke_down=isinstance(exc, FetchInvocationError)
            )

    def _call_in_time(self, request: FetchRequest) -> str:
        """Fetch with a timeout, using a daemon thread because a hung call cannot be cancelled."""
        future = Future()

        def run_fetch() -> None:
            try:
                future.set_result(self.fetch(request, self.timeout_seconds))
            except Exception as exc:
                future.set_exception(exc)

        threading.Thread(target=run_fetch, daemon=True).start()
        return future.result(self.timeout_seconds)


@dataclass(frozen=True)
class StoreProgram:
    """A fetch function that runs `PROGRAM cat TOKEN` against the request's store.

    If `program` is not set, it runs the executable found next to each node, which is only safe
    if the nodes' disks are trusted.
    """

    program: str | None = None

    def __call__(self, request: FetchRequest, timeout_seconds: float) -> str:
        program = self.program or request.program_path
        if program is None:
            raise FetchInvocationError(NO_PROGRAM_ERROR)
        try:
            result = subprocess.run(
                [program, "cat", "--", request.token_id],
                env=os.environ | {"IPFS_PATH": request.ipfs_path},
                capture_output=True,
                timeout=timeout_seconds,
            )
        except subprocess.TimeoutExpired as exc:
            raise TimeoutError from exc
        except (FileNotFoundError, PermissionError) as exc:
            raise FetchInvocationError(str(exc)) from exc
        if result.returncode:
            raise RuntimeError(result.stderr.decode(errors="replace"))
        return result.stdout.decode(errors="replace")


def build_fetch_requests(
    df: DataFrame, programs: DataFrame, existing_attempts: DataFrame
) -> DataFrame:
    """Build one request per store and token in `df` that is not in `existing_attempts`.

    `programs` maps stores to `program_path`s. If nodes share a store, any of their paths will do.
    """
    required_keys = df.select(*CONTENT_KEY).dropna().distinct()
    missing_keys = required_keys.join(
        existing_attempts.select(*CONTENT_KEY).distinct(),
        list(CONTENT_KEY),
        "left_anti",
    )
    program_by_store = programs.groupBy("ipfs_path").agg(
        F.min("program_path").alias("program_path")
    )
    return lookup(missing_keys, program_by_store, ["ipfs_path"])
