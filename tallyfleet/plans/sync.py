"""Main job: incrementally sync new and changed node databases into the central table."""

import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyfleet.functions.numbers import total
from tallyfleet.operators import sessions
from tallyfleet.operators.joins import can_prefilter
from tallyfleet.operators.merge.newest_wins import merge_newest
from tallyfleet.operators.state import state_from_rows, with_empty_sources
from tallyfleet.operators.stores import with_store_path
from tallyfleet.plans.checks import verify_state
from tallyfleet.plans.content import ContentProvider
from tallyfleet.plans.fleet import Fleet, SourceReader
from tallyfleet.plans.metadata_sync import compute_metadata_changes
from tallyfleet.plans.preparation import SourcePreparer
from tallyfleet.plans.records import upsert_changes
from tallyfleet.schemas import (
    NODE_KEY,
    NODE_TOKENS,
    RECORD_KEY,
    SESSIONS,
    SOURCE_STATE,
    TOKEN_RECORDS,
)
from tallyfleet.sources.exports import ReportFolder
from tallyfleet.sources.scratch import COMPACT_CODEC, Scratch
from tallyfleet.sources.tables import create_empty_table
from tallyfleet.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncResult:
    """Result of a sync run.

    `changes` holds the upserted records, with an `inserted` flag. `report` has one row per
    machine and `figures` holds the fleet-wide metrics; both are written to `report_folder`.
    """

    status: str
    changes: DataFrame
    report: DataFrame
    figures: dict
    report_folder: str


def sync(
    warehouse: Warehouse,
    fleet: Fleet,
    content_provider: ContentProvider,
    as_of: datetime | None = None,
    waves: int = 1,
    should_stop: Callable[[int], bool] = lambda waves_done: False,
    remember_empty: bool = False,
    fall_back: bool = False,
) -> SyncResult:
    """Clean, enrich, validate and merge the rows of every new or changed database.

    A source's records and state are committed atomically, so an interrupted run can be resumed
    without losing or duplicating data. To checkpoint a long run, split it into `waves`: batches
    of whole nodes that are committed separately. `should_stop` is called before each wave. One
    session is opened per machine and is closed even if the run fails or is interrupted.

    No state is saved for a source that yields no rows, so it is read again on the next run
    unless `remember_empty` is set. Unreadable sources are reported without failing the run.

    With `fall_back`, a source's enrichment failure does not fail the run either. Its token ids
    and owners are merged without content, and it is reported as failed and retried on the next run.
    """
    if waves < 1:
        raise ValueError("A sync needs at least one wave.")
    start_time = time.monotonic()
    warehouse.create_missing(TOKEN_RECORDS, SOURCE_STATE, SESSIONS)
    with Scratch(warehouse.spark, COMPACT_CODEC) as scratch:
        reader = fleet.open(warehouse.read(SOURCE_STATE), scratch)
        sources, metrics = scratch.keep_and_measure(
            with_store_path(reader.sources, fleet.fs_entries, fleet.layout),
            pending=F.count_if("needs_sync"),
        )
        reader = replace(reader, sources=_assign_waves(sources, waves))
        as_of = as_of or datetime.now(UTC)
        run = _SyncRun(
            warehouse, scratch, reader, metrics["pending"], as_of, start_time
        )
        open_sessions = run.open_sessions()
        try:
            while run.waves_done < waves and not should_stop(run.waves_done):
                run.commit_next_wave(content_provider, remember_empty, fall_back)
        except BaseException as exc:
            status = (
                sessions.FAILED if isinstance(exc, Exception) else sessions.INTERRUPTED
            )
            run.finish(open_sessions, status, f"{type(exc).__name__}: {exc}")
            raise
        status = sessions.COMPLETED if run.waves_done == waves else sessions.INTERRUPTED
        return run.finish(open_sessions, status)


def _assign_waves(sources: DataFrame, waves: int) -> DataFrame:
    """Partition the pending sources into waves of roughly equal size.

    A node's databases share keys and must be merged in order, so they go in the same wave.
    """
    node_hash, wave = F.xxhash64(*NODE_KEY), F.lit(0)
    if waves > 1:
        quantiles = [i / waves for i in range(1, waves)]
        readable_sources = sources.filter(
            F.col("needs_sync") & F.col("problem").isNull()
        )
        bounds = readable_sources.agg(
            F.percentile_approx(node_hash, quantiles)
        ).first()[0]
        wave = F.size(F.filter(F.lit(bounds or []), lambda bound: bound < node_hash))
    return sources.withColumn("wave", F.when(F.col("needs_sync"), wave))


@dataclass
class _SyncRun:
    """Executes the steps of a sync run and tracks the results of its committed waves."""

    warehouse: Warehouse
    scratch: Scratch
    intake: SourceReader
    pending_sources: int
    as_of: datetime
    started: float
    changes: list[DataFrame] = field(default_factory=list)
    broken: list[DataFrame] = field(default_factory=list)
    states: list[DataFrame] = field(default_factory=list)

    @property
    def waves_done(self) -> int:
        return len(self.states)

    def open_sessions(self) -> DataFrame:
        with self.warehouse.transaction() as transaction:
            new_sessions = sessions.create_sessions(
                self.intake.sources, uuid.uuid4().hex, self.as_of
            )
            return transaction.upsert(SESSIONS, new_sessions)

    def commit_next_wave(
        self, content_provider: ContentProvider, remember_empty: bool, fall_back: bool
    ) -> None:
        start_time = time.monotonic()
        in_wave = (F.col("wave") == self.waves_done) & F.col("problem").isNull()
        spark = self.warehouse.spark
        sources = self.intake.sources.filter(in_wave)
        with Scratch(
            spark, COMPACT_CODEC
        ) as scratch, self.warehouse.transaction() as transaction:
            preparer = SourcePreparer(
                self.intake,
                self.pending_sources,
                content_provider,
                transaction,
                scratch,
            )
            prepared = (preparer.all_but_broken if fall_back else preparer.all_or_fail)(
                sources
            )
            if can_prefilter(prepared.row_count):
                prefilter_args = (prepared.rows, RECORD_KEY, prepared.row_count)
            else:
                prefilter_args = (sources, NODE_KEY, self.pending_sources)
            existing = transaction.read_near(TOKEN_RECORDS, *prefilter_args)
            has_rows = prepared.row_count > 0
            merged = merge_newest(
                existing, prepared.rows, NODE_TOKENS.key, self.as_of, has_rows
            )
            changes, failures = [
                upsert_changes(transaction, merged, prepared.row_count)
            ], []

            if fall_back and not prepared.broken.isEmpty():
                failures = [self.scratch.keep(prepared.broken)]
                failed_sources = sources.join(failures[0], "db_path", "left_semi")
                sources = sources.join(failures[0], "db_path", "left_anti")
                changes.append(
                    self._save_metadata(
                        transaction, failed_sources, preparer.cleaned(failed_sources)
                    )
                )

            seconds_per_row = (time.monotonic() - start_time) / max(
                prepared.row_count, 1
            )
            state = state_from_rows(prepared.rows, self.as_of, seconds_per_row)
            if remember_empty:
                state = with_empty_sources(state, sources, self.as_of)
            state = transaction.upsert(SOURCE_STATE, state)
        self.changes += changes
        self.broken += failures
        self.states.append(state)
        log.info("Committed wave %d with %d rows", self.waves_done, prepared.row_count)
        verify_state(self.warehouse, state)

    def finish(
        self, open_sessions: DataFrame, status: str, error: str | None = None
    ) -> SyncResult:
        """Close the sessions with the committed totals and write the run report."""
        spark = self.warehouse.spark
        elapsed_seconds = time.monotonic() - self.started
        sources = self._sources_at_end()
        committed_state = reduce(
            DataFrame.unionByName,
            self.states or [create_empty_table(spark, SOURCE_STATE)],
        )
        end_time = self.as_of + timedelta(seconds=elapsed_seconds)
        closed_sessions = sessions.close_sessions_from_sources(
            open_sessions, sources, committed_state, status, end_time, error
        )
        self.warehouse.refresh()
        with self.warehouse.transaction() as transaction:
            closed_sessions = transaction.upsert(SESSIONS, closed_sessions)

        folder = ReportFolder.of_job(self.warehouse, "sync")
        totals = Observation()
        closed_sessions = closed_sessions.observe(
            totals, *(total(name).alias(name) for name in sessions.RUN_TOTALS)
        )
        report = folder.rows(
            "sessions", sessions.with_rates(closed_sessions).drop("error_summary")
        )
        if totals.get["databases_failed"]:
            failed_sources = sources.filter(
                F.col("handled") & F.col("problem").isNotNull()
            )
            folder.rows(
                "failed_sources",
                failed_sources.select("db_path", "source_ip", "problem"),
            )
        record_count = totals.get["total_records_processed"]
        metrics = folder.figures(
            status=status,
            **totals.get,
            duration_seconds=elapsed_seconds,
            records_per_second=record_count / max(elapsed_seconds, 1),
            ipfs_success_rate=100
            * totals.get["total_ipfs_success"]
            / max(record_count, 1),
        )
        empty_changes = create_empty_table(spark, TOKEN_RECORDS).withColumn(
            "inserted", F.lit(False)
        )
        changes = reduce(DataFrame.unionByName, self.changes, empty_changes)
        return SyncResult(status, changes, report, metrics, folder.path)

    def _save_metadata(
        self, transaction: Transaction, sources: DataFrame, rows: DataFrame
    ) -> DataFrame:
        existing = transaction.read_near(
            TOKEN_RECORDS, sources, NODE_KEY, self.pending_sources
        )
        return upsert_changes(
            transaction, compute_metadata_changes(existing, rows, self.as_of)
        )

    def _sources_at_end(self) -> DataFrame:
        """Return all sources with a `handled` flag, setting `problem` for metadata fallbacks."""
        sources = self.intake.sources.withColumn(
            "handled", F.col("wave") < self.waves_done
        )
        if not self.broken:
            return sources
        failure_reasons = reduce(DataFrame.union, self.broken).toDF("db_path", "reason")
        problem = F.coalesce(
            "problem", F.concat(F.lit("only metadata was saved: "), "reason")
        )
        return sources.join(failure_reasons, "db_path", "left").withColumn(
            "problem", problem
        )
