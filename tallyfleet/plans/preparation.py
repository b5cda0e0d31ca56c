"""Preparation of a batch of sources for merging, with per-source failure isolation."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.operators.enrichment import (
    CONTENT_KEY,
    MAX_ERROR_LENGTH,
    resolve_attempts,
    enrich_with_content,
)
from tallyfleet.operators.joins import (
    fits_one_task,
    has_hot_key,
    lookup,
    prefilter_by_keys,
    get_shuffle_partition_count,
)
from tallyfleet.operators.validation import with_validation_errors
from tallyfleet.plans.content import ContentProvider
from tallyfleet.plans.fleet import SourceReader
from tallyfleet.sources.scratch import Scratch
from tallyfleet.sources.warehouse import Transaction

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparationResult:
    """Cleaned, enriched and validated rows, and the `db_path` and `problem` of failed sources."""

    rows: DataFrame
    row_count: int
    broken: DataFrame | None = None


@dataclass(frozen=True)
class SourcePreparer:
    """Cleans, enriches and validates rows. Callers must pass at most `most_sources` sources."""

    intake: SourceReader
    most_sources: int
    content: ContentProvider
    transaction: Transaction
    scratch: Scratch

    def cleaned(self, sources: DataFrame) -> DataFrame:
        """Return the sources' cleaned rows. Small batches avoid shuffling other sources' rows."""
        return self.intake.clean(self._raw_rows(sources), sources)

    def all_or_fail(self, sources: DataFrame) -> PreparationResult:
        """Prepare the rows of all sources, raising on any unexpected failure."""
        return self._enrich(sources, self._attempts(sources))

    def all_but_broken(self, sources: DataFrame) -> PreparationResult:
        """Prepare the sources that can be enriched, and return failure reasons for the rest.

        A source fails if its store executable is missing or its store cannot be queried. If the
        Spark job itself fails, the batch is bisected until the failing sources are isolated.
        """
        unreachable = self.scratch.keep(self.content.out_of_reach(sources))
        pending = [self.scratch.keep(sources.join(unreachable, "db_path", "left_anti"))]
        results, failures = [], [unreachable]
        while pending:
            batch = pending.pop()
            try:
                attempts = self._attempts(batch)
                store_failures = _with_broken_store(batch, attempts)
                results.append(
                    self._enrich(
                        batch.join(store_failures, "db_path", "left_anti"), attempts
                    )
                )
                failures.append(store_failures)
            except Exception as exc:
                reason = f"{type(exc).__name__}: {str(exc).strip()}"[:MAX_ERROR_LENGTH]
                log.warning("Enrichment failed: %s", reason)
                halves = _halves(batch)
                pending += halves
                if not halves:
                    failures.append(
                        batch.select("db_path", F.lit(reason).alias("problem"))
                    )
        results = results or [
            self._enrich(sources.limit(0), self.content.recorded(self.transaction))
        ]
        return PreparationResult(
            reduce(DataFrame.union, (result.rows for result in results)),
            sum(result.row_count for result in results),
            reduce(DataFrame.union, failures),
        )

    def _raw_rows(self, sources: DataFrame) -> DataFrame:
        return prefilter_by_keys(
            self.intake.raw_rows, sources, ["db_path"], self.most_sources
        )

    def _attempts(self, sources: DataFrame) -> DataFrame:
        return self.content.attempts_for(
            self.cleaned(sources), self.transaction, self.scratch
        )

    def _enrich(self, sources: DataFrame, attempts: DataFrame) -> PreparationResult:
        attempts = prefilter_by_keys(
            attempts, sources, ["ipfs_path"], self.most_sources
        )
        outcomes = resolve_attempts(
            attempts, tasks=_get_join_partition_count(self._raw_rows(sources), attempts)
        )
        enriched = enrich_with_content(
            self.cleaned(sources), outcomes, self.intake.has_hot_token
        )
        rows = with_validation_errors(enriched)
        rows, counts = self.scratch.keep_and_measure(rows, rows=F.count("*"))
        return PreparationResult(rows, counts["rows"])


def _get_join_partition_count(rows: DataFrame, attempts: DataFrame) -> int | None:
    """Return the join's partition count, or None for small inputs or a hot content key."""
    row_count = rows.select().union(attempts.select()).count()
    if fits_one_task(row_count) or has_hot_key(attempts, CONTENT_KEY):
        return None
    return get_shuffle_partition_count(rows.sparkSession, row_count)


def _with_broken_store(sources: DataFrame, attempts: DataFrame) -> DataFrame:
    failures_by_store = attempts.filter("broke_down").groupBy("ipfs_path")
    failed_stores = failures_by_store.agg(F.min("stderr_text").alias("problem"))
    affected = lookup(
        sources.select("db_path", "ipfs_path"), failed_stores, ["ipfs_path"], "inner"
    )
    return affected.select("db_path", "problem")


def _halves(sources: DataFrame) -> list[DataFrame]:
    """Bisect sources by path hash into two non-empty batches. Return [] for a single source."""
    path_hash = F.xxhash64("db_path")
    min_hash, max_hash = sources.agg(F.min(path_hash), F.max(path_hash)).first()
    if min_hash == max_hash:
        return []
    is_lower_half = path_hash <= (min_hash + max_hash) // 2
    return [sources.filter(is_lower_half), sources.filter(~is_lower_half)]
