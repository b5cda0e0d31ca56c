"""Maintenance jobs that delete rows from the central tables.

Written files are validated before they are committed, so a failed check deletes nothing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.errors import is_lock_error
from tallyfleet.operators.duplicates import (
    keep_latest,
    aggregate_by_key,
    aggregate_totals_by_node,
    duplicate_keys_from_totals,
    duplicate_summary_from_totals,
)
from tallyfleet.operators.joins import has_hot_key
from tallyfleet.operators.sessions import drop_unsuccessful_sessions
from tallyfleet.plans.checks import JobError, NotConfirmedError, require_no_violations
from tallyfleet.plans.records import delete_all, keep_only
from tallyfleet.schemas import RECORD_KEY, SESSIONS, SOURCE_STATE, TOKEN_RECORDS
from tallyfleet.sources.exports import ReportFolder
from tallyfleet.sources.partitions import repartition_by_sub_bucket
from tallyfleet.sources.scratch import COMPACT_CODEC, Scratch
from tallyfleet.sources.warehouse import TableSnapshot, Transaction, Warehouse

BEFORE_STAGE = "Current State"
AFTER_STAGE = "After Cleanup"


def clean_up(warehouse: Warehouse) -> DataFrame:
    """Deduplicate records, reset the sync state and drop unsuccessful sessions in one commit.

    Returns table statistics from before and after the cleanup. The report also lists the
    duplicate keys and the remaining totals per node.
    """
    report = ReportFolder.of_job(warehouse, "cleanup")
    records = warehouse.read(TOKEN_RECORDS)
    with Scratch(warehouse.spark, COMPACT_CODEC) as scratch:
        totals_before = scratch.keep(
            aggregate_by_key(records).drop("first_sync", "last_sync")
        )
        report.rows("duplicate_keys", duplicate_keys_from_totals(totals_before))
        with warehouse.transaction() as transaction:
            _deduplicate_records(transaction, records)
            transaction.clear(SOURCE_STATE)
            transaction.replace(
                SESSIONS, drop_unsuccessful_sessions(warehouse.read(SESSIONS))
            )
            totals_after = scratch.keep(
                aggregate_by_key(transaction.read(TOKEN_RECORDS))
            )
            combined_stats = _compute_table_stats(
                warehouse, totals_before, BEFORE_STAGE
            ).union(_compute_table_stats(transaction, totals_after, AFTER_STAGE))
            stats = report.rows("before_and_after", combined_stats)
            duplicates_remain = (F.col("stage") == AFTER_STAGE) & (
                F.col("excess_rows") > 0
            )
            require_no_violations(
                stats.filter(duplicates_remain), "Keys are still repeated"
            )
        report.rows("nodes", aggregate_totals_by_node(totals_after))
    return stats


def purge_lock_errors(warehouse: Warehouse, *, confirmed: bool) -> dict:
    """Delete the records whose fetch failed on a store lock, and return the counts."""
    records = warehouse.read(TOKEN_RECORDS)
    is_locked = is_lock_error(F.col("ipfs_error"))
    count_exprs = (F.count("*"), F.count_if(is_locked))
    total_count, locked_count = records.agg(*count_exprs).first()
    if locked_count:
        if not confirmed:
            raise NotConfirmedError(
                f"{locked_count} records with lock errors would be deleted."
            )
        with warehouse.transaction() as transaction:
            keep_only(transaction, records.filter(~is_locked))
            remaining, still_locked = (
                transaction.read(TOKEN_RECORDS).agg(*count_exprs).first()
            )
            if still_locked or remaining != total_count - locked_count:
                raise JobError(
                    f"The purge would leave {remaining} records, {still_locked} locked."
                )
    report = ReportFolder.of_job(warehouse, "purge_locks")
    return report.figures(deleted=locked_count, remaining=total_count - locked_count)


def clear_all(warehouse: Warehouse, *, confirmed: bool) -> dict:
    """Truncate the central, state and session tables, and return the deleted record count."""
    total_count = warehouse.read(TOKEN_RECORDS).count()
    if not confirmed:
        raise NotConfirmedError(
            f"{total_count} records, all state and all sessions would be deleted."
        )
    with warehouse.transaction() as transaction:
        delete_all(transaction)
        transaction.clear(SOURCE_STATE)
        transaction.clear(SESSIONS)
    return ReportFolder.of_job(warehouse, "clear").figures(deleted=total_count)


def _deduplicate_records(transaction: Transaction, records: DataFrame) -> None:
    """Keep the latest record for each key.

    Ranking and writing share one shuffle, unless a hot key has to be reduced first.
    """
    if has_hot_key(records, RECORD_KEY):
        keep_only(transaction, keep_latest(records))
    else:
        repartitioned = repartition_by_sub_bucket(TOKEN_RECORDS, records, RECORD_KEY)
        keep_only(transaction, keep_latest(repartitioned), gathered=True)


def _compute_table_stats(
    snapshot: TableSnapshot, totals: DataFrame, stage: str
) -> DataFrame:
    return duplicate_summary_from_totals(totals).select(
        F.lit(stage).alias("stage"),
        "*",
        snapshot.read(SOURCE_STATE).agg(F.count("*")).scalar().alias("state_rows"),
        snapshot.read(SESSIONS).agg(F.count("*")).scalar().alias("session_rows"),
    )
