"""Write operations for the central table that ensure record ids are never reused."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.operators.merge.matching import get_id_range_size, assign_new_ids
from tallyfleet.schemas import TOKEN_RECORDS
from tallyfleet.sources.partitions import (
    NUM_SUB_BUCKETS,
    repartition_for_write,
    get_copartition_columns,
)
from tallyfleet.sources.scratch import COMPACT_CODEC, Scratch
from tallyfleet.sources.warehouse import Transaction

# Key of the record id high-water mark, updated by every commit that inserts records.
LAST_ID = "last_record_id"
# Legacy key, written on delete by warehouses that have no `LAST_ID` mark.
HIGHEST_DELETED_ID = "highest_record_id"


def upsert_changes(
    transaction: Transaction, changes: DataFrame, expected_rows: int | None = None
) -> DataFrame:
    """Upsert a merge's changes, and return them with their ids and an `inserted` flag.

    Changes from a co-partitioned merge are written before they can be counted, so
    `expected_rows` determines their file layout.
    """
    if get_copartition_columns(changes):
        return _upsert_in_place(transaction, changes, expected_rows)
    with Scratch(transaction.spark, COMPACT_CODEC) as scratch:
        rows, row_count = _assign_ids_and_repartition(transaction, changes, scratch)
        return transaction.upsert(TOKEN_RECORDS, rows, row_count, gathered=True)


def rewrite_with_changes(transaction: Transaction, merged: DataFrame) -> None:
    """Overwrite the table with the result of a full-table merge, so that reads need no join."""
    with Scratch(transaction.spark, COMPACT_CODEC) as scratch:
        rows, _ = _assign_ids_and_repartition(transaction, merged, scratch)
        transaction.replace(TOKEN_RECORDS, rows, gathered=True)


def keep_only(
    transaction: Transaction, retained: DataFrame, gathered: bool = False
) -> None:
    """Delete all records except those in `retained`."""
    _get_last_id(transaction)
    transaction.replace(TOKEN_RECORDS, retained, gathered)


def delete_all(transaction: Transaction) -> None:
    """Delete every record."""
    _get_last_id(transaction)
    transaction.clear(TOKEN_RECORDS)


def update_id_high_water_mark(transaction: Transaction) -> None:
    """Update the id high-water mark by scanning the table. Only needed for imported records."""
    max_stored_id = (
        transaction.read_all_versions(TOKEN_RECORDS).agg(F.max("id")).first()[0] or 0
    )
    existing_marks = (
        transaction.marks.get(name, 0) for name in (LAST_ID, HIGHEST_DELETED_ID)
    )
    transaction.marks[LAST_ID] = max(max_stored_id, *existing_marks)


def with_old_id(records: DataFrame, was_stored: Column) -> DataFrame:
    """Replace `id` with `old_id`, which is null for newly inserted records."""
    old_id = F.when(was_stored, F.col("id")).alias("old_id")
    return records.select(old_id, *TOKEN_RECORDS.columns[1:])


def _upsert_in_place(
    transaction: Transaction, changes: DataFrame, expected_rows: int | None
) -> DataFrame:
    """Assign ids and write within the merge's own tasks, then advance the id high-water mark."""
    last_id = _get_last_id(transaction)
    rows = assign_new_ids(changes, F.lit(last_id).cast("bigint"))
    written = transaction.upsert(TOKEN_RECORDS, rows, expected_rows, gathered=True)
    max_inserted_id = written.filter("inserted").agg(F.max("id")).first()[0]
    if max_inserted_id is not None:
        id_block_count = (max_inserted_id - last_id - 1) // NUM_SUB_BUCKETS + 1
        transaction.marks[LAST_ID] = last_id + id_block_count * NUM_SUB_BUCKETS
    return written


def _assign_ids_and_repartition(
    transaction: Transaction, changes: DataFrame, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Assign ids and repartition for writing, shuffling each row once. Return rows and count."""
    changes, counts = scratch.keep_and_measure(
        changes, rows=F.count("*"), updated=F.count("id")
    )
    last_id = _get_last_id(transaction)
    if counts["rows"] > counts["updated"]:
        transaction.marks[LAST_ID] = last_id + get_id_range_size(changes)
    is_new = F.isnull("id")
    inserts = assign_new_ids(changes.filter(is_new), F.lit(last_id).cast("bigint"))
    updates = repartition_for_write(TOKEN_RECORDS, changes.filter(~is_new).drop("slot"))
    return (
        inserts.unionByName(updates.withColumn("inserted", F.lit(False))),
        counts["rows"],
    )


def _get_last_id(transaction: Transaction) -> int:
    if LAST_ID not in transaction.marks:
        update_id_high_water_mark(transaction)
    return transaction.marks[LAST_ID]
