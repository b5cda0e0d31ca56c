"""Retention jobs that archive expired records from the central table and restore them."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tallyfleet.functions.times import hours_before, utc_date
from tallyfleet.operators.duplicates import keep_latest
from tallyfleet.plans.checks import JobError
from tallyfleet.plans.records import keep_only
from tallyfleet.schemas import RECORD_KEY, TOKEN_RECORDS, Table
from tallyfleet.sources.exports import ReportFolder
from tallyfleet.sources.partitions import scan_folders
from tallyfleet.sources.scratch import Scratch
from tallyfleet.sources.storage import Folder
from tallyfleet.sources.warehouse import Warehouse

RETENTION_DAYS = 7

ARCHIVED_RECORDS = Table(
    "archived_records",
    TOKEN_RECORDS.types | {"archive_day": "date"},
    key=TOKEN_RECORDS.key,
    partitioned_by="archive_day",
)


def archive_old_records(
    warehouse: Warehouse, as_of: datetime, days: float = RETENTION_DAYS
) -> dict:
    """Move the records synced more than `days` ago to the archive, and return the counts.

    Records with a null sync time are retained. The archive is partitioned by UTC sync date.
    Both tables are updated in one commit after the written row counts are validated, so an
    interrupted run moves nothing.
    """
    if days < 0:
        raise JobError("Records cannot be kept for a negative number of days.")
    records = warehouse.read(TOKEN_RECORDS)
    is_expired = F.col("synced_at") < hours_before(as_of, 24 * days)
    total_count, expired_count = records.agg(
        F.count("*"), F.count_if(is_expired)
    ).first()
    if expired_count:
        with warehouse.transaction() as transaction:
            expired = records.filter(is_expired).withColumn(
                "archive_day", utc_date("synced_at")
            )
            archived_count = transaction.append(ARCHIVED_RECORDS, expired).count()
            keep_only(transaction, records.filter(~is_expired | F.isnull("synced_at")))
            remaining = transaction.read(TOKEN_RECORDS).count()
            if (archived_count, remaining) != (
                expired_count,
                total_count - expired_count,
            ):
                raise JobError(
                    f"Of {total_count} records {archived_count} would move and {remaining} stay."
                )
    return ReportFolder.of_job(warehouse, "archive").figures(
        archived=expired_count, remaining=total_count - expired_count
    )


def restore_archived_records(warehouse: Warehouse, day: date) -> dict:
    """Restore one sync day's archived records with their original ids, and return the counts.

    To avoid duplicate keys, a record stays archived if its key exists in the central table or
    the same day has a later record for that key. Records with a null token id are always
    restored. Only archive folders containing the day's partition are read and rewritten, in
    the same commit as the central table. Sync times are preserved, so the next archive run
    archives these records again.
    """
    spark = warehouse.spark
    folders = warehouse.folders(ARCHIVED_RECORDS)
    matching_folders = [
        folder for folder in folders if Folder(spark, folder).has(f"archive_day={day}")
    ]
    scanned = scan_folders(spark, ARCHIVED_RECORDS, matching_folders)
    day_records = scanned.filter(F.col("archive_day") == day).drop("archive_day")
    archived_count = day_records.count()
    stored = warehouse.read_near(TOKEN_RECORDS, day_records, RECORD_KEY, archived_count)
    has_null_token = F.isnull("token_id")
    unmatched = keep_latest(day_records.filter(~has_null_token)).join(
        stored.select(*RECORD_KEY).distinct(), list(RECORD_KEY), "left_anti"
    )
    with Scratch(spark) as scratch, warehouse.transaction() as transaction:
        to_restore, counts = scratch.keep_and_measure(
            day_records.filter(has_null_token).unionByName(unmatched),
            restored=F.count("*"),
        )
        if counts["restored"]:
            transaction.append(TOKEN_RECORDS, to_restore)
            transaction.layers[ARCHIVED_RECORDS.name] = [
                sorted(set(folders) - set(matching_folders))
            ]
            transaction.append(
                ARCHIVED_RECORDS, scanned.join(to_restore, "id", "left_anti")
            )
    superseded = archived_count - counts["restored"]
    return ReportFolder.of_job(warehouse, "restore").figures(
        **counts, superseded=superseded
    )
