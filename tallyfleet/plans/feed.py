"""Jobs that load the record feed prepared by workers."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.times import timestamp_literal
from tallyfleet.operators.joins import lookup
from tallyfleet.operators.merge.newest_wins import merge_newest
from tallyfleet.operators.merge.preserve_content import merge_preserving, with_defaults
from tallyfleet.operators.validation import overlong_columns
from tallyfleet.plans.records import upsert_changes
from tallyfleet.schemas import RECORD_FEED, RECORD_KEY, TOKEN_RECORDS, Table
from tallyfleet.sources.exports import ReportFolder
from tallyfleet.sources.scratch import Scratch
from tallyfleet.sources.tables import conform_to_schema
from tallyfleet.sources.warehouse import TableSnapshot, Warehouse

REJECTED_RECORDS = Table(
    "rejected_records",
    RECORD_FEED.types | {"too_long": "array<string>"},
    RECORD_FEED.key,
)


def merge_feed(
    warehouse: Warehouse, record_feed: DataFrame, as_of: datetime
) -> DataFrame:
    """Upsert the feed, replacing records only with newer versions, and return the changes."""
    with warehouse.transaction() as transaction:
        stored = _read_stored_candidates(transaction, record_feed)
        return upsert_changes(
            transaction, merge_newest(stored, record_feed, RECORD_FEED.key, as_of)
        )


def merge_feed_preserving(
    warehouse: Warehouse, record_feed: DataFrame, as_of: datetime
) -> DataFrame:
    """Upsert the feed, preserving previously fetched content, and return the changes."""
    feed = with_defaults(record_feed)
    with warehouse.transaction() as transaction:
        stored = _read_stored_candidates(transaction, feed)
        return upsert_changes(
            transaction, merge_preserving(stored, feed, RECORD_FEED.key, as_of)
        )


def append_feed(
    warehouse: Warehouse, record_feed: DataFrame, as_of: datetime
) -> DataFrame:
    """Append the feed without matching on record keys, as a fallback to merging.

    Rows that exceed a length limit are written untruncated to `rejected_records`, with the
    rejection reason, in the same commit. Returns each row's outcome and whether its key
    already existed.
    """
    is_appended = F.col("appended")
    rows, counts = Scratch(warehouse.spark).keep_and_measure(
        record_feed.dropDuplicates(list(RECORD_FEED.key))
        .withColumn("too_long", overlong_columns())
        .withColumn("appended", F.size("too_long") == 0),
        appended=F.count_if(is_appended),
        rejected=F.count_if(~is_appended),
    )
    stored = warehouse.read_near(TOKEN_RECORDS, rows, RECORD_KEY, sum(counts.values()))
    with warehouse.transaction() as transaction:
        accepted = rows.filter(is_appended).withColumns(
            {
                "id": F.lit(None).cast("bigint"),
                "synced_at": timestamp_literal(as_of),
                "slot": rows.feed_id,
            }
        )
        upsert_changes(transaction, accepted.select(*TOKEN_RECORDS.columns, "slot"))
        transaction.upsert(
            REJECTED_RECORDS,
            conform_to_schema(rows.filter(~is_appended), REJECTED_RECORDS),
        )
    ReportFolder.of_job(warehouse, "append").figures(**counts)

    existing_keys = (
        stored.select(*RECORD_KEY).distinct().withColumn("known", F.lit(True))
    )
    return lookup(rows, existing_keys, RECORD_KEY, row_key=RECORD_FEED.key).select(
        "feed_id",
        is_appended,
        "too_long",
        F.col("known").isNotNull().alias("key_existed"),
    )


def _read_stored_candidates(snapshot: TableSnapshot, feed: DataFrame) -> DataFrame:
    return snapshot.read_near(TOKEN_RECORDS, feed, RECORD_KEY, feed.count())
