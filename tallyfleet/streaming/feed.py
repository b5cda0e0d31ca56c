"""Streaming jobs that deduplicate and merge the workers' record feed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfleet.operators.joins import lookup
from tallyfleet.operators.merge.matching import join_stored_records, slot_token_id
from tallyfleet.operators.merge.newest_wins import (
    STORED_COLUMNS,
    VERSION_COLUMNS,
    build_latest_digest,
    versioned_record_columns,
)
from tallyfleet.plans.records import upsert_changes
from tallyfleet.schemas import NODE_KEY, RECORD_FEED, RECORD_KEY, TOKEN_RECORDS, Table
from tallyfleet.sources.warehouse import TableSnapshot, Transaction
from tallyfleet.streaming.repeats import deduplicate_stream
from tallyfleet.streaming.sink import Sink

FEED_VERSION_COLUMNS = (*VERSION_COLUMNS, "feed_id")
VERSION_DDL = ", ".join(
    f"{name}: {RECORD_FEED.types[name]}" for name in FEED_VERSION_COLUMNS
)

# Metadata tracked for each record written by the feed, used to merge late-arriving rows.
FEED_METADATA_TYPES = {
    # The feed row that created the record; null if the feed did not create it.
    "first_feed_id": "bigint",
    # The feed row that supplied the record's version, and that version's timestamp.
    "version_feed_id": "bigint",
    "fed_version": "timestamp",
    # The version that would otherwise apply; set only while an undated first row takes precedence.
    "held_back": f"struct<{VERSION_DDL}>",
}
# `keyless` stores the `slot` merge key of a record without a token ID.
MERGED_FEED_RECORDS = Table(
    "fed_records",
    TOKEN_RECORDS.types_of(["id", *RECORD_KEY])
    | FEED_METADATA_TYPES
    | {"keyless": "string"},
    key=("id",),
    bucket_keys=NODE_KEY,
)


def drop_redeliveries(record_feed: DataFrame, sink: Sink) -> StreamingQuery:
    """Append each record version once, however often or late it is redelivered.

    Deduplicates on the record key and `updated_at`, plus `feed_id` for rows without a token ID.
    """
    keyless_feed_id = F.when(F.col("token_id").isNull(), F.col("feed_id"))
    dedup_keys = [*RECORD_KEY, "updated_at", "keyless_feed_id"]
    deduped_df = deduplicate_stream(
        record_feed.withColumn("keyless_feed_id", keyless_feed_id), dedup_keys
    )
    return sink.append(deduped_df.select(*record_feed.columns))


def merge_records(
    record_feed: DataFrame, sink: Sink, as_of: datetime | None = None
) -> StreamingQuery:
    """Upsert the feed into the central table as if its rows were merged in `feed_id` order.

    The query is stateless. Each micro-batch is aggregated independently and compared with the
    `feed_id`s in `MERGED_FEED_RECORDS`, so arrival order and redeliveries do not affect the result.
    New records are timestamped with `as_of`, which defaults to the current time.
    """

    def process_batch(
        transaction: Transaction, digest_df: DataFrame, key_count: int
    ) -> None:
        changes_df = _compute_feed_changes(
            transaction, digest_df, key_count, as_of or datetime.now(UTC)
        )
        written_df = upsert_changes(transaction, changes_df)
        metadata_df = written_df.withColumnRenamed("updated_at", "fed_version")
        transaction.upsert(
            MERGED_FEED_RECORDS,
            metadata_df.select(*MERGED_FEED_RECORDS.columns),
            key_count,
        )

    def build_digest(batch_df: DataFrame) -> DataFrame:
        return build_latest_digest(batch_df, RECORD_FEED.key, "feed_id")

    return sink.commit(record_feed, process_batch, prepare=build_digest)


def read_merged_feed_records(snapshot: TableSnapshot) -> DataFrame:
    """Read the records upserted by `merge_records`, with a `created_by_feed` flag."""
    created_by_feed = F.col("first_feed_id").isNotNull().alias("created_by_feed")
    return snapshot.read(TOKEN_RECORDS).join(
        snapshot.read(MERGED_FEED_RECORDS).select("id", created_by_feed), "id"
    )


def _compute_feed_changes(
    snapshot: TableSnapshot, digest_df: DataFrame, key_count: int, synced_at: datetime
) -> DataFrame:
    """Compute changes as in a batch merge, but allow the feed to correct its own earlier writes.

    A late row may be the earliest for its key, or win a tie-break. Either updates a record only
    if it still has the version written by the feed.
    """
    old, first, newest, known = map(F.col, ("old", "first", "newest", "known"))
    has_feed_version = old.fed_version.eqNullSafe(old.updated_at)
    is_feed_owned = old.isNull() | (has_feed_version & old.first_feed_id.isNotNull())
    is_first = old.isNull() | (is_feed_owned & (first.feed_id < old.first_feed_id))
    has_timestamp = old.updated_at.isNotNull()
    current = F.struct(
        *(old[name].alias(name) for name in VERSION_COLUMNS),
        F.when(has_feed_version, old.version_feed_id).alias("feed_id"),
    )
    wins_tie = (newest.updated_at == known.updated_at) & (
        newest.feed_id < known.feed_id
    )
    supersedes = (
        (newest.isNotNull() & known.isNull())
        | (newest.updated_at > known.updated_at)
        | wins_tie
    )
    undated, best = F.col("undated"), F.col("best")
    return (
        _match_with_feed_metadata(snapshot, digest_df, key_count)
        .withColumn("known", F.when(has_timestamp, current).otherwise(old.held_back))
        .filter(is_first | (supersedes & (is_feed_owned | has_timestamp)))
        .withColumn("best", F.when(supersedes, newest).otherwise(known))
        .withColumn(
            "undated", F.when(is_first, first.undated).when(~has_timestamp, current)
        )
        .withColumn("version", F.coalesce(undated, best))
        .select(
            *versioned_record_columns(F.col("version"), is_first, synced_at),
            F.when(is_first, first.feed_id)
            .otherwise(old.first_feed_id)
            .alias("first_feed_id"),
            F.col("version.feed_id").alias("version_feed_id"),
            F.when(undated.isNotNull(), best).alias("held_back"),
            F.when(slot_token_id().isNull(), F.col("slot")).alias("keyless"),
        )
    )


def _match_with_feed_metadata(
    snapshot: TableSnapshot, digest_df: DataFrame, key_count: int
) -> DataFrame:
    """Run `join_stored_records` with feed metadata, excluding keyless rows already applied."""
    keys_df = digest_df.withColumn("token_id", slot_token_id())
    metadata_df = snapshot.read_near(
        MERGED_FEED_RECORDS, keys_df, RECORD_KEY, key_count
    )
    stored_df = snapshot.read_near(TOKEN_RECORDS, keys_df, RECORD_KEY, key_count)
    stored_df = stored_df.join(
        metadata_df.select("id", *FEED_METADATA_TYPES), "id", "left"
    )
    applied_df = metadata_df.select(F.col("keyless").alias("slot")).dropna()
    pending_df = lookup(digest_df, applied_df, ["slot"], "left_anti")
    return join_stored_records(
        pending_df,
        stored_df,
        sorted({*STORED_COLUMNS, *VERSION_COLUMNS, *FEED_METADATA_TYPES}),
    )
