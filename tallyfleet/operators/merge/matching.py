"""Logic shared by both merge policies: joining digests to stored records and assigning ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfleet.operators.joins import has_hot_key
from tallyfleet.schemas import NODE_KEY, TOKEN_RECORDS
from tallyfleet.sources.partitions import (
    SUB_BUCKET_COLUMN,
    NUM_SUB_BUCKETS,
    COPARTITION_COLUMNS,
    Partitioner,
    repartition_by_sub_bucket,
    compute_sub_bucket,
    get_copartition_columns,
)

# The node key comes first so that sorting clusters each node's rows, which improves compression.
SLOT_KEY = (*NODE_KEY, "slot")
# Number of salt values, and so the maximum number of tasks for one key's stored records.
KEY_SALTS = 4096


def slot(position: Column) -> Column:
    """Build a non-null grouping and join key from a row's token id.

    Rows with the same id share the slot '=ID'. A row with a null id must never match, so its
    slot is its own `position` as a JSON object, which also spreads such rows across all tasks.
    """
    return F.coalesce(F.concat(F.lit("="), "token_id"), F.to_json(position)).alias(
        "slot"
    )


def slot_token_id() -> Column:
    """Extract the token id from a digest's slot, or null if the row had no token id."""
    return F.when(F.col("slot").startswith("="), F.substr("slot", F.lit(2)))


def join_stored_records(
    digest: DataFrame,
    stored: DataFrame,
    columns: Sequence[str],
    only_if: Column | None = None,
    whole_table: bool = False,
    place: Partitioner | None = None,
) -> DataFrame:
    """Join each digest to its key's stored records, adding their `columns` as the struct `old`.

    `old` is null for keys with no stored record. Digests that fail `only_if` are dropped where
    doing so avoids shuffling them; the predicate may use `oldest_stored`, the key's minimum
    `updated_at`. The stored keys are scanned eagerly to check whether the join needs salting.
    With `whole_table`, unmatched stored records are also returned, with null digest values.

    If `place`, the partitioner used for the digests, is given, the stored records are
    co-partitioned with them. The result then keeps `COPARTITION_COLUMNS`, unless a hot key
    forces a reshuffle.
    """
    if not whole_table:
        stored = stored.filter(F.col("token_id").isNotNull())
    stored_records = stored.select(
        slot(F.struct("id")), *NODE_KEY, F.struct(*columns).alias("old")
    )
    join_keys, left_df = list(SLOT_KEY), digest
    if has_hot_key(stored_records, join_keys):
        stored_records = stored_records.withColumn(
            "salt", F.pmod(F.hash("old.id"), F.lit(KEY_SALTS))
        )
        digest = digest.drop(*COPARTITION_COLUMNS)
        join_keys = [*join_keys, "salt"]
        left_df = _explode_salts(digest, stored_records, only_if)
    elif place:
        join_keys = [*COPARTITION_COLUMNS, *join_keys]
        stored_records = place(stored_records)
    joined = left_df.join(stored_records, join_keys, "full" if whole_table else "left")
    return joined.select(*digest.columns, "old")


def _explode_salts(
    digest: DataFrame, salted_records: DataFrame, only_if: Column | None
) -> DataFrame:
    """Replicate each digest per `salt` in its key's stored records, or keep one row if none exist.

    Spark cannot split skewed partitions on the stored side of an outer join. The stored records
    are therefore salted by id, and this preliminary, narrow join finds each digest's salts.
    """
    stored_keys = salted_records.groupBy(*SLOT_KEY).agg(
        F.collect_set("salt").alias("salts"),
        F.min("old.updated_at").alias("oldest_stored"),
    )
    digest_with_salts = digest.join(stored_keys, list(SLOT_KEY), "left")
    if only_if is not None:
        digest_with_salts = digest_with_salts.filter(F.col("salts").isNull() | only_if)
    return digest_with_salts.withColumn("salt", F.explode_outer("salts"))


def assign_new_ids(changes: DataFrame, max_id: Column) -> DataFrame:
    """Assign ids greater than `max_id` to changes with a null id, and flag them as `inserted`.

    Rows are hashed into sub-buckets, and each generates ids with a stride of `NUM_SUB_BUCKETS`.
    This needs no global sort and is deterministic across task retries. Inserts are returned
    partitioned for writing. Updates are not shuffled, but `changes` is read more than once.
    Changes that already have `COPARTITION_COLUMNS` are read once and not shuffled at all.
    """

    def compute_id(sequence_no: Column) -> Column:
        return (
            max_id
            + 1
            + (sequence_no.cast("bigint") - 1) * NUM_SUB_BUCKETS
            + F.col(SUB_BUCKET_COLUMN)
        )

    flagged = changes.withColumn("inserted", F.col("id").isNull())
    if get_copartition_columns(changes):
        window = Window.partitionBy(*COPARTITION_COLUMNS).orderBy(*SLOT_KEY)
        sequence_no = F.count_if("inserted").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return flagged.withColumn("id", F.coalesce("id", compute_id(sequence_no))).drop(
            *COPARTITION_COLUMNS, "slot"
        )
    sequence_no = F.row_number().over(
        Window.partitionBy(SUB_BUCKET_COLUMN).orderBy(*SLOT_KEY)
    )
    return (
        repartition_by_sub_bucket(TOKEN_RECORDS, flagged.filter("inserted"), SLOT_KEY)
        .withColumn("id", compute_id(sequence_no))
        .drop(SUB_BUCKET_COLUMN)
        .union(flagged.filter(~F.col("inserted")))
        .drop("slot")
    )


def get_id_range_size(changes: DataFrame) -> int:
    """Return the size of the id range that `assign_new_ids` may use for these changes."""
    sub_bucket_counts = (
        changes.filter(F.col("id").isNull())
        .groupBy(compute_sub_bucket(TOKEN_RECORDS, SLOT_KEY))
        .count()
    )
    return NUM_SUB_BUCKETS * (sub_bucket_counts.agg(F.max("count")).first()[0] or 0)


def change_columns(**overrides: Column) -> list[Column]:
    """Build the change columns for a joined digest, keeping old values unless overridden."""
    overrides |= {
        "token_id": slot_token_id(),
        **{name: F.col(name) for name in SLOT_KEY},
    }
    column_names = (*TOKEN_RECORDS.columns, "slot")
    return [
        overrides.get(name, F.col(f"old.{name}")).alias(name) for name in column_names
    ]
