"""Newest-wins merge policy: a stored record is only replaced by a newer version."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.times import timestamp_literal
from tallyfleet.operators.joins import has_hot_key
from tallyfleet.operators.merge.matching import (
    SLOT_KEY,
    change_columns,
    join_stored_records,
    slot,
)
from tallyfleet.schemas import NODE_KEY, TOKEN_RECORDS
from tallyfleet.sources.partitions import (
    Partitioner,
    build_shared_partitioner,
    get_copartition_columns,
)

# Version columns are overwritten by a newer version; origin columns are set only on insert.
VERSION_COLUMNS = (
    "did",
    "updated_at",
    "token_status",
    "parent_token_id",
    "token_value",
    "ipfs_data",
    "ipfs_fetched",
    "ipfs_error",
    "db_last_modified",
    "validation_errors",
)
ORIGIN_COLUMNS = ("created_at", "db_path", "ipfs_path")
# The only columns this policy needs from a stored record.
STORED_COLUMNS = ("id", "updated_at", "synced_at", *ORIGIN_COLUMNS)


def merge_newest(
    stored: DataFrame,
    incoming: DataFrame,
    order: Sequence[str],
    synced_at: datetime,
    in_place: bool = False,
) -> DataFrame:
    """Return the changes from upserting the incoming rows in `order`, keeping newer versions.

    A row updates every stored record with the same key and a strictly earlier `updated_at`; a
    null on either side prevents the update. If the key is not stored, the row is inserted and
    later rows can update it. Rows with a null token id are always inserted. Rows with equal
    `order` values are duplicates and count once.

    With `in_place`, the merge runs in the tasks that will write its changes. The changes then
    include `COPARTITION_COLUMNS` and are written without another shuffle. A hot key disables
    this optimisation.
    """
    old = F.col("old")
    latest_updated_at = F.col("newest.updated_at")
    is_skewed = has_hot_key(incoming, [*NODE_KEY, slot(F.struct(*order))])
    partitioner = None
    if in_place and not is_skewed:
        partitioner = build_shared_partitioner(
            TOKEN_RECORDS, SLOT_KEY, incoming, stored
        )
    joined = join_stored_records(
        build_latest_digest(incoming, order, skewed=is_skewed, place=partitioner),
        stored,
        STORED_COLUMNS,
        only_if=latest_updated_at > F.col("oldest_stored"),
        place=partitioner,
    )
    version = F.coalesce(F.when(old.isNull(), F.col("first.undated")), "newest")
    return joined.filter(old.isNull() | (latest_updated_at > old.updated_at)).select(
        *versioned_record_columns(version, old.isNull(), synced_at),
        *get_copartition_columns(joined),
    )


def build_latest_digest(
    incoming: DataFrame,
    order: Sequence[str],
    *extra_columns: str,
    skewed: bool = True,
    place: Partitioner | None = None,
) -> DataFrame:
    """Aggregate each key to its `first` row's origin columns and its `newest` version.

    Ties go to the earliest row in `order`. A first row with a null `updated_at` can never be
    replaced, so its version is kept as well. Each of these structs also includes `extra_columns`.

    A digest is larger than a row and requires a sort. With `skewed=False`, rows are therefore
    shuffled before any aggregation, using the `place` partitioner if given.
    """
    position = F.struct(*order)
    updated_at = F.col("updated_at")
    version = F.struct(*VERSION_COLUMNS, *extra_columns)
    undated_version = F.when(updated_at.isNull(), version).alias("undated")
    first_row = F.struct(*ORIGIN_COLUMNS, *extra_columns, undated_version)
    newest_first = F.when(
        updated_at.isNotNull(), F.struct(-F.unix_micros(updated_at), position)
    )
    keyed_rows = incoming.withColumn("slot", slot(position))
    if not skewed:
        keyed_rows = place(keyed_rows) if place else keyed_rows.repartition(*SLOT_KEY)
    return keyed_rows.groupBy(*get_copartition_columns(keyed_rows), *SLOT_KEY).agg(
        F.min_by(first_row, position).alias("first"),
        F.min_by(version, newest_first).alias("newest"),
    )


def versioned_record_columns(
    version: Column, use_new_origin: Column, synced_at: datetime
) -> list[Column]:
    """Build the record columns for a joined `build_latest_digest` row, applying `version`.

    Origin columns come from the first incoming row where `use_new_origin` is true, and from the
    stored record otherwise.
    """
    old, first_row = F.col("old"), F.col("first")
    return change_columns(
        synced_at=F.when(old.isNull(), timestamp_literal(synced_at)).otherwise(
            old.synced_at
        ),
        **{
            name: F.when(use_new_origin, first_row[name]).otherwise(old[name])
            for name in ORIGIN_COLUMNS
        },
        **{name: version[name] for name in VERSION_COLUMNS},
    )
