"""Recovery jobs that repair the central tables and then resync."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.errors import is_lock_error
from tallyfleet.operators.joins import lookup
from tallyfleet.plans.content import ContentProvider
from tallyfleet.plans.fleet import Fleet
from tallyfleet.plans.maintenance import clean_up, purge_lock_errors
from tallyfleet.plans.sync import sync
from tallyfleet.schemas import NODE_KEY, RECORD_KEY, TOKEN_RECORDS
from tallyfleet.sources.scratch import Scratch
from tallyfleet.sources.warehouse import Warehouse


def clean_up_and_resync(
    warehouse: Warehouse, fleet: Fleet, content: ContentProvider, as_of: datetime
) -> DataFrame:
    """Run the cleanup, resync every database, and return the change counts per node."""
    counts_before = (
        warehouse.read(TOKEN_RECORDS)
        .groupBy(*NODE_KEY)
        .agg(F.count("*").alias("before"))
    )
    clean_up(warehouse)
    change_counts = (
        sync(warehouse, fleet, content, as_of)
        .changes.groupBy(*NODE_KEY)
        .agg(
            F.count_if("inserted").alias("inserted_rows"),
            F.count_if(~F.col("inserted")).alias("updated_rows"),
        )
    )
    retained_count = F.col("after") - F.col("inserted_rows")
    # The cleanup verified that keys are unique, and a sync never inserts a key it can match.
    # Only nodes with a null in their key therefore need the shuffle of a distinct count.
    has_node_key = F.isnotnull("source_ip") & F.isnotnull("node_name")
    token = F.col("token_id")
    unique_tokens = F.count(F.when(has_node_key, token)) + F.count_distinct(
        F.when(~has_node_key, token)
    )
    return (
        warehouse.read(TOKEN_RECORDS)
        .groupBy(*NODE_KEY)
        .agg(
            F.count("*").alias("after"),
            F.count_if("ipfs_fetched").alias("fetched_rows"),
            unique_tokens.alias("unique_tokens"),
        )
        .join(counts_before, list(NODE_KEY), "left")
        .join(change_counts, list(NODE_KEY), "left")
        .fillna(0)
        .select(
            *NODE_KEY,
            (F.col("before") - retained_count).alias("removed_rows"),
            "inserted_rows",
            "updated_rows",
            (retained_count - F.col("updated_rows")).alias("unchanged_rows"),
            "fetched_rows",
            "unique_tokens",
        )
    )


def retry_lock_errors(
    warehouse: Warehouse,
    fleet: Fleet,
    content: ContentProvider,
    as_of: datetime,
    *,
    confirmed: bool
) -> DataFrame:
    """Purge records with lock errors, sync, and return each purged record with its key's outcome.

    `outcome` is 'fetched', 'locked' (another lock error), 'failed' (any other error) or 'gone'
    (not reloaded). The sync state is not reset, so a record stays missing until its database
    changes or the tables are cleaned up. If a fetcher is configured, the purged tokens are
    refetched from the stores and the results replace the lock errors.
    """
    is_locked = is_lock_error(F.col("ipfs_error"))
    purged = warehouse.read(TOKEN_RECORDS).filter(is_locked)
    counts = purge_lock_errors(warehouse, confirmed=confirmed)
    if content.fetcher:
        with Scratch(
            warehouse.spark
        ) as scratch, warehouse.transaction() as transaction:
            content.ask(purged, transaction, scratch, again=True)
    sync(warehouse, fleet, content, as_of)
    outcome = (
        F.when(F.bool_or("ipfs_fetched"), "fetched")
        .when(F.bool_or(is_locked), "locked")
        .otherwise("failed")
    )
    outcomes_by_key = (
        warehouse.read_near(TOKEN_RECORDS, purged, RECORD_KEY, counts["deleted"])
        .groupBy(*RECORD_KEY)
        .agg(outcome.alias("fate"))
    )
    return lookup(
        purged, outcomes_by_key, RECORD_KEY, row_key=TOKEN_RECORDS.key
    ).select(
        "id",
        *NODE_KEY,
        "token_id",
        "db_path",
        F.coalesce("fate", F.lit("gone")).alias("outcome"),
    )
