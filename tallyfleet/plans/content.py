"""Token content provider and standalone content fetch jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.numbers import zero_if_null
from tallyfleet.layout import FLEET_LAYOUT, Layout
from tallyfleet.operators.enrichment import (
    CONTENT_KEY,
    get_refreshed_records,
    resolve_attempts,
)
from tallyfleet.operators.fetching import (
    NO_PROGRAM_ERROR,
    Fetcher,
    build_fetch_requests,
)
from tallyfleet.operators.joins import prefilter_by_keys
from tallyfleet.operators.retries import (
    replay_retry_attempts,
    renumber_to_supersede,
    find_transient_failures,
)
from tallyfleet.operators.stores import with_program_path, with_store_path
from tallyfleet.plans.fleet import Fleet
from tallyfleet.schemas import FETCH_ATTEMPTS, SOURCE_STATE, TOKEN_RECORDS
from tallyfleet.sources.scratch import Scratch
from tallyfleet.sources.tables import create_empty_table
from tallyfleet.sources.warehouse import TableSnapshot, Transaction, Warehouse


@dataclass(frozen=True)
class ContentProvider:
    """Provides token content from recorded store responses and an optional live fetcher.

    Live responses are committed to the warehouse's `fetch_attempts` table, so later jobs do not
    repeat the request. Jobs read that table together with the `fetch_attempts` passed here. If
    `fs_entries` is set, each store is accessed through its node's store executable.
    """

    fetch_attempts: DataFrame | None = None
    fetcher: Fetcher | None = None
    fs_entries: DataFrame | None = None
    layout: Layout = FLEET_LAYOUT

    def recorded(self, snapshot: TableSnapshot) -> DataFrame:
        """Return the union of the supplied attempts and those saved in the warehouse."""
        saved_df = snapshot.read(FETCH_ATTEMPTS)
        return (
            saved_df
            if self.fetch_attempts is None
            else self.fetch_attempts.unionByName(saved_df)
        )

    def attempts_for(
        self, df: DataFrame, transaction: Transaction, scratch: Scratch
    ) -> DataFrame:
        """Return all attempts with a `broke_down` flag, fetching new tokens if a fetcher is set."""
        recorded_df = self.recorded(transaction).withColumn("broke_down", F.lit(False))
        if self.fetcher is None:
            return recorded_df
        return recorded_df.unionByName(self.ask(df, transaction, scratch).drop("calls"))

    def ask(
        self,
        df: DataFrame,
        transaction: Transaction,
        scratch: Scratch,
        again: bool = False,
    ) -> DataFrame:
        """Fetch the tokens in `df` that have no recorded attempt, or all of them if `again` is set.

        Saves and returns the new attempts. Those flagged `broke_down` are not store responses,
        so they are returned but not saved.
        """
        recorded_df = self.recorded(transaction)
        skip_df = recorded_df.limit(0) if again else recorded_df
        new_df = self.fetcher.call_all(
            build_fetch_requests(df, self._programs(df), skip_df)
        )
        new_df = scratch.keep(
            renumber_to_supersede(new_df, recorded_df) if again else new_df
        )
        transaction.append(
            FETCH_ATTEMPTS, new_df.filter(~F.col("broke_down")).drop("broke_down")
        )
        return new_df

    def out_of_reach(self, sources: DataFrame) -> DataFrame:
        """Return `db_path` and `problem` for sources that have a store but no store executable."""
        is_missing_executable = (
            F.col("ipfs_path").isNotNull() & F.col("program_path").isNull()
        )
        unreachable_df = self._programs(sources).filter(is_missing_executable)
        return unreachable_df.select(
            "db_path", F.lit(NO_PROGRAM_ERROR).alias("problem")
        )

    def _programs(self, df: DataFrame) -> DataFrame:
        """Find each store's executable, searching from `db_path` if present, else `ipfs_path`."""
        search_path = F.col("db_path" if "db_path" in df.columns else "ipfs_path")
        stores_df = df.select(search_path.alias("db_path"), "ipfs_path").distinct()
        if self.fs_entries is None:
            return stores_df.limit(0).withColumn(
                "program_path", F.lit(None).cast("string")
            )
        return with_program_path(stores_df, self.fs_entries, self.layout)


def fetch_missing_content(
    warehouse: Warehouse, fleet: Fleet, fetcher: Fetcher
) -> DataFrame:
    """Fetch every token in the fleet that has never been requested from its store.

    Returns the outcomes. Each call is appended to the warehouse's `fetch_attempts`, so a rerun
    makes no new requests.
    """
    spark = warehouse.spark
    provider = ContentProvider(None, fetcher, fleet.fs_entries, fleet.layout)
    with Scratch(spark) as scratch, warehouse.transaction() as transaction:
        intake = fleet.open(create_empty_table(spark, SOURCE_STATE), scratch)
        sources_df = scratch.keep(
            with_store_path(intake.sources, fleet.fs_entries, fleet.layout)
        )
        return resolve_attempts(
            provider.ask(intake.rows_of(sources_df), transaction, Scratch(spark))
        )


def refetch_content(warehouse: Warehouse, provider: ContentProvider) -> DataFrame:
    """Update every record with its fetch outcome, even a failure, and return the changed records.

    With a fetcher, every store is queried again. Records of unreachable stores are left unchanged.
    """
    records_df = warehouse.read(TOKEN_RECORDS)
    with Scratch(warehouse.spark) as scratch, warehouse.transaction() as transaction:
        if provider.fetcher:
            attempts_df = provider.ask(records_df, transaction, scratch, again=True)
            attempts_df = attempts_df.filter(~F.col("broke_down"))
        else:
            attempts_df = provider.recorded(transaction)
        changes_df = get_refreshed_records(records_df, resolve_attempts(attempts_df))
        return transaction.upsert(TOKEN_RECORDS, changes_df)


def retry_transient_fetches(
    warehouse: Warehouse, provider: ContentProvider
) -> DataFrame:
    """Retry fetches that ended in a lock error or timeout, and backfill the unfetched records.

    Without a fetcher, the responses recorded after each failure are replayed. The new outcomes
    supersede the old ones for all later jobs and are committed atomically with the records.
    Returns each outcome with its `calls_made` and `records_repaired`.
    """
    join_keys = list(CONTENT_KEY)
    with Scratch(warehouse.spark) as scratch, warehouse.transaction() as transaction:
        recorded_df = provider.recorded(transaction)
        failures_df, counts = scratch.keep_and_measure(
            find_transient_failures(recorded_df), pairs=F.count("*")
        )
        if provider.fetcher:
            attempts_df = provider.ask(failures_df, transaction, scratch, again=True)
        else:
            history_df = prefilter_by_keys(
                recorded_df, failures_df, join_keys, counts["pairs"]
            )
            attempts_df = renumber_to_supersede(
                replay_retry_attempts(failures_df, history_df), history_df
            )
            attempts_df = transaction.append(FETCH_ATTEMPTS, attempts_df)
        calls_df = attempts_df.groupBy(*join_keys).agg(
            F.sum("calls").cast("int").alias("calls_made")
        )
        outcomes_df = scratch.keep(
            resolve_attempts(attempts_df).join(calls_df, join_keys)
        )

        records_df = transaction.read_near(
            TOKEN_RECORDS, failures_df, ["token_id"], counts["pairs"]
        )
        unfetched_df = records_df.filter(~F.col("ipfs_fetched").eqNullSafe(True))
        changes_df = get_refreshed_records(
            unfetched_df, outcomes_df.filter("ipfs_fetched")
        )
        repair_counts_df = (
            transaction.upsert(TOKEN_RECORDS, changes_df).groupBy(*join_keys).count()
        )
        return Scratch(warehouse.spark).keep(
            outcomes_df.join(repair_counts_df, join_keys, "left").select(
                "ipfs_path",
                "token_id",
                "calls_made",
                "ipfs_fetched",
                "ipfs_data",
                "ipfs_error",
                zero_if_null("count").alias("records_repaired"),
            )
        )
