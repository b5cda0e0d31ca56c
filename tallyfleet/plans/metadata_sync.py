"""Fast metadata-only sync of token ownership, and the backfill of the remaining columns."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.operators.enrichment import (
    CONTENT_KEY,
    resolve_attempts,
    enrich_with_content,
)
from tallyfleet.operators.joins import lookup, prefilter_by_keys
from tallyfleet.operators.merge.preserve_content import merge_preserving
from tallyfleet.operators.ordered import top_n_per_group
from tallyfleet.operators.stores import with_store_path
from tallyfleet.operators.validation import with_validation_errors
from tallyfleet.plans.checks import JobError
from tallyfleet.plans.content import ContentProvider
from tallyfleet.plans.fleet import Fleet
from tallyfleet.plans.records import rewrite_with_changes
from tallyfleet.schemas import (
    METADATA_ONLY_ERROR,
    METADATA_ONLY_STATUS,
    NODE_KEY,
    NODE_TOKENS,
    RECORD_KEY,
    SOURCE_STATE,
    TOKEN_RECORDS,
)
from tallyfleet.sources.exports import ReportFolder
from tallyfleet.sources.scratch import COMPACT_CODEC, Scratch
from tallyfleet.sources.tables import create_empty_table
from tallyfleet.sources.warehouse import Warehouse


def sync_metadata(
    warehouse: Warehouse, fleet: Fleet, as_of: datetime, real_status: bool = False
) -> dict:
    """Merge token ids and owners from all databases, changed or not, and return the metrics.

    Existing content is preserved. Records without content get a placeholder status, or their
    source status if `real_status` is set. The state table is not updated, so a full sync still
    reads these databases. The job fails only if databases exist and none is readable.
    """
    spark = warehouse.spark
    report = ReportFolder.of_job(warehouse, "metadata_sync")
    with Scratch(
        spark, COMPACT_CODEC
    ) as scratch, warehouse.transaction() as transaction:
        empty_state = create_empty_table(spark, SOURCE_STATE)
        reader = fleet.open(
            empty_state, scratch, columns=("did", "token_id", "token_status")
        )
        source_count, failed_count = reader.sources.agg(
            F.count("*"), F.count("problem")
        ).first()
        if failed_count:
            unreadable = reader.sources.filter(F.col("problem").isNotNull())
            report.rows(
                "failed_sources", unreadable.select("db_path", "source_ip", "problem")
            )
            if failed_count == source_count:
                raise JobError(f"None of the {source_count} databases could be read.")
        stored = transaction.read(TOKEN_RECORDS)
        rows = reader.rows_of(reader.sources)
        merged = compute_metadata_changes(
            stored, rows, as_of, real_status, whole_table=True
        )
        rewrite_with_changes(transaction, merged)
    return report.figures(
        sources_succeeded=source_count - failed_count,
        sources_failed=failed_count,
        success_rate=100 * (source_count - failed_count) / max(source_count, 1),
    )


def compute_metadata_changes(
    stored: DataFrame,
    cleaned: DataFrame,
    as_of: datetime,
    real_status: bool = False,
    whole_table: bool = False,
) -> DataFrame:
    """Merge only token ids and owners, and return the changes, or all rows if `whole_table`."""
    metadata_overrides = {
        "token_status": (
            F.col("token_status") if real_status else F.lit(METADATA_ONLY_STATUS)
        ),
        "ipfs_data": F.lit(None).cast("string"),
        "ipfs_fetched": F.lit(False),
        "ipfs_error": F.lit(METADATA_ONLY_ERROR),
    }
    incoming = cleaned.withColumns(metadata_overrides)
    return merge_preserving(stored, incoming, NODE_TOKENS.key, as_of, whole_table)


def is_stub() -> Column:
    """Return a predicate for metadata-only records, which only `complete_stubs` backfills."""
    return (
        (F.col("token_status") == METADATA_ONLY_STATUS)
        & F.isnull("updated_at")
        & F.isnull("ipfs_path")
        & ~F.col("ipfs_fetched").eqNullSafe(True)
    )


def complete_stubs(
    warehouse: Warehouse, fleet: Fleet, content: ContentProvider
) -> DataFrame:
    """Backfill each stub from its node's latest row for the token, and return those records.

    Every column except the id and sync time is overwritten, even if the fetch failed. Only the
    latest rows are enriched. The report counts the backfilled and remaining stubs.
    """
    with Scratch(warehouse.spark) as scratch, warehouse.transaction() as transaction:
        stubs, counts = scratch.keep_and_measure(
            transaction.read(TOKEN_RECORDS)
            .filter(is_stub())
            .select("id", "synced_at", *RECORD_KEY),
            stubs=F.count("*"),
        )
        latest_rows = scratch.keep(
            _get_latest_rows(fleet, stubs, counts["stubs"], scratch)
        )
        attempts = content.attempts_for(latest_rows, transaction, scratch)
        outcomes = resolve_attempts(
            prefilter_by_keys(attempts, latest_rows, CONTENT_KEY, counts["stubs"])
        )
        prepared = with_validation_errors(enrich_with_content(latest_rows, outcomes))
        backfilled = lookup(stubs, prepared, RECORD_KEY, "inner").select(
            *TOKEN_RECORDS.columns
        )
        backfilled = transaction.upsert(TOKEN_RECORDS, backfilled)
    backfilled_count = backfilled.count()
    report = ReportFolder.of_job(warehouse, "complete_stubs")
    report.figures(
        stubs_filled=backfilled_count,
        stubs_remaining=counts["stubs"] - backfilled_count,
    )
    return backfilled


def _get_latest_rows(
    fleet: Fleet, stubs: DataFrame, stub_count: int, scratch: Scratch
) -> DataFrame:
    """Return the latest cleaned row per stub key, with its store path. Ties keep the first row."""
    reader = fleet.open(create_empty_table(stubs.sparkSession, SOURCE_STATE), scratch)
    stub_sources = reader.sources.join(
        stubs.select(*NODE_KEY).distinct(), list(NODE_KEY), "left_semi"
    )
    sources, counts = scratch.keep_and_measure(
        with_store_path(stub_sources, fleet.fs_entries, fleet.layout).filter(
            F.isnull("problem")
        ),
        sources=F.count("*"),
    )
    rows = reader.clean(
        prefilter_by_keys(reader.raw_rows, sources, ["db_path"], counts["sources"]),
        sources,
    )
    rows = prefilter_by_keys(rows, stubs, RECORD_KEY, stub_count)
    latest_rows = top_n_per_group(
        rows, RECORD_KEY, [F.desc_nulls_last("updated_at"), *NODE_TOKENS.key], 1
    )
    stub_keys = stubs.select(*RECORD_KEY).distinct()
    return latest_rows.drop("place").join(stub_keys, list(RECORD_KEY), "left_semi")
