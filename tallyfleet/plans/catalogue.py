"""Catalogue job that maintains the name, number and creator of every fungible token."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.numbers import total
from tallyfleet.functions.times import timestamp_literal
from tallyfleet.operators.catalogue import (
    ISSUER_STORE,
    PARSED,
    build_catalogue_upserts,
    classify_token_ids,
)
from tallyfleet.plans.content import ContentProvider
from tallyfleet.schemas import TOKEN_INFO
from tallyfleet.sources.exports import ReportFolder
from tallyfleet.sources.scratch import Scratch
from tallyfleet.sources.warehouse import Warehouse


def sync_catalogue(
    warehouse: Warehouse,
    ft_tokens: DataFrame,
    provider: ContentProvider,
    as_of: datetime,
    store_path: str = ISSUER_STORE,
) -> dict:
    """Upsert each token in `ft_tokens` whose content parses, and return the outcome counts.

    A failure never removes or alters an entry. The report lists every skipped ID with the reason.
    """
    _create_or_migrate_table(warehouse, as_of)
    is_parsed = F.col("outcome") == PARSED
    id_count = F.col("listed")
    report = ReportFolder.of_job(warehouse, "catalogue")
    with Scratch(warehouse.spark) as scratch, warehouse.transaction() as transaction:
        requests_df = ft_tokens.withColumn("ipfs_path", F.lit(store_path))
        attempts_df = provider.attempts_for(requests_df, transaction, scratch)
        classified_df, counts = scratch.keep_and_measure(
            classify_token_ids(ft_tokens, attempts_df, store_path),
            total_ids=total(id_count),
            succeeded=total(F.when(is_parsed, id_count)),
            failed=total(F.when(~is_parsed, id_count)),
        )
        changes_df = build_catalogue_upserts(
            transaction.read(TOKEN_INFO), classified_df, as_of
        )
        transaction.upsert(TOKEN_INFO, changes_df)
        report.rows(
            "skipped_ids",
            classified_df.filter(~is_parsed).select("token_id", "outcome", id_count),
        )
    return report.figures(**counts)


def _create_or_migrate_table(warehouse: Warehouse, as_of: datetime) -> None:
    """Create the catalogue table, or backfill `last_updated` if an older table lacks it."""
    warehouse.create_missing(TOKEN_INFO)
    if "last_updated" not in warehouse.stored_columns(TOKEN_INFO):
        migrated_df = warehouse.read(TOKEN_INFO).withColumn(
            "last_updated", timestamp_literal(as_of)
        )
        with warehouse.transaction() as transaction:
            transaction.replace(TOKEN_INFO, migrated_df)
