"""Streaming ingestion of raw rows from the node databases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfleet.operators.cleaning import clean_rows
from tallyfleet.operators.discovery import find_sources, with_sync_status
from tallyfleet.operators.enrichment import (
    CONTENT_COLUMNS,
    CONTENT_KEY,
    resolve_attempts,
    enrich_with_content,
)
from tallyfleet.operators.joins import prefilter_by_keys
from tallyfleet.operators.stores import with_store_path
from tallyfleet.operators.validation import with_validation_errors
from tallyfleet.schemas import (
    NODE_KEY,
    NODE_TOKENS,
    TOKEN_COLUMNS,
    TOKEN_RECORDS,
    Table,
)
from tallyfleet.sources.partitions import (
    scan_folders,
    find_matching_buckets,
    write_folder,
)
from tallyfleet.sources.scratch import Scratch
from tallyfleet.sources.tables import conform_to_schema
from tallyfleet.sources.warehouse import Transaction
from tallyfleet.streaming.sink import Sink

PREPARED_VALUE_COLUMNS = (
    *NODE_KEY,
    *TOKEN_COLUMNS,
    "db_last_modified",
    "ipfs_path",
    *CONTENT_COLUMNS,
    "validation_errors",
)
PREPARED_ROWS = Table(
    "prepared_rows",
    NODE_TOKENS.types_of(NODE_TOKENS.key)
    | TOKEN_RECORDS.types_of(PREPARED_VALUE_COLUMNS),
    key=NODE_TOKENS.key,
)
FETCH_OUTCOMES = Table(
    "outcomes",
    TOKEN_RECORDS.types_of([*CONTENT_KEY, *CONTENT_COLUMNS]),
    key=CONTENT_KEY,
    bucket_keys=("ipfs_path",),
)


def ingest_source_rows(
    node_tokens: DataFrame,
    sink: Sink,
    fs_entries: DataFrame,
    fetch_attempts: DataFrame,
    processed_dbs: DataFrame,
) -> StreamingQuery:
    """Clean, enrich and validate incoming rows from new or changed databases.

    Each row is appended to `PREPARED_ROWS` exactly once. The static inputs are read and the fetch
    attempts resolved at startup; each micro-batch scans only the buckets for its IPFS stores.
    """
    spark = node_tokens.sparkSession
    scratch = Scratch(spark)
    pending_df = with_sync_status(find_sources(fs_entries), processed_dbs).filter(
        "needs_sync"
    )
    sources_df, metrics = scratch.keep_and_measure(
        with_store_path(pending_df, fs_entries), sources=F.count("*")
    )
    attempts_df = prefilter_by_keys(
        fetch_attempts, sources_df, ["ipfs_path"], metrics["sources"]
    )
    folder = scratch.child(FETCH_OUTCOMES.name)
    write_folder(
        spark,
        FETCH_OUTCOMES,
        conform_to_schema(resolve_attempts(attempts_df), FETCH_OUTCOMES),
        folder,
    )

    def process_batch(
        transaction: Transaction, batch_df: DataFrame, row_count: int
    ) -> None:
        pruned_df = scan_folders(
            spark,
            FETCH_OUTCOMES,
            [folder],
            find_matching_buckets(FETCH_OUTCOMES, batch_df, CONTENT_KEY),
        )
        outcomes_df = prefilter_by_keys(pruned_df, batch_df, CONTENT_KEY, row_count)
        transaction.append(
            PREPARED_ROWS,
            with_validation_errors(enrich_with_content(batch_df, outcomes_df)),
        )

    return sink.commit(clean_rows(node_tokens, sources_df), process_batch)
