"""Tests for how often jobs shuffle record payloads and how compactly they store them."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tallyfleet.operators.enrichment import resolve_attempts, enrich_with_content
from tallyfleet.operators.joins import has_hot_key
from tallyfleet.operators.merge.newest_wins import merge_newest
from tallyfleet.operators.merge.preserve_content import merge_preserving
from tallyfleet.plans.content import ContentProvider
from tallyfleet.plans.feed import merge_feed
from tallyfleet.plans.fleet import PreloadedNodes
from tallyfleet.plans.maintenance import clean_up
from tallyfleet.plans.metadata_sync import sync_metadata
from tallyfleet.plans.sync import sync
from tallyfleet.queries.snapshot import listed_nodes, retired_nodes
from tallyfleet.queries.syncs import sync_changed_sources
from tallyfleet.schemas import (
    FETCH_ATTEMPTS,
    FS_ENTRIES,
    NODE_TOKENS,
    RECORD_FEED,
    TOKEN_COLUMNS,
    TOKEN_RECORDS,
    Table,
)
from tallyfleet.sources import partitions
from tallyfleet.sources.tables import conform_to_schema, create_empty_table
from tests.helpers import NOW, assert_same_rows, at, create_dataframe, rows_of

ROWS = 2000
PAYLOAD_BYTES = 4096


def create_large_payload_df(
    spark, table: Table, payload_column: str, **column_values
) -> DataFrame:
    """Generate synthetic rows whose size is dominated by `payload_column`, even after shuffle compression."""
    row_id = F.col("id")
    chunks = F.transform(
        F.sequence(F.lit(1), F.lit(PAYLOAD_BYTES // 128)),
        lambda chunk_no: F.sha2(F.concat_ws("/", row_id, chunk_no), 512),
    )
    columns = {
        "feed_id": row_id,
        "row_id": row_id,
        "token_id": F.concat(F.lit("t"), row_id),
        "source_ip": F.concat(F.lit("ip"), row_id % 2),
        "node_name": F.concat(F.lit("n"), row_id % 100),
        **{name: F.when(row_id >= 0, value) for name, value in column_values.items()},
        payload_column: F.array_join(chunks, ""),
    }
    return conform_to_schema(
        spark.range(0, ROWS, numPartitions=4).withColumns(columns), table
    )


@pytest.fixture
def bulk_shuffles(spark, configure):
    """Return a function that runs a job and counts how many times it shuffles the payload."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    spark_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    def count_payload_shuffles(job) -> int:
        bytes_before = get_shuffle_write_bytes()
        job()
        return round(
            (get_shuffle_write_bytes() - bytes_before) / (ROWS * PAYLOAD_BYTES)
        )

    return count_payload_shuffles


@pytest.fixture
def filled(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace(
            TOKEN_RECORDS, create_large_payload_df(spark, TOKEN_RECORDS, "ipfs_data")
        )
    return warehouse


def test_has_hot_key_detects_only_keys_exceeding_task_size(spark):
    df = spark.range(90_000)
    assert has_hot_key(df, [F.greatest("id", F.lit(30_000))])
    assert not has_hot_key(df, [F.col("id") % 1000])
    assert not has_hot_key(df.limit(0), ["id"])


def test_cleanup_shuffles_records_once(filled, bulk_shuffles):
    assert bulk_shuffles(lambda: clean_up(filled)) == 1
    assert filled.read(TOKEN_RECORDS).count() == ROWS


def test_inserts_are_shuffled_once_for_merge_and_once_for_write(
    spark, warehouse, bulk_shuffles, monkeypatch
):
    monkeypatch.setattr(partitions, "MIN_PARTITIONED_ROWS", 1)
    feed_df = create_large_payload_df(spark, RECORD_FEED, "ipfs_data", updated_at=NOW)
    assert bulk_shuffles(lambda: merge_feed(warehouse, feed_df, NOW)) == 2
    records_df = warehouse.read(TOKEN_RECORDS)
    assert records_df.select("id").distinct().count() == ROWS
    assert len(records_df.inputFiles()) < 2 * partitions.NUM_BUCKETS


@pytest.mark.parametrize("merge", [merge_newest, merge_preserving])
def test_merge_without_skew_shuffles_incoming_rows_once(spark, bulk_shuffles, merge):
    stored_df = create_large_payload_df(
        spark, TOKEN_RECORDS, "did", updated_at=at(1)
    ).withColumn("did", F.lit("old"))
    incoming_df = create_large_payload_df(spark, RECORD_FEED, "did", updated_at=at(2))
    assert (
        bulk_shuffles(lambda: merge(stored_df, incoming_df, ["feed_id"], NOW).toArrow())
        == 1
    )


def test_metadata_sync_shuffles_records_once_for_merge_and_once_for_write(
    spark, odd_snapshot, filled, bulk_shuffles
):
    fleet = listed_nodes(spark, odd_snapshot)
    original_rows = rows_of(filled.read(TOKEN_RECORDS))
    assert bulk_shuffles(lambda: sync_metadata(filled, fleet, NOW)) == 2
    assert_same_rows(
        filled.read(TOKEN_RECORDS).filter(F.col("id") < ROWS), original_rows
    )


def test_enrichment_without_skew_shuffles_content_once(spark, bulk_shuffles):
    store_path = F.concat(F.lit("store"), F.col("id") % 7)
    attempts_df = create_large_payload_df(
        spark,
        FETCH_ATTEMPTS,
        "stdout_text",
        ipfs_path=store_path,
        attempt_no=1,
        exit_code=0,
    )
    tokens_df = spark.range(ROWS + 10).select(
        F.lit("db").alias("db_path"),
        F.col("id").alias("row_id"),
        F.when(F.col("id") % 5 > 0, F.concat(F.lit("t"), "id")).alias("token_id"),
        F.when(F.col("id") % 3 > 0, store_path).alias("ipfs_path"),
    )
    enriched_df = enrich_with_content(
        tokens_df, resolve_attempts(attempts_df), skewed=False
    )
    assert bulk_shuffles(enriched_df.toArrow) == 1
    assert_same_rows(
        enriched_df,
        rows_of(enrich_with_content(tokens_df, resolve_attempts(attempts_df))),
    )


def test_attempts_aggregate_after_shuffle_and_enrichment_reuses_partitioning(
    spark, bulk_shuffles, capsys
):
    attempts_df = create_large_payload_df(
        spark, FETCH_ATTEMPTS, "stdout_text", ipfs_path="s", attempt_no=1, exit_code=0
    )
    tokens_df = attempts_df.selectExpr(
        "'db' AS db_path", "hash(token_id) AS row_id", "token_id", "ipfs_path"
    )
    outcomes_df = resolve_attempts(attempts_df, tasks=13)
    outcomes_df.explain()
    post_shuffle_plan, pre_shuffle_plan = capsys.readouterr().out.split("Exchange", 1)
    assert "min(call" in post_shuffle_plan and "min(call" not in pre_shuffle_plan
    enriched_df = enrich_with_content(tokens_df, outcomes_df, skewed=False)
    assert bulk_shuffles(enriched_df.toArrow) == 1
    assert enriched_df.rdd.getNumPartitions() == 13


def test_sync_shuffles_content_once_for_enrichment_and_once_for_merge_and_write(
    spark, warehouse, bulk_shuffles, monkeypatch
):
    monkeypatch.setattr(partitions, "MIN_PARTITIONED_ROWS", 1)
    # Synthetic file listing for a machine with a single node.
    db_path = "/fleet/vm/node/Ledger/ledger.db"
    store_path = "/fleet/vm/node/.ipfs"
    entries = [
        {
            "entry_path": db_path,
            "entry_kind": "file",
            "token_columns": list(TOKEN_COLUMNS),
        },
        {"entry_path": store_path, "entry_kind": "dir"},
        {"entry_path": f"{store_path}/blocks", "entry_kind": "dir"},
    ]
    tokens_df = create_large_payload_df(
        spark, NODE_TOKENS, "did", db_path=db_path, token_status=0
    )
    attempts_df = create_large_payload_df(
        spark,
        FETCH_ATTEMPTS,
        "stdout_text",
        ipfs_path=store_path,
        attempt_no=1,
        exit_code=0,
    )

    def run_sync(mtime_offset: int):
        listing = [
            entry | {"source_ip": "ip", "modified_at": at(mtime_offset)}
            for entry in entries
        ]
        fleet = PreloadedNodes(
            create_dataframe(spark, FS_ENTRIES, listing),
            tokens_df.withColumn("did", F.lit("d")),
        )
        return sync(warehouse, fleet, ContentProvider(attempts_df), NOW)

    assert bulk_shuffles(lambda: run_sync(0)) == 2
    resync_result = run_sync(60)
    assert (
        resync_result.figures["total_ipfs_success"] == ROWS
        and resync_result.changes.isEmpty()
    )
    records_df = warehouse.read(TOKEN_RECORDS).filter(
        F.length("ipfs_data") == PAYLOAD_BYTES
    )
    assert records_df.count() == records_df.select("id").distinct().count() == ROWS


def test_record_files_are_zstd_compressed_and_sorted_by_node(filled):
    for uri in filled.read(TOKEN_RECORDS).inputFiles():
        parquet_file = pq.ParquetFile(uri.removeprefix("file://"))
        node_keys = [
            (row["source_ip"], row["node_name"])
            for row in parquet_file.read().to_pylist()
        ]
        assert node_keys == sorted(node_keys)
        assert parquet_file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_metadata_sync_from_files_adds_no_extra_record_shuffles(
    spark, odd_snapshot, filled, bulk_shuffles
):
    fleet = retired_nodes(spark, odd_snapshot)
    assert bulk_shuffles(lambda: sync_metadata(filled, fleet, NOW)) == 2


def test_merge_without_skew_does_not_sort_before_shuffle(spark, capsys):
    stored_df = create_empty_table(spark, TOKEN_RECORDS)
    merge_newest(
        stored_df, create_large_payload_df(spark, RECORD_FEED, "did"), ["feed_id"], NOW
    ).explain()
    post_shuffle_plan, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "Aggregate" in post_shuffle_plan and "Sort" not in pre_shuffle_plan
