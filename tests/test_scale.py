"""Scalability tests for skew handling, shuffle size, pruning and predicate pushdown."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.operators import joins
from tallyfleet.operators.joins import MAX_BROADCAST_KEYS, lookup, prefilter_by_keys
from tallyfleet.operators.merge.matching import assign_new_ids
from tallyfleet.operators.merge.newest_wins import merge_newest
from tallyfleet.operators.merge.preserve_content import merge_preserving
from tallyfleet.operators.ordered import running_count, with_running_aggregates
from tallyfleet.plans.feed import merge_feed
from tallyfleet.plans.records import LAST_ID, upsert_changes
from tallyfleet.queries import logs, nodes, records, repairs
from tallyfleet.reports.audits import token_holders
from tallyfleet.schemas import RECORD_FEED, RECORD_KEY, TOKEN_RECORDS
from tallyfleet.sources import partitions
from tallyfleet.sources.partitions import BUCKET_COLUMN, NUM_BUCKETS
from tallyfleet.sources.tables import conform_to_schema
from tallyfleet.sources.warehouse import TableSnapshot
from tests.helpers import NOW, overwrite_table, create_dataframe

ROWS = 120_000
# Every third row has the hot key.
HOT_KEY_CONDITION = "id % 3 = 0"


@pytest.fixture
def skewed(spark, configure) -> DataFrame:
    """Return a DataFrame skewed on `key` and configure Spark to treat it as large."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    key = F.when(F.expr(HOT_KEY_CONDITION), "hot").otherwise(F.col("id").cast("string"))
    df = spark.range(0, ROWS, numPartitions=32)
    return df.withColumns(
        {"key": key, "payload": F.sha2(F.col("id").cast("string"), 256)}
    )


def assert_balanced(df: DataFrame, expected_rows: int = ROWS) -> None:
    """Assert that the row count matches and each partition holds under 10% of the rows."""
    partition_sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    assert partition_sizes.total() == expected_rows
    assert max(partition_sizes.values()) < expected_rows / 10


def to_records_df(df: DataFrame, table, version: int) -> DataFrame:
    columns = {
        "feed_id": F.col("id"),
        "token_id": F.col("key"),
        "source_ip": F.when(F.col("id") >= 0, "ip"),
        "node_name": F.when(F.col("id") >= 0, "node"),
        "updated_at": F.timestamp_seconds(F.lit(version)),
    }
    return conform_to_schema(df.withColumns(columns), table)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_lookup_splits_hot_key_unlike_plain_join(skewed):
    counts_df = skewed.groupBy("key").count()
    assert_balanced(lookup(skewed, counts_df, ["key"]))
    with pytest.raises(AssertionError):
        assert_balanced(skewed.join(counts_df, "key", "left"))


def test_lookup_distributes_null_keys_without_adaptive_execution(skewed, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    null_skewed_df = skewed.withColumn("key", F.nullif("key", F.lit("hot")))
    assert_balanced(
        lookup(null_skewed_df, skewed.groupBy("key").count(), ["key"], row_key=["id"])
    )


def test_token_holders_distributes_hot_token_across_partitions(skewed):
    records_df = to_records_df(skewed, TOKEN_RECORDS, 1).withColumn(
        "node_name", F.sha2(F.hex("id"), 256)
    )
    replicated_df = records_df.union(
        records_df.withColumn("node_name", F.reverse("node_name"))
    )
    assert_balanced(token_holders(replicated_df), 2 * ROWS)


def test_small_feed_prunes_buckets_and_skips_id_scan(
    spark, warehouse, plan_of, monkeypatch
):
    monkeypatch.setattr(partitions, "MIN_PARTITIONED_ROWS", 1)

    def make_record(record_id: int) -> dict:
        key = {
            "token_id": f"t{record_id}",
            "source_ip": "ip",
            "node_name": f"n{record_id % 200}",
        }
        return key | {"id": record_id, "feed_id": record_id}

    overwrite_table(warehouse, TOKEN_RECORDS, map(make_record, range(1000)))
    merge_feed(
        warehouse, create_dataframe(spark, RECORD_FEED, [make_record(1000)]), NOW
    )
    feed_df = create_dataframe(spark, RECORD_FEED, [make_record(7), make_record(1207)])
    pruned_df = warehouse.read_near(
        TOKEN_RECORDS, feed_df, RECORD_KEY, MAX_BROADCAST_KEYS + 1
    )
    plan = plan_of(pruned_df)
    assert (
        len(re.findall(rf"PartitionFilters: .*{BUCKET_COLUMN}", plan))
        == plan.count("ReadSchema")
        > 0
    )
    assert 5 <= pruned_df.count() < 100

    monkeypatch.delattr(TableSnapshot, "read_all_versions")
    assert merge_feed(warehouse, feed_df, NOW).count() == 1
    assert warehouse.read(TOKEN_RECORDS).select("id").distinct().count() == 1002


def test_hot_node_bucket_is_written_by_multiple_tasks(skewed, warehouse, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "300k"})
    df = skewed.withColumns({"node_name": F.col("key"), "ipfs_data": F.col("payload")})
    with warehouse.transaction() as transaction:
        transaction.replace(TOKEN_RECORDS, df)
    files_per_bucket = Counter(
        file.parent for file in Path(warehouse.root.path).glob("**/*.parquet")
    )
    assert len(files_per_bucket) == NUM_BUCKETS and max(files_per_bucket.values()) >= 8


def test_id_assignment_shuffles_only_inserted_records(skewed):
    changes_df = skewed.withColumns(
        {"slot": F.col("key"), "id": F.when(F.expr(HOT_KEY_CONDITION), F.col("id"))}
    )
    changes_df = changes_df.withColumns(
        dict.fromkeys(["source_ip", "node_name"], F.col("payload"))
    )
    updated_df = assign_new_ids(changes_df, F.lit(ROWS)).filter("NOT inserted")
    id_spans_df = updated_df.groupBy(F.spark_partition_id()).agg(
        (F.max("id") - F.min("id")).alias("span")
    )
    assert id_spans_df.agg(F.max("span")).first()[0] < ROWS / 32


def test_running_aggregates_split_hot_key(skewed):
    numbered_df = with_running_aggregates(
        skewed, ["key"], F.shiftright("id", 10), ["id"], place=running_count()
    )
    assert_balanced(numbered_df)
    assert numbered_df.filter(HOT_KEY_CONDITION).filter("place != id / 3 + 1").isEmpty()


def test_merge_splits_hot_key_with_many_stored_duplicates(skewed):
    stored_df = to_records_df(skewed, TOKEN_RECORDS, 1)
    incoming_df = to_records_df(skewed, RECORD_FEED, 2)
    assert_balanced(merge_newest(stored_df, incoming_df, ["feed_id"], NOW))
    changes_df = merge_preserving(stored_df, incoming_df, ["feed_id"], NOW)
    assert_balanced(changes_df)
    assert_balanced(assign_new_ids(changes_df, F.lit(ROWS)))


def test_merge_distributes_duplicate_rows_with_null_token_id(skewed):
    null_skewed_df = skewed.withColumn("key", F.nullif("key", F.lit("hot")))
    stored_df = to_records_df(null_skewed_df, TOKEN_RECORDS, 1)
    incoming_df = to_records_df(null_skewed_df, RECORD_FEED, 2)
    changes_df = merge_newest(stored_df, incoming_df, ["feed_id"], NOW)
    assert_balanced(changes_df)
    assert_balanced(assign_new_ids(changes_df, F.lit(ROWS)))


def test_in_place_merge_scales_tasks_with_row_count_despite_hot_node(
    skewed, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(joins, "MAX_TASK_ROWS", ROWS // 10)
    df = skewed.withColumn("key", F.col("payload"))
    node_name = F.greatest(F.substring("token_id", 1, 3), F.lit("8"))
    stored_df = to_records_df(df.filter("id % 2 = 0"), TOKEN_RECORDS, 1).withColumn(
        "node_name", node_name
    )
    incoming_df = to_records_df(df, RECORD_FEED, 2).withColumn("node_name", node_name)
    changes_df = merge_newest(stored_df, incoming_df, ["feed_id"], NOW, in_place=True)
    assert_balanced(assign_new_ids(changes_df, F.lit(ROWS)))


@pytest.mark.parametrize("hot_side", ["neither", "stored", "incoming"])
def test_in_place_merge_writes_same_records_and_ids_as_regular_merge(
    skewed, warehouse, hot_side
):
    def build_merge_input(
        side: str, table, version: int, excluded_remainder: int
    ) -> DataFrame:
        key = F.when(F.expr(HOT_KEY_CONDITION) & F.lit(side == hot_side), "hot").when(
            F.col("id") % 11 > 0, F.shiftright("id", 1).cast("string")
        )
        df = skewed.coalesce(4).filter(F.shiftright("id", 1) % 5 != excluded_remainder)
        node_name = F.nullif(F.substring("token_id", -2, 2), F.lit("13"))
        return to_records_df(df.withColumn("key", key), table, version).withColumn(
            "node_name", node_name
        )

    stored_df = build_merge_input("stored", TOKEN_RECORDS, 1, 0)
    incoming_df = build_merge_input("incoming", RECORD_FEED, 2, 1)

    def merge_and_upsert(in_place: bool) -> tuple:
        changes_df = merge_newest(
            stored_df, incoming_df, ["feed_id"], NOW, in_place=in_place
        )
        assert bool(partitions.get_copartition_columns(changes_df)) == (
            in_place and hot_side == "neither"
        )
        with warehouse.transaction() as transaction:
            transaction.marks[LAST_ID] = ROWS
            written_df = upsert_changes(transaction, changes_df)
        return written_df.toArrow().sort_by("id"), warehouse.marks[LAST_ID]

    assert merge_and_upsert(in_place=True) == merge_and_upsert(in_place=False)


def test_prefilter_broadcasts_keys_only_up_to_limit(skewed, plan_of):
    keys_df = skewed.filter("id < 3")
    filtered_df = prefilter_by_keys(skewed, keys_df, ["key"], MAX_BROADCAST_KEYS)
    assert (
        "hashpartitioning" not in plan_of(filtered_df)
        and filtered_df.count() == ROWS / 3 + 2
    )
    assert "Broadcast" not in plan_of(
        prefilter_by_keys(skewed, keys_df, ["key"], MAX_BROADCAST_KEYS + 1)
    )


def test_filters_and_projections_are_pushed_down(spark, snapshot, plan_of):
    plan = plan_of(records.sync_rate_by_hour(spark, snapshot))
    assert (
        "GreaterThan(synced_at," in plan
        and "ReadSchema: struct<synced_at:timestamp>" in plan
    )
    assert "StringContains(log_path,sync_main_)" in plan_of(
        logs.log_facts(spark, snapshot)
    )
    ids_df = nodes.clean_source_rows(spark, snapshot).select("did", "token_id")
    assert (
        "struct<db_path:string,did:string,token_id:string,token_status:int>"
        in plan_of(ids_df)
    )


@pytest.mark.parametrize(
    "query",
    [repairs.dedup_keep_latest, logs.log_recent_activity, nodes.resolve_fetch_attempts],
)
def test_window_group_limit_is_applied_before_shuffle(spark, snapshot, plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query(spark, snapshot)))
