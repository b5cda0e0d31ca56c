from random import Random

import pytest
from pyspark.sql import functions as F

from tallyfleet.operators import joins
from tallyfleet.operators.merge.matching import assign_new_ids
from tallyfleet.operators.merge.newest_wins import merge_newest
from tallyfleet.plans import feed, maintenance
from tallyfleet.queries import syncs
from tallyfleet.queries.snapshot import read_records_with_old_id
from tallyfleet.schemas import RECORD_FEED, TOKEN_RECORDS
from tallyfleet.sources import partitions
from tests import odd_snapshot, row_by_row
from tests.helpers import (
    NOW,
    assert_same_rows,
    at,
    index_by_key,
    overwrite_table,
    create_dataframe,
    rows_of,
    read_stored_rows,
)

MERGE_POLICIES = {
    "newest": (feed.merge_feed, row_by_row.newest_wins),
    "preserve": (feed.merge_feed_preserving, row_by_row.preserve_content),
}


def make_record(token_id, version=None, **overrides) -> dict:
    updated_at = None if version is None else at(version)
    key = {"token_id": token_id, "source_ip": "ip", "node_name": "node"}
    return key | {"updated_at": updated_at, "ipfs_fetched": False} | overrides


def create_feed_df(spark, *rows: dict):
    return create_dataframe(
        spark, RECORD_FEED, [{"feed_id": i} | row for i, row in enumerate(rows)]
    )


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("policy", MERGE_POLICIES)
def test_merge_matches_row_by_row_reference(
    spark, warehouse, monkeypatch, policy, seed
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", seed * 1000)
    monkeypatch.setattr(partitions, "MIN_PARTITIONED_ROWS", 1 + seed * 1000)
    rng = Random(seed)
    stored = odd_snapshot.token_records(rng)[:90]
    incoming = odd_snapshot.record_feed(rng)
    merge_job, reference_merge = MERGE_POLICIES[policy]
    before = overwrite_table(warehouse, TOKEN_RECORDS, stored)
    merge_job(
        warehouse, create_dataframe(spark, RECORD_FEED, incoming).repartition(3), NOW
    )
    expected = reference_merge(stored, row_by_row.deduplicate_and_sort_feed(incoming))
    assert_same_rows(read_records_with_old_id(warehouse, before), expected)


def test_preserve_content_merge_matches_reference_on_snapshot(spark, any_snapshot):
    incoming = row_by_row.deduplicate_and_sort_feed(
        read_stored_rows(any_snapshot, RECORD_FEED)
    )
    expected = row_by_row.preserve_content(
        read_stored_rows(any_snapshot, TOKEN_RECORDS), incoming
    )
    assert_same_rows(syncs.merge_preserve_content(spark, any_snapshot), expected)


def test_merge_updates_only_when_version_is_strictly_newer(spark):
    versions = {
        "newer": (5, 7),
        "tie": (5, 5),
        "older": (5, 3),
        "a": (5, None),
        "b": (None, 7),
    }
    stored, incoming = [], []
    for record_id, (token_id, (stored_version, incoming_version)) in enumerate(
        versions.items()
    ):
        stored.append(
            make_record(token_id, stored_version, id=record_id, db_path="first")
        )
        incoming.append(
            make_record(token_id, incoming_version, did="new", db_path="second")
        )
    changes_df = merge_newest(
        create_dataframe(spark, TOKEN_RECORDS, stored),
        create_feed_df(spark, *incoming),
        ["feed_id"],
        NOW,
    )
    assert index_by_key(changes_df, "token_id", "did", "db_path") == {
        "newer": ("new", "first")
    }


def test_new_key_keeps_first_db_path_and_first_version_with_null_timestamp(spark):
    versions = [("t", 3, "a"), ("t", 7, "b"), ("t", 7, "c"), ("t", None, "d")]
    versions += [("u", None, "a"), ("u", 5, "b")]
    incoming = [
        make_record(token_id, version, did=tag, db_path=tag)
        for token_id, version, tag in versions
    ]
    changes_df = merge_newest(
        create_dataframe(spark, TOKEN_RECORDS, []),
        create_feed_df(spark, *incoming),
        ["feed_id"],
        NOW,
    )
    assert index_by_key(changes_df, "token_id", "did", "db_path") == {
        "t": ("b", "a"),
        "u": ("a", "a"),
    }


def test_new_ids_are_unique_and_independent_of_partitioning(spark):
    changes_df = create_dataframe(
        spark, TOKEN_RECORDS, [make_record(f"t{i}") for i in range(3000)]
    )
    changes_df = changes_df.withColumn("slot", F.col("token_id"))
    first_ids, second_ids = (
        index_by_key(
            assign_new_ids(changes_df.repartition(num_partitions), F.lit(40)),
            "token_id",
            "id",
        )
        for num_partitions in (1, 7)
    )
    assert first_ids == second_ids
    assert len(set(first_ids.values())) == 3000 and min(first_ids.values()) > 40


def test_deleted_record_ids_are_not_reused(spark, warehouse):
    overwrite_table(
        warehouse, TOKEN_RECORDS, [make_record("t", id=10**12, ipfs_error="repo.lock")]
    )
    maintenance.purge_lock_errors(warehouse, confirmed=True)
    (inserted,) = rows_of(
        feed.merge_feed(warehouse, create_feed_df(spark, make_record("t")), NOW)
    )
    assert inserted["id"] > 10**12


def test_append_keeps_duplicate_keys_and_rejects_oversized_records(spark, warehouse):
    overwrite_table(warehouse, TOKEN_RECORDS, [make_record("t", id=1)])
    oversized = make_record("u" * 501, did="d" * 1001)
    result_df = feed.append_feed(
        warehouse,
        create_feed_df(spark, make_record("t"), oversized, make_record("t")),
        NOW,
    )
    expected = {0: (True, True), 1: (False, False), 2: (True, True)}
    assert index_by_key(result_df, "feed_id", "appended", "key_existed") == expected
    assert (
        list(index_by_key(warehouse.read(TOKEN_RECORDS), "id", "token_id").values())
        == ["t"] * 3
    )
    rejects = index_by_key(
        warehouse.read(feed.REJECTED_RECORDS), "token_id", "too_long"
    )
    assert rejects == {"u" * 501: ["did", "token_id"]}
