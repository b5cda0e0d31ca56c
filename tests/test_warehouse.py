from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyfleet.schemas import SOURCE_STATE, TOKEN_RECORDS, Table
from tallyfleet.session import DEFAULTS, build_session
from tallyfleet.sources import warehouse as warehouse_module
from tallyfleet.sources.exports import export_csv, export_json
from tallyfleet.sources.scratch import Scratch, get_checkpoint_dir
from tallyfleet.sources.warehouse import ConcurrentWriteError, Warehouse
from tests.helpers import (
    assert_same_rows,
    at,
    index_by_key,
    overwrite_table,
    create_dataframe,
    read_stored_rows,
)

NOTES = Table(
    "notes", {"key": "bigint", "text": "string", "time": "timestamp"}, ("key",)
)
OTHER_NOTES = Table("other_notes", NOTES.types, NOTES.key)


def create_notes_df(spark, texts: dict[int, str]):
    return create_dataframe(
        spark, NOTES, [{"key": key, "text": text} for key, text in texts.items()]
    )


def read_texts_by_key(reader, table=NOTES) -> dict:
    return index_by_key(reader.read(table), "key", "text")


def test_latest_upsert_wins_before_and_after_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_UPSERTS", 3)
    expected = {}
    for step in range(7):
        updates = {step: f"added {step}", step // 2: f"changed {step}"}
        with warehouse.transaction() as transaction:
            transaction.upsert(NOTES, create_notes_df(spark, updates))
        expected |= updates
        reopened = Warehouse(spark, warehouse.root.path)
        assert (reopened.version, read_texts_by_key(reopened)) == (step + 1, expected)
        assert len(reopened.folders(NOTES)) <= 4


def test_failed_transaction_rolls_back_all_tables(spark, warehouse):
    overwrite_table(warehouse, NOTES, [{"key": 1, "text": "kept"}])
    with pytest.raises(
        Exception, match="disk full"
    ), warehouse.transaction() as transaction:
        transaction.clear(NOTES)
        assert read_texts_by_key(transaction) == {}
        failing_df = create_notes_df(spark, {2: "b"}).withColumn(
            "text", F.raise_error("disk full")
        )
        transaction.replace(OTHER_NOTES, failing_df)
    reopened = Warehouse(spark, warehouse.root.path)
    assert read_texts_by_key(warehouse) == read_texts_by_key(reopened) == {1: "kept"}
    assert not reopened.has(OTHER_NOTES)


def test_conflicting_concurrent_commit_is_rejected(spark, warehouse):
    concurrent_writer = Warehouse(spark, warehouse.root.path)
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as transaction:
        transaction.upsert(NOTES, create_notes_df(spark, {1: "slow"}))
        overwrite_table(concurrent_writer, NOTES, [{"key": 1, "text": "fast"}])
    warehouse.refresh()
    assert read_texts_by_key(warehouse) == {1: "fast"}


def test_writers_of_different_tables_do_not_conflict(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.upsert(NOTES, create_notes_df(spark, {1: "mine"}))
        overwrite_table(
            Warehouse(spark, warehouse.root.path),
            OTHER_NOTES,
            [{"key": 1, "text": "theirs"}],
        )
    with pytest.raises(ConcurrentWriteError):
        overwrite_table(
            warehouse, OTHER_NOTES, [{"key": 1, "text": "based on an old view"}]
        )
    warehouse.refresh()
    assert (
        read_texts_by_key(warehouse),
        read_texts_by_key(warehouse, OTHER_NOTES),
    ) == ({1: "mine"}, {1: "theirs"})


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(
    spark, warehouse
):
    with warehouse.transaction() as transaction:
        transaction.append(NOTES, create_notes_df(spark, {1: "a"}))
        transaction.upsert(NOTES, create_notes_df(spark, {1: "b"}))
        transaction.append(NOTES, create_notes_df(spark, {2: "c"}))
    old_folders = warehouse.folders(NOTES)
    assert read_texts_by_key(warehouse) == {
        1: "b",
        2: "c",
    } and not warehouse.unused_folders(NOTES)
    with warehouse.transaction() as transaction:
        transaction.compact(NOTES)
    assert read_texts_by_key(warehouse) == {1: "b", 2: "c"}
    assert warehouse.unused_folders(NOTES) == sorted(old_folders)


def test_external_files_are_read_in_place_and_not_modified(warehouse, odd_snapshot):
    original_rows = read_stored_rows(odd_snapshot, TOKEN_RECORDS)
    warehouse.adopt(odd_snapshot, TOKEN_RECORDS, NOTES)
    before_clear_df = warehouse.read(TOKEN_RECORDS)
    with warehouse.transaction() as transaction:
        transaction.clear(TOKEN_RECORDS)
    assert not warehouse.has(NOTES) and warehouse.read(TOKEN_RECORDS).isEmpty()
    assert_same_rows(before_clear_df, original_rows)


def test_missing_tables_are_created_with_their_schemas(warehouse):
    overwrite_table(warehouse, NOTES, [{"key": 1, "text": "kept"}])
    warehouse.create_missing(NOTES, SOURCE_STATE)
    assert warehouse.stored_columns(SOURCE_STATE) == SOURCE_STATE.columns
    assert read_texts_by_key(warehouse) == {1: "kept"}


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    other_scratch_df = Scratch(spark).keep(spark.range(3))
    with Scratch(spark) as scratch:
        _, metrics = scratch.keep_and_measure(spark.range(5), total=F.sum("id"))
        scratch_dir = Path(scratch.path.removeprefix("file:"))
        assert (
            scratch.path.startswith(get_checkpoint_dir(spark)) and scratch_dir.exists()
        )
    assert metrics == {"total": 10}
    assert not scratch_dir.exists() and other_scratch_df.count() == 3


def test_explicit_config_overrides_session_defaults(configure):
    config_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    configure({config_key: "7"})
    assert config_key in DEFAULTS and build_session().conf.get(config_key) == "7"


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_checkpoint_dir(cluster_session) == "hdfs:///shared"


@pytest.mark.parametrize("export", [export_csv, export_json])
def test_exports_round_trip_and_do_not_overwrite(spark, tmp_path, export):
    edge_case_texts = [' a,"b"\n\\ é ', "", None]
    rows = [
        {"key": key, "text": text, "time": at(1e-6)}
        for key, text in enumerate(edge_case_texts)
    ]
    assert_same_rows(
        export(create_dataframe(spark, NOTES, rows), str(tmp_path / "out")), rows
    )
    with pytest.raises(AnalysisException, match="already exists"):
        export(create_dataframe(spark, NOTES, rows), str(tmp_path / "out"))


def test_csv_export_skips_empty_dataframe(spark, tmp_path):
    assert export_csv(create_notes_df(spark, {}), str(tmp_path / "out")).isEmpty()
    assert not (tmp_path / "out").exists()
