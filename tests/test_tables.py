"""Tests for batch tables, keyed tables and their storage layout."""

from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import PySparkException

from tests.builders import collect_sorted_rows
from tillstream import storage
from tillstream.sinks import tables
from tillstream.sinks.tables import BatchTable, KeyedTable, list_obsolete_folders


def values(spark, rows_sql: str, columns: str = "k, v"):
    return spark.sql(f"SELECT * FROM VALUES {rows_sql} AS t({columns})").coalesce(1)


@pytest.fixture
def merges_of_two(monkeypatch):
    monkeypatch.setattr(tables, "FOLDERS_PER_MERGE", 2)


def test_append_is_idempotent_on_replay(spark, tmp_path):
    for batch_id in (0, 0, 3, 3, 0):
        BatchTable(spark, str(tmp_path), "k string, v int").append(
            values(spark, "('a', 1)"), batch_id
        )
    assert collect_sorted_rows(
        BatchTable(spark, str(tmp_path), "k string, v int").read()
    ) == [("a", 1, 0), ("a", 1, 3)]


def test_batch_without_success_marker_is_ignored_and_rewritten(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "k string, v int")
    writer = values(spark, "('lost', 1, 0L)", "k, v, batch_id").write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(f"{tmp_path}/batches=0_0_0_-interrupted")
    assert collect_sorted_rows(table.read()) == []
    table.append(values(spark, "('a', 1)"), 0)
    assert collect_sorted_rows(table.read()) == [("a", 1, 0)]


def test_out_of_order_batch_is_visible_only_after_earlier_batches_commit(
    spark, tmp_path, merges_of_two
):
    table = BatchTable(spark, str(tmp_path), "k string, v int")
    last_batch_started = Event()

    def build_batch_or_fail(batch_id: int):
        if batch_id == 3:
            last_batch_started.set()
        if batch_id == 1:
            assert last_batch_started.wait(60)
            raise ZeroDivisionError
        return values(spark, f"('first', {batch_id})")

    with pytest.raises(ZeroDivisionError):
        table.append_each(build_batch_or_fail, range(4))
    assert collect_sorted_rows(table.read()) == [("first", 0, 0)]
    table.append_each(
        lambda batch_id: values(spark, f"('second', {batch_id})"), range(3)
    )
    assert collect_sorted_rows(table.read()) == [
        ("first", 0, 0),
        ("second", 1, 1),
        ("second", 2, 2),
    ]


def test_failed_rewrite_leaves_table_unchanged(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "k string, v int")
    table.append(values(spark, "('a', 1)"), 0)
    with pytest.raises(PySparkException, match="interrupted"):
        table.rewrite(
            lambda df: df.filter("if(v > 0, raise_error('interrupted'), true)")
        )
    assert collect_sorted_rows(table.read()) == [("a", 1, 0)]


def test_compaction_preserves_rows(spark, tmp_path, merges_of_two):
    table = BatchTable(spark, str(tmp_path), "k string, v int", partition_by="k")
    for batch_id in range(7):
        table.append(values(spark, f"('a', {batch_id})"), batch_id)
    assert collect_sorted_rows(table.read(), "k", "v", "batch_id") == [
        ("a", n, n) for n in range(7)
    ]
    assert len(table.read().inputFiles()) == 3


def test_cleanup_deletes_only_folders_written_by_current_run(spark, tmp_path):
    previous_run_dir = tmp_path / "batches=0_0_0_-earlier-run"
    values(spark, "('a', 0, 0L)", "k, v, batch_id").write.parquet(str(previous_run_dir))
    table = BatchTable(spark, str(tmp_path), "k string, v int")
    for batch_id in (1, 2, 3):
        table.replace(values(spark, f"('a', {batch_id})"), batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 3, 3)]
    assert sorted(folder.name.split("_")[1] for folder in tmp_path.iterdir()) == [
        "0",
        "2",
        "3",
    ]
    assert str(previous_run_dir) in list_obsolete_folders(spark, str(tmp_path))
    with pytest.raises(ValueError, match="not made by this run"):
        storage.delete_managed_folder(spark, str(previous_run_dir))


def test_deleted_key_stays_deleted_across_compactions_until_reinserted(
    spark, tmp_path, merges_of_two
):
    table = KeyedTable(spark, str(tmp_path), "k string", "v int")
    table.upsert(values(spark, "('a', 1), ('b', 1), (NULL, 1)"), 0)
    table.upsert(values(spark, "('b', NULL)"), 1)
    table.upsert(values(spark, "('a', 1, true)", "k, v, removed"), 2)
    table.upsert(values(spark, "(NULL, 4)"), 3)
    assert collect_sorted_rows(table.current()) == [("b", None), (None, 4)]
    assert collect_sorted_rows(table.changed_by(3)) == [(None, 4)]
    table.upsert(values(spark, "('a', 5)"), 4)
    assert collect_sorted_rows(table.current()) == [("a", 5), ("b", None), (None, 4)]


def test_tombstone_is_retained_only_while_older_folder_contains_key(
    spark, tmp_path, merges_of_two
):
    table = KeyedTable(spark, str(tmp_path), "k string", "v int")
    tombstone_counts = []
    for batch_id, key in enumerate("abbbabbb"):
        table.upsert(
            values(spark, f"('{key}', {batch_id}, {batch_id == 4})", "k, v, removed"),
            batch_id,
        )
        tombstone_counts.append(table.read().filter("removed").count())
    assert tombstone_counts == [0, 0, 0, 0, 1, 1, 1, 0]
    assert collect_sorted_rows(table.current()) == [("b", 7)]


@pytest.mark.parametrize("pruning_limit", [1, 1000])
def test_increments_are_applied_exactly_once(
    spark, tmp_path, monkeypatch, pruning_limit
):
    monkeypatch.setattr(tables, "MAX_PRUNING_VALUES", pruning_limit)
    table = KeyedTable(spark, str(tmp_path), "k string", "v bigint", cluster_by="k")
    table.add(values(spark, "('a', 1), ('b', 1), (NULL, 1)"), 0)
    for _ in range(2):
        table.add(values(spark, "('a', 10), ('c', 10)"), 1)
    table.add(values(spark, "(string(NULL), 100)"), 2)
    assert collect_sorted_rows(table.current()) == [
        ("a", 11),
        ("b", 1),
        ("c", 10),
        (None, 101),
    ]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file,) = storage.materialize(values(spark, "('a', 1)")).inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())
