"""Tests that TableStore commits are atomic across tables and never delete data files."""

from pathlib import Path
from unittest import mock

import pytest

from churnmart import TableStore, runtime
from churnmart.sources import scratch
from churnmart.sources.store import WriteConflictError
from tests.faults import stopped_before_publishing


def table(store, *rows):
    values_sql = ", ".join(
        f"(int({k or 'null'}), {month}, '{value}')" for k, month, value in rows
    )
    return store.spark.sql(f"SELECT * FROM VALUES {values_sql} AS t(key, month, value)")


def content(df):
    return sorted(row.value for row in df.collect())


@pytest.mark.parametrize("partition_by", [None, "month"])
def test_replace_overwrites_table_and_preserves_reader_snapshots(store, partition_by):
    store.replace("t", table(store, (1, 1, "a"), (2, 2, "b")), partition_by)
    snapshot_df = store.read("t")
    store.replace("t", table(store, (3, 2, "c")), partition_by)
    assert (content(snapshot_df), content(store.read("t"))) == (["a", "b"], ["c"])
    assert len(store.unused_folders("t")) == 1
    store.replace("t", snapshot_df.limit(0), partition_by)
    assert (store.read("t").dtypes, store.read("t").count()) == (snapshot_df.dtypes, 0)


@pytest.mark.parametrize("partition_by", [None, "month"])
def test_upsert_uses_null_safe_key_matching(store, partition_by):
    store.upsert(
        "t",
        table(store, (1, 1, "a"), (None, 2, "b"), (3, 2, "c")),
        ["key"],
        partition_by,
    )
    store.upsert("t", table(store, (None, 2, "x"), (4, 3, "y")), ["key"])
    assert content(store.read("t")) == ["a", "c", "x", "y"]


def test_upsert_rewrites_only_affected_partitions(store):
    store.replace("t", table(store, (1, 1, "a"), (2, 11, "b")), "month")
    old_files = set(store.read("t").inputFiles())
    store.upsert("t", table(store, (1, 1, "x")), ["key"])
    assert [
        "month=11" in path for path in old_files & set(store.read("t").inputFiles())
    ] == [True]
    assert content(store.read("t", partitions_of=table(store, (9, 11, "")))) == ["b"]


def test_upsert_appends_new_keys_and_compaction_writes_single_parquet_folder(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path / "a folder with 100% odd näme"))
    store.replace("t", table(store, (1, 1, "a"), (2, 2, "b")), "month")
    old_files = set(store.read("t").inputFiles())
    store.upsert("t", table(store, (3, 1, "c")), ["key"])
    assert old_files < set(store.read("t").inputFiles())
    store.upsert("t", table(store, (2, 2, "x")), ["key"])
    assert content(spark.read.parquet(store.compact("t"))) == ["a", "c", "x"]
    assert len(store.read("t").inputFiles()) == 2 and store.compact(
        "t"
    ) == store.compact("t")


def test_append_compacts_partition_at_folder_limit(store, monkeypatch):
    monkeypatch.setattr("churnmart.sources.store.MAX_FOLDERS_PER_PARTITION", 2)
    for value in "abcde":
        store.append("t", table(store, (1, 1, value)), "month")
    assert content(store.read("t")) == list("abcde")
    assert len(store.unused_folders("t")) == 4


def test_write_conflict_raises_and_preserves_concurrent_commit(store):
    store.replace("t", table(store, (1, 1, "a")))
    with pytest.raises(WriteConflictError), store.transaction() as txn:
        txn.append("t", table(store, (3, 1, "c")))
        TableStore(store.spark, store.root).append("t", table(store, (2, 1, "b")))
    assert content(store.read("t")) == ["a", "b"]


def test_concurrent_writes_to_different_tables_are_isolated_until_commit(store):
    other_store = TableStore(store.spark, store.root)
    with store.transaction() as txn:
        txn.replace("t", table(store, (1, 1, "a")))
        txn.set_mark("feed", 7)
        other_store.replace("u", table(store, (1, 1, "b")))
        assert (txn.tables(), other_store.tables(), other_store.mark("feed")) == (
            ["t"],
            ["u"],
            None,
        )
    assert (other_store.tables(), other_store.mark("feed")) == (["t", "u"], 7)


def test_interrupted_write_leaves_table_unchanged(store):
    store.replace("t", table(store, (1, 1, "a")))
    with stopped_before_publishing("t"):
        store.upsert("t", table(store, (1, 1, "x")), ["key"])
    assert content(store.read("t")) == ["a"]


def test_replace_all_commits_nothing_if_one_write_fails(store):
    store.replace("good", table(store, (1, 1, "a")))
    df = table(store, (1, 1, "x"))
    tables = {"good": df, "bad": df.filter("raise_error('broken') IS NULL")}
    with pytest.raises(Exception, match="broken"):
        store.replace_all(tables, tables.get)
    assert (store.tables(), content(store.read("good"))) == (["good"], ["a"])


def test_work_tables_context_deletes_only_its_own_tables_on_exit(spark):
    materialized_df = scratch.materialize(spark.range(3), "test")
    with scratch.work_tables(spark, "test") as save:
        file_uri, *_ = save(spark.range(3)).inputFiles()
    assert (
        materialized_df.count() == 3
        and not Path(file_uri.removeprefix("file:")).exists()
    )


def test_schema_mismatch_and_missing_table_raise_errors(store):
    df = table(store, (1, 1, "a"))
    store.replace("t", df)
    with pytest.raises(ValueError, match="has the columns"):
        store.append("t", df.selectExpr("bigint(key)", "month", "value"))
    with pytest.raises(LookupError):
        store.read("missing")


def test_manifest_is_never_overwritten(store):
    store.files.create_text(store.path("taken"), "first")
    with pytest.raises(FileExistsError):
        store.files.create_text(store.path("taken"), "second")
    assert Path(store.path("taken")).read_text() == "first"


def test_scratch_stores_have_distinct_roots_under_shared_dir(spark):
    first = TableStore.scratch(spark)
    second = TableStore.scratch(spark)
    assert first.root != second.root
    assert first.root.startswith(runtime.get_shared_dir(spark))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert runtime.get_shared_dir(mock_spark) == "hdfs:///shared"
    mock_spark.conf = {}
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(mock_spark)
