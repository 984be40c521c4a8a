"""Tests that warehouse writes minimize shuffling and temporary disk usage."""

import re
import time
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnmart import TableStore
from churnmart.operators import joins
from churnmart.plans import layout, refresh
from churnmart.queries import warehouse
from churnmart.runtime import get_shared_dir
from churnmart.sources.entities import FEATURE_USAGE
from churnmart.sources.readers import read_raw_parquet
from tests.comparison import assert_same_rows


@pytest.fixture
def large_like(spark):
    """Return a session that treats every table as large and broadcasts only on an explicit hint."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def large_store(large_like, tmp_path):
    return TableStore(large_like, str(tmp_path / "warehouse"))


@pytest.fixture
def plan_behind(monkeypatch, capsys):
    """Return a function that gets the query plan of the DataFrame last written to a table."""
    written_dfs = {}
    original_write = TableStore._write

    def record_write(store, table, df, *args):
        written_dfs[table] = df
        original_write(store, table, df, *args)

    def get_plan(table):
        written_dfs[table].explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(TableStore, "_write", record_write)
    return get_plan


def count_usage_shuffles(plan):
    return len(re.findall(r"\) Exchange\nInput .*(?:duration_secs|feature_name)", plan))


def list_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        file
        for root in disk_manager.localDirsString()
        for file in Path(root).glob("*/shuffle*.data")
    }


def test_large_upsert_does_not_fragment_unchanged_rows(large_store, monkeypatch):
    monkeypatch.setattr(joins, "few_enough_to_broadcast", lambda *_: False)
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 100)
    target_df = large_store.spark.range(20_000, numPartitions=1).selectExpr(
        "nullif(id, 0) AS key", "int(id % 2) AS month", "id AS value"
    )
    updates_df = target_df.filter("value % 5 = 0").selectExpr(
        "key", "month", "-1L AS value"
    )
    large_store.replace("t", target_df, "month")
    large_store.upsert("t", updates_df, ["key"])
    assert_same_rows(
        large_store.read("t"), target_df.filter("value % 5 != 0").union(updates_df)
    )
    assert len(large_store.read("t").inputFiles()) <= 6


@pytest.mark.parametrize(("order", "shuffles"), [("usage_date", 0), ("usage_id", 1)])
def test_copy_raw_shuffles_only_when_input_is_not_clustered_by_month(
    spark, store, small_dir, tmp_path, monkeypatch, plan_behind, order, shuffles
):
    usage_df = read_raw_parquet(spark, small_dir)(FEATURE_USAGE).limit(800)
    month = F.row_number().over(Window.orderBy("usage_id")) % 8 + 1
    usage_df = usage_df.withColumn(
        "usage_date", F.make_date(F.lit(2024), month, F.lit(1))
    )
    writer = (
        usage_df.coalesce(1)
        .sortWithinPartitions(order)
        .write.option("maxRecordsPerFile", 100)
    )
    writer.parquet(str(tmp_path / "raw_feature_usage.parquet"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "8")
    raw_reader = read_raw_parquet(session, str(tmp_path))
    monkeypatch.setattr("churnmart.sources.store.MIN_ROWS_PER_FILE", 90, raising=False)
    refresh.copy_raw(raw_reader, store, [FEATURE_USAGE])
    assert count_usage_shuffles(plan_behind(FEATURE_USAGE.raw_table)) == shuffles
    assert_same_rows(
        layout.read_raw_layer(store)(FEATURE_USAGE), raw_reader(FEATURE_USAGE)
    )
