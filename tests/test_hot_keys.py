"""Tests that skew-aware joins and windows match standard results and distribute hot keys."""

from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnmart.operators import joins
from churnmart.operators.ranking import with_running_totals, with_surrogate_key
from tests.comparison import assert_same_rows


@pytest.fixture
def many_tasks(cluster_like):
    session = cluster_like.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "20")
    return session


def create_skewed_df(spark, row_count, id_column="id"):
    """Create a DataFrame where a third of the rows have key 0 and some have a null key."""
    row_id = F.col(id_column)
    key = F.when(row_id % 3 == 0, 0).when(row_id % 101 != 0, row_id % 1000)
    return spark.range(row_count).toDF(id_column).withColumn("key", key)


def largest_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("max_hot_keys", [1, 10_000])
def test_salted_lookup_join_matches_standard_join(
    many_tasks, monkeypatch, how, max_hot_keys
):
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 3)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", max_hot_keys)
    skewed_df = create_skewed_df(many_tasks, 9_000)
    lookup_df = many_tasks.range(700).selectExpr(
        "nullif(id, 5) AS key", "id * 2 AS value"
    )
    joined_df = joins.salted_lookup_join(skewed_df, lookup_df, ["key"], ["id"], how)
    assert_same_rows(
        joined_df, joins.join_null_safe(skewed_df, lookup_df, ["key"], how)
    )


def test_salted_lookup_join_distributes_hot_key(many_tasks):
    skewed_df = create_skewed_df(many_tasks, 600_000)
    lookup_df = many_tasks.range(1000).toDF("key")
    assert largest_partition_fraction(skewed_df.join(lookup_df, "key")) > 0.33
    assert (
        largest_partition_fraction(
            joins.salted_lookup_join(skewed_df, lookup_df, ["key"], ["id"], "inner")
        )
        < 0.1
    )


def test_skew_split_join_matches_standard_join_without_partition_skew(many_tasks):
    skewed_df = create_skewed_df(many_tasks, 60_000).repartition(20)
    lookup_df = many_tasks.range(1400).selectExpr(
        "nullif(id % 700, 5) AS key", "id AS value"
    )
    joined_df = joins.skew_split_join(skewed_df, lookup_df, "key")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key"))
    assert largest_partition_fraction(joined_df) < 0.1


def test_salted_lookup_join_uses_precomputed_key_counts(many_tasks):
    skewed_df = create_skewed_df(many_tasks, 600_000)
    counts_df = skewed_df.groupBy("key").count()
    joined_df = joins.salted_lookup_join(
        skewed_df, counts_df, ["key"], ["id"], "inner", size="count"
    )
    expected_df = skewed_df.withColumn(
        "count", F.count("*").over(Window.partitionBy("key"))
    )
    assert joined_df.count() == 600_000 and joined_df.exceptAll(expected_df).isEmpty()
    assert largest_partition_fraction(joined_df) < 0.1


def test_join_child_tables_emits_each_pair_once_with_empty_salt_buckets(
    many_tasks, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 1)
    parent_df = many_tasks.range(400).toDF("key")
    left_df = create_skewed_df(many_tasks, 300, "a")
    right_df = create_skewed_df(many_tasks, 200, "b")
    joined_df = joins.join_child_tables(
        parent_df, "key", (left_df, "a"), (right_df, "b")
    )
    assert_same_rows(
        joined_df, parent_df.join(left_df, "key", "left").join(right_df, "key", "left")
    )
    assert largest_partition_fraction(joined_df) < 0.1


def test_join_child_tables_distributes_hot_key_with_small_inputs(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 100)
    left_df = create_skewed_df(spark, 3_000, "a")
    right_df = create_skewed_df(spark, 3_000, "b")
    parent_df = spark.range(1_000).toDF("key")
    joined_df = joins.join_child_tables(
        parent_df, "key", (left_df, "a"), (right_df, "b")
    )
    assert largest_partition_fraction(joined_df) < 0.25


def test_salt_bucket_join_output_can_exceed_memory(spark):
    row_width = 8 * 10**9 // joins.ROWS_PER_PIECE**2
    parent_df = spark.range(1).selectExpr(
        "id AS key", f"repeat(string(id), {row_width}) AS wide"
    )
    left_child, right_child = (
        (
            spark.range(joins.ROWS_PER_PIECE).selectExpr(
                "id div 1000000 AS key", f"id AS {c}"
            ),
            c,
        )
        for c in "ab"
    )
    joined_8gb_df = joins.join_child_tables(parent_df, "key", left_child, right_child)
    joined_8gb_df.write.format("noop").mode("append").save()


def test_prefilter_keeps_all_matches_regardless_of_key_count(spark, monkeypatch):
    skewed_df = create_skewed_df(spark, 3_000)
    keys_df = spark.range(3).selectExpr("nullif(id, 2) AS key")
    filtered_df = skewed_df.transform(joins.build_prefilter(keys_df, ["key"]))
    assert_same_rows(
        filtered_df, joins.join_null_safe(skewed_df, keys_df, ["key"], "left_semi")
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 2)
    assert filtered_df.exceptAll(
        skewed_df.transform(joins.build_prefilter(keys_df, ["key"]))
    ).isEmpty()


def test_broadcast_eligibility_depends_on_size(spark, cluster_like):
    assert joins.fits_broadcast(spark.range(10))
    assert not joins.fits_broadcast(spark.range(10**15))
    assert not joins.fits_broadcast(spark.range(10**15).join(spark.range(10**15), "id"))
    assert joins.few_enough_to_broadcast(spark.range(joins.MAX_BROADCAST_ROWS))
    assert not joins.few_enough_to_broadcast(spark.range(joins.MAX_BROADCAST_ROWS + 1))
    assert not joins.few_enough_to_broadcast(cluster_like.range(1))


def test_running_totals_match_standard_window(many_tasks):
    skewed_df = create_skewed_df(many_tasks, 20_000).withColumn(
        "amount", F.col("id") % 7
    )
    order_by = [F.desc("amount"), "id"]
    window = Window.partitionBy("key")
    expected_df = skewed_df.select(
        "*",
        F.sum("amount").over(window.orderBy(*order_by)).alias("sum"),
        F.sum("amount").over(window).alias("sum_total"),
    )
    totals_df = with_running_totals(
        skewed_df, ["key"], order_by, {"sum": F.col("amount")}
    )
    assert_same_rows(totals_df, expected_df)
    assert largest_partition_fraction(totals_df) < 0.25


def test_surrogate_keys_follow_natural_key_order_regardless_of_partitioning(many_tasks):
    dim_df = many_tasks.range(5_000).orderBy(F.xxhash64("id")).repartition(7)
    expected_df = dim_df.selectExpr("int(id + 1) AS key", "id")
    assert_same_rows(with_surrogate_key(dim_df, "key"), expected_df)


def test_prefilter_prunes_rows_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 100)
    filtered_df = joins.build_prefilter(spark.range(10_000), ["id"])(
        spark.range(200_000)
    )
    assert (
        filtered_df.filter("id < 10000").count() == 10_000
        and filtered_df.count() < 13_000
    )
