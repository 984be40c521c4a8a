"""Check that hot keys are spread across tasks, even with broadcast joins and AQE disabled."""

import pytest
from pyspark.sql import functions as F

from churnmart.llm import (
    components,
    near_duplicates,
    positional_index,
    repeated_substrings,
)
from churnmart.llm.near_duplicates import (
    CORE,
    FRINGE,
    NearDuplicateRule,
    find_near_duplicates,
)
from churnmart.sources.scratch import work_tables

ROW_COUNT = 90_000


@pytest.fixture(scope="module")
def many_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture
def save(many_tasks):
    with work_tables(many_tasks, "test") as save_table:
        yield save_table


@pytest.fixture
def nodes(many_tasks):
    """Return skewed nodes: a third have `key` 0, and every other key has two nodes."""
    return many_tasks.range(ROW_COUNT).selectExpr(
        "id AS node", "10L AS n_shingles", "if(id % 3 = 0, 0, id div 3 + 1) AS key"
    )


def assert_balanced_partitions(df, expected_count=ROW_COUNT):
    partitions_df = df.select(
        F.spark_partition_id().alias("task"), F.hash(*df.columns).alias("row")
    )
    sizes = [
        size
        for _, size, _ in partitions_df.groupBy("task")
        .agg(F.count("*"), F.max("row"))
        .collect()
    ]
    assert sum(sizes) == expected_count and max(sizes) < 0.2 * expected_count


def test_exact_duplicates_do_not_skew_partitions(many_tasks):
    docs = many_tasks.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 0, id) || '' text"
    )
    result_df = find_near_duplicates(docs)
    assert_balanced_partitions(result_df, 30_000)
    assert (
        result_df.filter("component_id = if(doc_id % 3 = 0, 0, doc_id)").count()
        == 30_000
    )


def test_hot_near_duplicate_bucket_does_not_skew_partitions(nodes):
    bucketed_df = nodes.withColumn("buckets", F.array("key"))
    assert_balanced_partitions(
        near_duplicates._find_candidate_buckets(bucketed_df, lambda df: df)
    )


def test_tiling_large_group_does_not_skew_partitions(nodes):
    members = nodes.selectExpr(
        "key AS group",
        "node",
        "n_shingles",
        "node AS component",
        f"if(node = 0 OR node % 3 = 1, {FRINGE}, {CORE}) AS role",
    )
    tile_assignments = near_duplicates._assign_tiles(members, NearDuplicateRule())
    assert_balanced_partitions(tile_assignments.filter("node > 0"), ROW_COUNT - 1)


def test_high_degree_node_does_not_skew_partitions(nodes):
    edges = nodes.selectExpr(f"node + {ROW_COUNT} AS high", "key AS low")
    assert_balanced_partitions(components._large_star(edges))


def test_phrase_with_rarest_term_in_many_segments_does_not_skew_partitions(nodes):
    postings = nodes.selectExpr("node AS segment", "string(key) AS term", "1L AS size")
    phrases = postings.selectExpr("term AS label", "array(term) AS words").distinct()
    assert_balanced_partitions(
        positional_index._route_phrases_to_segments(phrases, postings)
    )


def test_suffixes_with_common_prefix_do_not_skew_partitions(nodes, save):
    rank_pairs = nodes.selectExpr(
        "struct(node AS doc_id, 0 AS start) place", "key rank", "key ahead"
    )
    assert_balanced_partitions(repeated_substrings._rerank(save(rank_pairs), save))
