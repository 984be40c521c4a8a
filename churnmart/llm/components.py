"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014).

Each step is an aggregation followed by a salted join, which avoids skew from high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmart.operators.joins import salted_lookup_join
from churnmart.sources.scratch import Materializer


def connected_components(pairs: DataFrame, materialize: Materializer) -> DataFrame:
    """Return each `node` and its `component`, the smallest node reachable via edges (`a`, `b`).

    The smallest node of each component has no row of its own.
    """
    ordered = pairs.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = materialize(ordered.filter(F.col("high") != F.col("low")).distinct())
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(materialize(_large_star(edges).distinct())))
    return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_lookup_join(edges, min_neighbours, ["low"], ["high"])
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = salted_lookup_join(
        edges, _min_neighbours(edges), ["high"], ["low"], "inner"
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_leaf", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("edges")
    )
    return nodes.filter((F.col("is_leaf") == 1) & (F.col("edges") > 1)).count() == 0
