"""Segments of accounts that use a similar mix of features, found by k-means."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from churnmart.operators.cleaning import CleanLayer
from churnmart.operators.joins import lookup_join_by_row_count
from churnmart.operators.ranking import with_surrogate_key
from churnmart.operators.usage import aggregate_by_account, filter_named_usage
from churnmart.runtime import checkpoint, map_concurrently

log = logging.getLogger(__name__)

MAX_ITERATIONS = 100


class Segmentation(NamedTuple):
    """Each account with its segment, and each segment's mean share of each feature."""

    accounts: DataFrame
    profiles: DataFrame


def segment_accounts(
    clean: CleanLayer, segments: int = 5, starts: int = 3, seed: int = 0
) -> Segmentation:
    """Cluster accounts by each feature's share of their usage rows; the best of `starts` counts."""
    once = F.lit(1).alias("uses")
    rows = filter_named_usage(clean.usage).select(
        "subscription_id", "feature_name", once
    )
    known = clean.accounts.select("account_id")
    uses = checkpoint(
        aggregate_by_account(rows, {"uses": F.sum}, clean.subscriptions, known)
    )
    members = _cluster(
        checkpoint(_build_usage_share_vectors(uses)),
        segments,
        range(seed, seed + starts),
    )
    shares = uses.join(members, "account_id").withColumn(
        "share", F.col("uses") / F.col("usage_rows")
    )
    # Both broadcasts below hold one row per segment.
    sizes = F.broadcast(members.groupBy("segment").agg(F.count("*").alias("accounts")))
    share, mean = F.col("share"), F.col("mean_share")
    profiles = checkpoint(
        shares.join(sizes, "segment")
        .groupBy("segment", "accounts", "feature_name")
        .agg((F.sum(share) / F.col("accounts")).alias("mean_share"))
    )
    norms = F.broadcast(
        profiles.groupBy("segment").agg(F.sum(mean * mean).alias("norm"))
    )
    # |x - m|^2 = |m|^2 + the sum of x(x - 2m), which needs only the features an account has used.
    distance = F.col("norm") + F.sum(share * (share - 2 * mean))
    accounts = (
        lookup_join_by_row_count(
            shares, profiles, ["segment", "feature_name"], ["account_id"]
        )
        .join(norms, "segment")
        .groupBy("account_id", "usage_rows", "segment", "norm")
        .agg(F.greatest(distance, F.lit(0.0)).alias("squared_distance"))
        .drop("norm")
    )
    return Segmentation(accounts, profiles)


def _build_usage_share_vectors(uses: DataFrame) -> DataFrame:
    """Each account's shares as a sparse vector, with one dimension for every feature there is."""
    features = checkpoint(
        with_surrogate_key(uses.select("feature_name").distinct(), "number")
    )
    size = features.count()
    cells = F.sort_array(F.collect_list(F.struct("number", "uses")))
    profiles = (
        lookup_join_by_row_count(uses, features, ["feature_name"], ["account_id"])
        .groupBy("account_id")
        .agg(F.sum("uses").alias("usage_rows"), cells.alias("cells"))
        .select("account_id", "usage_rows", "cells.number", "cells.uses")
    )

    # No built-in function makes a sparse vector.
    def with_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, counts = (
                batch[name].to_numpy(False) for name in ("number", "uses")
            )
            vectors = (
                SparseVector(size, n - 1, c / c.sum()) for n, c in zip(numbers, counts)
            )
            column = pa.array(map(kind.serialize, vectors), to_arrow_type(kind))
            yield batch.select([0, 1]).append_column("features", column)

    kind = VectorUDT()
    schema = StructType([*profiles.schema[:2], StructField("features", kind)])
    return profiles.mapInArrow(with_vectors, schema)


def _cluster(vectors: DataFrame, segments: int, seeds: range) -> DataFrame:
    if vectors.isEmpty():
        return vectors.select("account_id", "usage_rows", F.lit(1).alias("segment"))
    # Fewer distinct vectors than segments give fewer clusters, which only the row solver allows.
    starts = [
        KMeans(k=segments, seed=seed, solver="row", maxIter=MAX_ITERATIONS, tol=1e-3)
        for seed in seeds
    ]
    models = map_concurrently(
        vectors.sparkSession, lambda start: start.fit(vectors), starts
    )
    best = min(models, key=lambda model: model.summary.trainingCost)
    if best.summary.numIter >= MAX_ITERATIONS:
        log.warning("the segments had not settled after %d iterations", MAX_ITERATIONS)
    segment = (F.col("prediction") + 1).alias("segment")
    return best.transform(vectors).select("account_id", "usage_rows", segment)
