"""Convert fitted MLlib tree ensembles to SQL expressions.

`model.transform` takes one row per example, so candidates would have to be exploded, scored and
shuffled back to their documents. A SQL expression scores a document's candidates in place, and
makes the model plain text that can be stored and reviewed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.runtime import checkpoint

NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def feature_array(features: Mapping[str, Column]) -> Column:
    return F.array(*(feature.cast("double") for feature in features.values()))


def sample_training_data(examples: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to `max_examples` labelled rows and format them for MLlib.

    Expects the columns `value`, `x` (the feature array) and a boolean `label`. Selection and order
    depend only on row contents. Raises `ValueError` unless the sample contains both classes.
    """
    sample = checkpoint(
        examples.filter(F.col("label").isNotNull())
        .select(
            "x", F.col("label").cast("double"), F.xxhash64("value", "x").alias("lot")
        )
        .orderBy("lot", "label")
        .limit(max_examples)
        .withColumn("features", array_to_vector("x"))
    )
    if tuple(sample.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        raise ValueError("training needs both true and false candidates")
    return sample


def ensemble_to_sql(
    model: GBTClassificationModel | RandomForestClassificationModel,
) -> str:
    """Return SQL for the weighted mean of the trees' predictions on the feature array `x`."""

    def to_sql(nodes: Iterator[tuple[str, str, str]]) -> str:
        feature, threshold, prediction = next(nodes)
        if prediction:
            return f"{prediction}D"
        return f"IF(x[{feature}] <= {threshold}D, {to_sql(nodes)}, {to_sql(nodes)})"

    weights = model.treeWeights
    return " + ".join(
        f"{weight / sum(weights)}D * {to_sql(iter(NODE_PATTERN.findall(tree.toDebugString)))}"
        for weight, tree in zip(weights, model.trees, strict=True)
    )


def score_feature_arrays(feature_arrays: str, model_sql: str) -> Column:
    """Evaluate an `ensemble_to_sql` expression on each element of a SQL array of feature arrays."""
    return F.expr(f"transform({feature_arrays}, x -> {model_sql})")
