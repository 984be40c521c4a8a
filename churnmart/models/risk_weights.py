"""Fit weights for the three risk signals to observed churn, to compare with their rule points."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmart.config import DEFAULTS, Settings
from churnmart.functions.numbers import coalesce_zero
from churnmart.operators.cleaning import CleanLayer
from churnmart.operators.customer360 import with_churn
from churnmart.operators.reports import churn_count_aggregates
from churnmart.operators.risk import account_risk
from churnmart.runtime import checkpoint

log = logging.getLogger(__name__)

MAX_ITERATIONS = 200
TOLERANCE = 1e-10


def refit_risk_weights(clean: CleanLayer, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit a ridge logistic regression of churn on the risk signals.

    The three binary signals split accounts into eight groups, whose counts are sufficient
    statistics for the likelihood. Spark aggregates them in one pass, and the fit is exact. Weights
    are null unless both classes are present.
    """
    points = {**settings.risk.points, "intercept": None}
    group_counts = checkpoint(
        with_churn(account_risk(clean, settings), clean, settings.as_of)
        .groupBy(*settings.risk.points)
        .agg(F.lit(1).alias("intercept"), *churn_count_aggregates())
    )
    matrix = np.array(group_counts.collect(), dtype=float).reshape(
        -1, len(group_counts.columns)
    )
    features = matrix[:, :-2]
    accounts = matrix[:, -2]
    churned = matrix[:, -1]
    weights = [None] * len(points)
    if 0 < churned.sum() < accounts.sum():
        weights = _fit_ridge_logistic(features, accounts, churned).tolist()
    rows = [
        F.struct(
            F.lit(term).alias("term"),
            F.lit(points[term]).cast("int").alias("rule_points"),
            coalesce_zero(F.sum(F.col(term) * F.col("accounts"))).alias("accounts"),
            F.lit(weight).cast("double").alias("weight"),
        )
        for term, weight in zip(points, weights)
    ]
    return group_counts.agg(F.array(*rows).alias("terms")).select(F.inline("terms"))


def _fit_ridge_logistic(
    features: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Minimise the summed log loss plus an L2 penalty with Newton's method.

    The penalty is half the sum of squared weights, excluding the last weight (the intercept).
    """
    penalty = np.diag([1.0] * (features.shape[1] - 1) + [0.0])
    weights = np.zeros(features.shape[1])
    for _ in range(MAX_ITERATIONS):
        probability = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (trials * probability - successes) + penalty @ weights
        hessian = (
            features.T * (trials * probability * (1 - probability))
        ) @ features + penalty
        step = np.linalg.solve(hessian, gradient)
        step_size = np.abs(step).max()
        # Cap the step size, since a full step can overshoot far from the optimum.
        weights -= step / max(step_size, 1.0)
        if step_size < TOLERANCE:
            break
    else:
        log.warning("the risk weights had not settled after %d steps", MAX_ITERATIONS)
    return weights
