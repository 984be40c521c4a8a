"""Damped-trend forecast of month-end recurring revenue per plan tier."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnmart.config import month_end, month_index
from churnmart.functions.dates import month_key
from churnmart.functions.numbers import sum_money
from churnmart.operators.joins import union_all
from churnmart.operators.terms import covered_month_ends

PLAN_TIERS = ("basic", "pro", "enterprise")
TREND_MONTHS = 12
# Churn scales with the customer base while acquisition may not, so monthly growth can slow down.
# Each tier backtests these factors from NUM_BACKTESTS earlier month ends. Errors within 20% of the
# minimum (about one standard error) are treated as ties, broken by the strongest damping.
DAMPING_FACTORS = [0.0, 0.5, 0.7, 0.8, 0.85, 0.9, 0.95, 0.98]
NUM_BACKTESTS = 12
ERROR_MARGIN = 1.2


def forecast_mrr(
    subscriptions: DataFrame,
    cutoff: date,
    horizon: int = 6,
    tiers: Sequence[str] = PLAN_TIERS,
) -> DataFrame:
    """Forecast MRR for `horizon` months from the trend of the year up to `cutoff`.

    The result includes the actual MRR and, as a baseline, the MRR at the cutoff. Whether a term
    was active at an earlier month end was known by the cutoff, so later start and end dates affect
    only `actual_mrr` and do not leak into the forecast.
    """
    origin = month_index(cutoff)
    if cutoff != month_end(origin):
        raise ValueError(f"the cutoff must be the last day of a month, not {cutoff}")
    first = origin - horizon - NUM_BACKTESTS + 1 - TREND_MONTHS
    last = origin + horizon
    month = F.col("month_index")
    actual = F.col("actual_mrr")
    active_terms = subscriptions.filter(F.col("plan_tier").isin(*tiers)).select(
        "plan_tier",
        F.explode(covered_month_ends(first, last)).alias("month_index"),
        "mrr_amount",
    )
    month_spine = subscriptions.sparkSession.range(
        first, last + 1, numPartitions=1
    ).select(
        F.explode(F.lit(list(tiers))).alias("plan_tier"),
        F.col("id").alias("month_index"),
    )
    by_tier = Window.partitionBy("plan_tier")
    trend_window = by_tier.orderBy(month).rowsBetween(-TREND_MONTHS, 0)
    point = F.struct(
        actual, F.regr_slope(actual, month - origin).over(trend_window).alias("trend")
    )
    full_window = by_tier.orderBy(month).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    history = F.col("known")
    latest = F.element_at("known", -1)
    forecast = _extrapolate_trend(
        latest, _select_damping(history, horizon), month - origin
    )
    return (
        union_all([active_terms, month_spine])
        .groupBy("plan_tier", month)
        .agg(sum_money("mrr_amount").alias("actual_mrr"))
        .withColumn("known", F.when(month <= origin, point))
        .withColumn("known", F.collect_list(history).over(full_window))
        .filter(month > origin)
        .select(
            "plan_tier",
            month_key(month).alias("date_key"),
            actual,
            latest["actual_mrr"].alias("baseline_mrr"),
            F.greatest(forecast, F.lit(0.0)).alias("forecast_mrr"),
        )
    )


def _extrapolate_trend(point: Column, damping: Column, steps: Column) -> Column:
    damped_steps = damping * (1 - F.pow(damping, steps)) / (1 - damping)
    return point["actual_mrr"].cast("double") + point["trend"] * damped_steps


def _select_damping(history: Column, horizon: int) -> Column:
    """Select the damping factor by backtesting on a tier's monthly history."""

    def backtest(damping: Column) -> Column:
        def add_error(acc: Column, trial: Column) -> Column:
            start = TREND_MONTHS + trial % NUM_BACKTESTS
            steps = (trial / NUM_BACKTESTS).cast("int") + 1
            actual = F.get(history, start + steps)["actual_mrr"]
            return acc + F.abs(
                _extrapolate_trend(F.get(history, start), damping, steps) - actual
            )

        trials = F.sequence(F.lit(0), F.lit(NUM_BACKTESTS * horizon - 1))
        return F.array(F.aggregate(trials, F.lit(0.0), add_error), damping)

    results = F.transform(F.lit(DAMPING_FACTORS), backtest)
    return F.filter(results, lambda x: x[0] <= ERROR_MARGIN * F.array_min(results)[0])[
        0
    ][1]
