"""Recurring revenue movements. An account's MRR sums its paid subscriptions active at month end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from churnmart.config import Calendar
from churnmart.functions.dates import month_key, to_month_index, month_sequence
from churnmart.functions.numbers import sum_money, coalesce_zero, safe_divide
from churnmart.operators.cleaning import CleanLayer
from churnmart.operators.customer360 import with_first_churn_date
from churnmart.operators.joins import union_all
from churnmart.operators.terms import first_lapsed_month


def _compute_net_mrr_changes(subscriptions: DataFrame) -> DataFrame:
    """Compute the net MRR `change` per account and month, omitting months with no change.

    A subscription emits a positive delta when it starts and a negative one when it lapses, giving
    two rows regardless of duration. These are aggregated to one row per account and month.
    """
    amount = F.col("mrr_amount")
    deltas = F.stack(
        F.lit(2), to_month_index("start_date"), amount, first_lapsed_month(), -amount
    )
    return (
        subscriptions.filter(amount > 0)
        .select("account_id", deltas.alias("month_index", "change"))
        .filter(F.col("month_index").isNotNull())
        .groupBy("account_id", "month_index")
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
    )


def _account_history_window() -> WindowSpec:
    return Window.partitionBy("account_id").orderBy("month_index")


def compute_account_mrr_changes(subscriptions: DataFrame) -> DataFrame:
    """Return one row per account and month with an MRR change, classified by `movement` type."""
    change = F.col("change")
    closing_mrr = F.sum(change).over(_account_history_window())
    movement = (
        F.when(F.row_number().over(_account_history_window()) == 1, "new")
        .when(closing_mrr == change, "reactivation")
        .when(closing_mrr == 0, "churned")
        .when(change > 0, "expansion")
        .otherwise("contraction")
    )
    return _compute_net_mrr_changes(subscriptions).withColumn("movement", movement)


def compute_mrr_movements(subscriptions: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute the bridge from opening to closing MRR for every month of the calendar."""
    first_month = calendar.first_month
    last_month = calendar.last_month
    movement_types = ["new", "reactivation", "expansion", "contraction", "churned"]
    month = F.col("month_index")
    abs_change = F.abs("change")
    month_spine = subscriptions.sparkSession.range(
        first_month, last_month + 1, numPartitions=1
    )
    # Collapse all history before the calendar into one extra month to get the first opening MRR.
    monthly_totals = (
        union_all(
            [
                compute_account_mrr_changes(subscriptions),
                month_spine.toDF("month_index"),
            ]
        )
        .filter(month <= last_month)
        .groupBy(F.greatest(month, F.lit(first_month - 1)).alias("month_index"))
        .agg(
            sum_money("change").alias("net"),
            *(
                sum_money(F.when(F.col("movement") == m, abs_change)).alias(f"{m}_mrr")
                for m in movement_types
            ),
        )
    )
    return (
        monthly_totals.withColumn(
            "closing_mrr", F.sum("net").over(Window.orderBy(month))
        )
        .filter(month >= first_month)
        .select(
            month_key(month).alias("date_key"),
            (F.col("closing_mrr") - F.col("net")).alias("opening_mrr"),
            *(f"{movement}_mrr" for movement in movement_types),
            "closing_mrr",
        )
    )


def compute_net_revenue_retention(clean: CleanLayer, calendar: Calendar) -> DataFrame:
    """Compute twelve-month net and gross revenue retention per month and tier.

    A change applies to current MRR immediately and to base MRR twelve months later. Both are
    constant between changes, so accounts are exploded to months only after the last shuffle.
    """
    month = F.col("month_index")
    change = F.col("change")
    null_value = F.lit(None)
    deltas = F.stack(
        F.lit(2), month, change, null_value, month + 12, null_value, change
    )
    mrr_intervals = (
        _compute_net_mrr_changes(clean.subscriptions)
        .select("account_id", deltas.alias("month_index", "current", "base"))
        .select(
            "account_id",
            F.greatest(month, F.lit(calendar.first_month + 12)).alias("first"),
            F.least(
                F.lead(month).over(_account_history_window()) - 1,
                F.lit(calendar.last_month),
            ).alias("last"),
            *(
                F.sum(name).over(_account_history_window()).alias(name)
                for name in ("current", "base")
            ),
        )
    )
    base_mrr = sum_money("base")
    current_mrr = sum_money("current")
    return (
        mrr_intervals.filter(F.col("base") > 0)
        .join(clean.accounts, "account_id")
        .withColumn(
            "month_index", F.explode(month_sequence(F.col("first"), F.col("last")))
        )
        .groupBy(month_key(month).alias("date_key"), "account_plan_tier")
        .agg(
            F.count("*").alias("base_accounts"),
            base_mrr.alias("base_mrr"),
            current_mrr.alias("current_mrr"),
            safe_divide(current_mrr, base_mrr).alias("net_retention"),
            safe_divide(F.sum(F.least("base", "current")), base_mrr).alias(
                "gross_retention"
            ),
        )
    )


def compute_tier_revenue_breakdown(clean: CleanLayer) -> DataFrame:
    """Break down ARR by account tier, churn status and subscription tier.

    An account's tier often differs from its subscriptions' tiers, so a low tier can lose
    substantial revenue. Each row therefore reports one subscription tier's subscription count,
    seats and share of the segment's ARR.
    """
    subscription_totals = clean.subscriptions.groupBy("account_id", "plan_tier").agg(
        F.count("*").alias("subscriptions"),
        F.sum("seats").alias("seats"),
        F.sum("arr_amount").alias("arr"),
    )
    segment_cols = ["account_plan_tier", "is_churned"]
    return (
        with_first_churn_date(
            clean.accounts.select("account_id", "account_plan_tier"), clean
        )
        .withColumn("is_churned", F.col("first_churn_date").isNotNull())
        .join(subscription_totals, "account_id")
        .groupBy(*segment_cols, "plan_tier")
        .agg(
            F.count("*").alias("accounts"),
            *(
                coalesce_zero(F.sum(name)).alias(name)
                for name in ("subscriptions", "seats")
            ),
            sum_money("arr").alias("arr"),
        )
        .withColumn(
            "arr_share",
            safe_divide("arr", F.sum("arr").over(Window.partitionBy(*segment_cols))),
        )
    )
