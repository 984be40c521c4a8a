"""The churn report and its dashboard metrics.

`accounts` is any table with one row per account and the Customer 360 columns that a report uses:
the view itself, a materialized copy, or a narrower subset such as `build_account_outcomes`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnmart.config import Calendar
from churnmart.functions import scoring
from churnmart.functions.dates import month_key
from churnmart.functions.numbers import (
    REPORT_MONEY_TYPE,
    flag,
    sum_money,
    coalesce_zero,
    safe_divide,
    grand_total,
)
from churnmart.operators.customer360 import is_churned
from churnmart.operators.joins import union_all
from churnmart.operators.ranking import with_running_totals

SEGMENT_ATTRIBUTES = ["industry", "country", "referral_source", "account_plan_tier"]


class RetentionScenario(NamedTuple):
    """A retention initiative and the share of lost ARR it would recover in an account segment."""

    name: str
    recovery_rate: Decimal
    segment: Column


def get_proposed_scenarios() -> list[RetentionScenario]:
    """Return the scenarios proposed in the churn report. Their segments overlap."""
    is_mature = F.coalesce(
        F.col("cohort_number") > scoring.MATURE_COHORT_MONTHS, F.lit(True)
    )
    is_late = scoring.binary_churn_stage(F.col("months_to_churn")) == "late"
    return [
        RetentionScenario("mature_cohorts", Decimal("0.10"), is_mature),
        RetentionScenario(
            "late_support_churn", Decimal("0.20"), is_late & _is_support_churn()
        ),
        RetentionScenario("all_segments_low", Decimal("0.05"), F.lit(True)),
        RetentionScenario("all_segments_high", Decimal("0.10"), F.lit(True)),
        RetentionScenario(
            "basic_tier", Decimal("0.05"), F.col("account_plan_tier") == "basic"
        ),
    ]


def _is_support_churn() -> Column:
    return F.col("reason_code") == "support"


def _sum_lost_arr(condition: Column) -> Column:
    return sum_money(F.when(condition, F.col("total_arr_amount")))


def churn_count_aggregates() -> list[Column]:
    """Return the aggregate expressions for `accounts` and `churned_accounts`."""
    return [
        F.count("*").alias("accounts"),
        F.count_if(is_churned()).alias("churned_accounts"),
    ]


def churn_kpis(accounts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute churn rate, retention rate and lost ARR, overall or grouped by `group_cols`."""
    churn_rate = safe_divide(F.count_if(is_churned()), F.count("*"))
    return accounts.groupBy(*group_cols).agg(
        *churn_count_aggregates(),
        churn_rate.alias("churn_rate"),
        (1 - churn_rate).alias("retention_rate"),
        _sum_lost_arr(is_churned()).alias("lost_arr"),
        sum_money("estimated_arr_churned").alias("estimated_arr_churned"),
    )


def compute_cohort_revenue_concentration(accounts: DataFrame) -> DataFrame:
    """Compute lost ARR per cohort age bucket and each bucket's share of the total."""
    return (
        churn_kpis(accounts, "cohort_bucket")
        .drop("churn_rate", "retention_rate")
        .withColumn("lost_arr_share", safe_divide("lost_arr", grand_total("lost_arr")))
    )


def rank_churn_reasons_by_stage(accounts: DataFrame) -> DataFrame:
    """Rank churn reasons by account count within the early and late churn stages."""
    stage_window = Window.partitionBy("stage")
    return (
        accounts.filter(F.col("months_to_churn").isNotNull())
        .groupBy(
            scoring.binary_churn_stage(F.col("months_to_churn")).alias("stage"),
            "reason_code",
        )
        .agg(F.count("*").alias("churned_accounts"))
        .withColumns(
            {
                "stage_share": safe_divide(
                    "churned_accounts", F.sum("churned_accounts").over(stage_window)
                ),
                "reason_rank": F.dense_rank().over(
                    stage_window.orderBy(F.desc("churned_accounts"))
                ),
            }
        )
    )


def compute_churn_by_risk_level(accounts: DataFrame) -> DataFrame:
    """Compute churn per risk level. An effective rule concentrates churn in the high levels."""
    return (
        accounts.groupBy("risk_level")
        .agg(*churn_count_aggregates())
        .withColumns(
            {
                "churn_rate": safe_divide("churned_accounts", "accounts"),
                "share_of_churn": safe_divide(
                    "churned_accounts", grand_total("churned_accounts")
                ),
            }
        )
    )


def compute_support_by_churn_stage(accounts: DataFrame) -> DataFrame:
    """Compute resolution time, ticket load and the support-related churn share per churn stage."""
    has_tickets = F.col("total_tickets") > 0
    churned_count = F.count_if(is_churned())
    return accounts.groupBy("churn_category").agg(
        F.count("*").alias("accounts"),
        F.count_if(has_tickets).alias("accounts_with_tickets"),
        F.avg(F.when(has_tickets, F.col("avg_resolution_days"))).alias(
            "mean_resolution_days"
        ),
        F.sum("high_priority_tickets").alias("high_priority_tickets"),
        churned_count.alias("churned_accounts"),
        safe_divide(F.count_if(_is_support_churn()), churned_count).alias(
            "support_churn_share"
        ),
    )


def compute_subscriber_trend(
    account_monthly: DataFrame, subscription_revenue: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute active, new and churned accounts and MRR for every month from both fact tables."""
    month_spine = account_monthly.sparkSession.range(
        calendar.first_month, calendar.last_month + 1, numPartitions=1
    ).select(month_key(F.col("id")).alias("date_key"))
    flag_cols = {
        "active_accounts": "has_active_subscription",
        "new_accounts": "is_new_account_month",
        "churned_accounts": "churned_this_month",
    }
    account_counts = account_monthly.groupBy("date_key").agg(
        *(F.sum(flag_col).alias(name) for name, flag_col in flag_cols.items())
    )
    revenue = subscription_revenue.groupBy("date_key").agg(
        F.sum("mrr_amount").alias("total_mrr")
    )
    return (
        union_all([month_spine, account_counts, revenue])
        .groupBy("date_key")
        .agg(
            *(coalesce_zero(F.sum(name)).alias(name) for name in flag_cols),
            sum_money("total_mrr").alias("total_mrr"),
        )
    )


def compute_health_trend(
    accounts: DataFrame, scores: DataFrame, subscription_revenue: DataFrame
) -> DataFrame:
    """Count subscribed accounts and sum their MRR per month and health score.

    `scores` only needs the months with tickets, which avoids shuffling a dense account-month grid.
    Accounts without a subscription in the month are excluded, as they would all appear healthy.
    """
    grain_cols = ["account_id", "date_key"]
    union_inputs = [
        subscription_revenue.select(
            *grain_cols, "mrr_amount", F.lit(True).alias("subscribed")
        ),
        scores.select(*grain_cols, "health_score"),
    ]
    score = F.coalesce(F.max("health_score"), F.lit(scoring.HEALTH_WITHOUT_TICKETS))
    return (
        union_all(union_inputs)
        .groupBy(*grain_cols)
        .agg(
            F.sum("mrr_amount").alias("mrr"),
            score.alias("health_score"),
            F.bool_or("subscribed").alias("subscribed"),
        )
        .filter("subscribed")
        .join(accounts.select("account_id"), "account_id")
        .groupBy("date_key", "health_score")
        .agg(F.count("*").alias("accounts"), sum_money("mrr").alias("mrr"))
        .withColumn(
            "mrr_share",
            safe_divide("mrr", F.sum("mrr").over(Window.partitionBy("date_key"))),
        )
    )


def compute_weekly_support_load(
    interactions: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Count tickets per calendar week from the support fact table and the date dimension.

    Weeks start on Sunday and split at year boundaries, so some have fewer than seven `days`.
    """
    count_exprs = {
        "tickets": F.count("*"),
        "high_priority_tickets": F.count_if(
            scoring.is_high_priority(F.col("priority"))
        ),
        "weekend_tickets": F.sum("is_weekend"),
        "escalations": F.count_if("escalation_flag"),
        "resolved_within_24h": F.sum("resolved_within_24h"),
    }
    daily_counts = interactions.groupBy("date_key").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    return (
        dim_date.join(daily_counts, "date_key", "left")
        .groupBy("year", "week")
        .agg(
            F.min("date").alias("first_day"),
            F.count("*").alias("days"),
            *(coalesce_zero(F.sum(name)).alias(name) for name in count_exprs),
        )
    )


def estimate_retention_impact(
    accounts: DataFrame, scenarios: Sequence[RetentionScenario] | None = None
) -> DataFrame:
    """Estimate the ARR each scenario would recover, in a single pass over the churned accounts."""
    scenario_structs = [
        F.struct(
            F.lit(name).alias("scenario"),
            F.lit(rate).cast("decimal(3,2)").alias("recovery_rate"),
            F.count_if(segment).alias("churned_accounts"),
            _sum_lost_arr(segment).alias("lost_arr"),
        )
        for name, rate, segment in scenarios or get_proposed_scenarios()
    ]
    return (
        accounts.filter(is_churned())
        .agg(F.array(*scenario_structs).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn(
            "recovered_arr",
            (F.col("lost_arr") * F.col("recovery_rate")).cast(REPORT_MONEY_TYPE),
        )
    )


def estimate_combined_retention_impact(
    accounts: DataFrame,
    estimates: Mapping[str, Sequence[RetentionScenario]] | None = None,
) -> DataFrame:
    """Compare the ARR recovered by combined scenarios with the sum of their individual results.

    An account matching several scenarios counts once, at the highest recovery rate. The default
    estimates are the proposed scenarios with the low and with the high all-segments rate.
    """
    estimates = estimates or {
        name: [
            scenario
            for scenario in get_proposed_scenarios()
            if scenario.name != excluded
        ]
        for name, excluded in (
            ("low", "all_segments_high"),
            ("high", "all_segments_low"),
        )
    }

    def build_estimate_struct(
        name: str, scenarios: Sequence[RetentionScenario]
    ) -> Column:
        rates = [
            F.when(scenario.segment, F.lit(scenario.recovery_rate))
            for scenario in scenarios
        ]
        max_rate = F.array_max(F.array(*rates))
        return F.struct(
            F.lit(name).alias("estimate"),
            F.count("*").alias("churned_accounts"),
            F.count_if(sum(flag(scenario.segment) for scenario in scenarios) > 1).alias(
                "overlapping_accounts"
            ),
            sum_money("total_arr_amount").alias("lost_arr"),
            reduce(add, map(sum_recovered_arr, rates)).alias("summed_recovered_arr"),
            sum_recovered_arr(max_rate).alias("combined_recovered_arr"),
        )

    def sum_recovered_arr(rate: Column) -> Column:
        return sum_money(F.col("total_arr_amount") * rate)

    return (
        accounts.filter(is_churned())
        .agg(
            F.array(
                *(build_estimate_struct(*estimate) for estimate in estimates.items())
            ).alias("outcomes")
        )
        .select(F.inline("outcomes"))
        .withColumn(
            "double_counted_arr",
            F.col("summed_recovered_arr") - F.col("combined_recovered_arr"),
        )
    )


def estimate_required_acquisitions(
    accounts: DataFrame,
    retention_gains: Sequence[float] = (0.0, 0.05, 0.10, 0.20),
    cost_per_account: Decimal = Decimal("1000.00"),
) -> DataFrame:
    """Estimate the acquisitions required to match current retained ARR at higher retention rates.

    For each retention gain, returns one row per plan tier plus a total row with `all_tiers` true.
    Each saved account is assumed to contribute the mean ARR of churned accounts; with uniform ARR,
    the required count is inversely proportional to the retention rate. `cost_per_account` is an
    assumption; `acquisition_payback` measures it. Without retained ARR, `accounts_needed` is null.
    """
    tier_totals = accounts.groupBy("account_plan_tier").agg(
        *churn_count_aggregates(),
        _sum_lost_arr(is_churned()).alias("lost_arr"),
        sum_money(F.when(~is_churned(), F.col("total_arr_amount"))).alias(
            "retained_arr"
        ),
    )
    segments = tier_totals.rollup("account_plan_tier").agg(
        (F.grouping_id() == 1).alias("all_tiers"),
        *(F.sum(name).alias(name) for name in tier_totals.columns[1:]),
    )
    churn_rate = safe_divide("churned_accounts", "accounts")
    capped_gain = F.least("retention_gain", churn_rate)
    saved_arr = F.greatest("lost_arr", F.lit(0)) * coalesce_zero(
        safe_divide(capped_gain, churn_rate)
    )
    retained_arr = F.col("retained_arr")
    accounts_needed = F.col("accounts_needed")
    required_ratio = F.when(
        retained_arr > 0, safe_divide(retained_arr, retained_arr + saved_arr)
    )
    avoided_acquisitions = F.col("accounts") - accounts_needed
    return (
        segments.withColumn(
            "retention_gain", F.explode(F.lit([float(g) for g in retention_gains]))
        )
        .withColumn(
            "accounts_needed", F.ceil(F.round(F.col("accounts") * required_ratio, 6))
        )
        .select(
            "all_tiers",
            "account_plan_tier",
            "retention_gain",
            (1 - churn_rate + capped_gain).alias("retention_rate"),
            "retained_arr",
            F.col("accounts").alias("accounts_acquired"),
            accounts_needed,
            safe_divide(avoided_acquisitions, "accounts").alias("need_reduction"),
            (accounts_needed * cost_per_account)
            .cast(REPORT_MONEY_TYPE)
            .alias("acquisition_cost"),
            (avoided_acquisitions * cost_per_account)
            .cast(REPORT_MONEY_TYPE)
            .alias("acquisition_cost_saved"),
        )
    )


def build_churn_segment_cube(accounts: DataFrame) -> DataFrame:
    """Cube churn over `SEGMENT_ATTRIBUTES`; `rolled_up` is a bitmask of the omitted attributes.

    Accounts are pre-aggregated to the finest segments, so the cube expands segments, not accounts.
    """
    measures = ["accounts", "churned_accounts", "lost_arr"]
    return (
        churn_kpis(accounts, *SEGMENT_ATTRIBUTES)
        .cube(*SEGMENT_ATTRIBUTES)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *(F.sum(m).alias(m) for m in measures),
        )
        .select(
            "rolled_up",
            *SEGMENT_ATTRIBUTES,
            "accounts",
            "churned_accounts",
            safe_divide("churned_accounts", "accounts").alias("churn_rate"),
            "lost_arr",
        )
    )


def compute_lost_arr_pareto(accounts: DataFrame) -> DataFrame:
    """Rank churned accounts by lost ARR within each tier and compute the cumulative share."""
    losses = accounts.filter(is_churned() & (F.col("total_arr_amount") > 0)).select(
        "account_id", "account_plan_tier", F.col("total_arr_amount").alias("lost_arr")
    )
    ranked = with_running_totals(
        losses,
        group=["account_plan_tier"],
        order=[F.desc("lost_arr"), "account_id"],
        amounts={"loss_rank": F.lit(1), "cumulative_lost_arr": F.col("lost_arr")},
    )
    return ranked.select(
        *losses.columns,
        "loss_rank",
        F.col("cumulative_lost_arr").cast(REPORT_MONEY_TYPE),
        safe_divide("cumulative_lost_arr", "cumulative_lost_arr_total").alias(
            "cumulative_share"
        ),
    )
