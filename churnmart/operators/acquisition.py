"""Customer acquisition cost and payback period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnmart.config import DEFAULTS, Settings
from churnmart.functions.dates import in_calendar_range, to_month_index
from churnmart.functions.numbers import sum_money, coalesce_zero, safe_divide
from churnmart.functions.text import label
from churnmart.operators.cleaning import CleanLayer
from churnmart.operators.facts import revenue_months
from churnmart.operators.joins import lookup_join, union_all

COHORT_KEYS = ["referral_source", "cohort_month"]


def acquisition_payback(
    clean: CleanLayer, spend: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute acquisition cost and payback per referral source and month with signups or spend.

    `payback_months` is the cohort's age when its cumulative MRR first reached its spend. It is
    null if that has not happened yet, or if nothing was spent.
    """

    def assign_cohorts(
        df: DataFrame, date_col: str, *columns: Column | str
    ) -> DataFrame:
        return df.filter(in_calendar_range(date_col, settings.calendar)).select(
            label("referral_source").alias("referral_source"),
            F.trunc(date_col, "month").alias("cohort_month"),
            *columns,
        )

    signups = assign_cohorts(clean.accounts, "signup_date", "account_id")
    age = F.col("age")
    age_zero = F.lit(0).alias("age")
    # Explode terms into months after the join, so the rows feed straight into partial aggregation.
    revenue = (
        lookup_join(
            clean.subscriptions, signups, ["account_id"], ["subscription_id"], "inner"
        )
        .withColumn("month_index", F.explode(revenue_months(settings)))
        .withColumn("age", F.col("month_index") - to_month_index("cohort_month"))
        .filter(age >= 0)
        .select(*COHORT_KEYS, age, "mrr_amount")
    )
    cohort_dfs = [
        revenue,
        signups.select(*COHORT_KEYS, age_zero, F.lit(1).alias("signups")),
        assign_cohorts(spend, "spend_date", age_zero, "amount_usd"),
    ]
    by_cohort = Window.partitionBy(*COHORT_KEYS)
    total_spend = F.sum("amount_usd").over(by_cohort)
    cumulative_mrr = F.sum("mrr_amount").over(by_cohort.orderBy(age))
    return (
        union_all(cohort_dfs)
        .groupBy(*COHORT_KEYS, age)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("signups", "amount_usd", "mrr_amount")
            )
        )
        .withColumn("paid_back", (total_spend > 0) & (cumulative_mrr >= total_spend))
        .groupBy(*COHORT_KEYS)
        .agg(
            coalesce_zero(F.sum("signups")).alias("new_accounts"),
            sum_money("amount_usd").alias("spend_usd"),
            safe_divide(sum_money("amount_usd"), F.sum("signups")).alias(
                "cost_per_account"
            ),
            sum_money("mrr_amount").alias("revenue_to_date"),
            F.min(F.when(F.col("paid_back"), age)).alias("payback_months"),
        )
    )
