"""Monthly monitoring dashboard metrics per account segment, computed only from the star schema."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.functions.dates import year_month
from churnmart.functions.numbers import flag, sum_money, coalesce_zero
from churnmart.functions.scoring import HEALTH_WITHOUT_TICKETS
from churnmart.operators.joins import lookup_join, union_all
from churnmart.operators.usage import map_usage_to_accounts

MONTH_COLUMN = "month_year_sort"
SEGMENT_COLUMNS = ["account_plan_tier", "industry"]


def compute_monthly_metrics(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Compute metrics per calendar month, plan tier and industry.

    `read_table` returns a star schema table by name. To avoid join fan-out, the facts are unioned
    and summed per account and month. The two dense facts contribute only their non-default rows.
    """
    accounts = read_table("dim_account").select("account_id", *SEGMENT_COLUMNS)
    unioned_facts = union_all(_select_fact_measures(read_table))
    measures = unioned_facts.columns[2:]
    account_totals = unioned_facts.groupBy("account_id", MONTH_COLUMN).agg(
        *(F.sum(m).alias(m) for m in measures)
    )
    months = read_table("dim_date").agg(F.collect_set(MONTH_COLUMN)).scalar()
    segment_spine = (
        accounts.select(*SEGMENT_COLUMNS).distinct().withColumn("months", months)
    )
    segment_spine = segment_spine.select(
        *SEGMENT_COLUMNS, F.explode("months").alias(MONTH_COLUMN)
    )

    def sum_or_zero(name: str) -> Column:
        return coalesce_zero(F.sum(name)).alias(name)

    health_score = F.coalesce("health_score", F.lit(HEALTH_WITHOUT_TICKETS))
    return (
        union_all([account_totals.join(accounts, "account_id"), segment_spine])
        .groupBy(MONTH_COLUMN, *SEGMENT_COLUMNS)
        .agg(
            *map(sum_or_zero, ["active_accounts", "churned_accounts"]),
            *(sum_money(name).alias(name) for name in ("total_mrr", "refunds_usd")),
            *map(
                sum_or_zero, ["support_churn_events", "tickets", "resolved_within_24h"]
            ),
            *map(sum_or_zero, ["usage_count", "beta_usage_count"]),
            F.count("features_used").alias("using_accounts"),
            F.avg(F.when(F.col("active_accounts") == 1, health_score)).alias(
                "mean_health_score"
            ),
        )
    )


def _select_fact_measures(read_table: Callable[[str], DataFrame]) -> list[DataFrame]:
    """Project each fact table to account ID, month and its measures."""
    month = year_month(F.col("date_key")).alias(MONTH_COLUMN)

    def select_measures(fact: DataFrame, **measures: Column) -> DataFrame:
        return fact.select(
            "account_id", month, *(m.alias(name) for name, m in measures.items())
        )

    events = read_table("fact_churn_events").drop("reason_code")
    events = lookup_join(
        events, read_table("dim_reason"), ["reason_key"], ["churn_event_id"]
    )
    usage = read_table("fact_feature_usage").drop("feature_name", "is_beta_feature")
    usage = lookup_join(
        usage,
        read_table("dim_feature"),
        ["feature_key"],
        ["subscription_id", "date_key"],
    )
    usage = usage.select(
        "subscription_id",
        month,
        "usage_count",
        F.when(F.col("is_beta_feature"), F.col("usage_count")).alias(
            "beta_usage_count"
        ),
    )
    return [
        select_measures(
            read_table("fact_account_monthly").filter(
                "has_active_subscription + churned_this_month > 0"
            ),
            active_accounts=F.col("has_active_subscription"),
            churned_accounts=F.col("churned_this_month"),
        ),
        select_measures(
            read_table("fact_subscription_revenue"), total_mrr=F.col("mrr_amount")
        ),
        select_measures(
            events,
            refunds_usd=F.col("refund_amount_usd"),
            support_churn_events=flag(F.col("reason_code") == "support"),
        ),
        select_measures(
            read_table("fact_support_interactions"),
            tickets=F.lit(1),
            resolved_within_24h=F.col("resolved_within_24h"),
        ),
        map_usage_to_accounts(
            usage,
            dict.fromkeys(usage.columns[2:], F.sum),
            read_table("dim_subscription"),
        ),
        select_measures(
            read_table("fact_feature_adoption").filter("used_feature_flag = 1"),
            features_used=F.lit(1),
        ),
        select_measures(
            read_table("fact_customer_health").filter(
                F.col("health_score") != HEALTH_WITHOUT_TICKETS
            ),
            health_score=F.col("health_score"),
        ),
    ]
