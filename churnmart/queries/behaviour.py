"""Product usage and customer support queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnmart.config import DEFAULTS, Settings
from churnmart.functions.dates import month_key
from churnmart.operators import dimensions, engagement, facts, reports, support
from churnmart.operators.customer360 import build_account_lifecycles, with_support
from churnmart.queries.inputs import read_clean, open_store, find_star_schema_store

REACH_SKETCHES_TABLE = "feature_reach_sketches"


def rolling_active_accounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact daily, weekly and monthly active account counts for each day."""
    return engagement.count_rolling_active_accounts(
        read_clean(spark, data_dir), settings.calendar
    )


def pre_churn_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare usage and tickets just before each churn event with the preceding month."""
    return engagement.compute_pre_churn_activity(read_clean(spark, data_dir))


def feature_churn_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify features whose early adoption is associated with lower churn."""
    return engagement.compute_feature_churn_lift(read_clean(spark, data_dir))


def approx_feature_reach(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write monthly account sketches and use them to estimate distinct accounts per feature."""
    store = open_store(spark, output)
    sketches = engagement.build_monthly_reach_sketches(
        read_clean(spark, data_dir), settings.calendar
    )
    store.replace(REACH_SKETCHES_TABLE, sketches)
    return engagement.estimate_feature_reach(store.read(REACH_SKETCHES_TABLE))


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate usage duration quantiles per feature."""
    return engagement.estimate_usage_duration_quantiles(
        read_clean(spark, data_dir).usage
    )


def support_by_churn_stage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate resolution times, urgent tickets and support-related churn by churn stage."""
    clean = read_clean(spark, data_dir)
    return reports.compute_support_by_churn_stage(
        with_support(build_account_lifecycles(clean, settings), clean)
    )


def support_by_plan_in_force(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate support turnaround times by priority and the plan active on the ticket date."""
    return support.compute_support_by_active_plan(
        read_clean(spark, data_dir), settings.calendar
    )


def weekly_support_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate ticket volume, urgency and resolution time by calendar week."""
    if star_store := find_star_schema_store(spark, data_dir, settings):
        interactions = star_store.read("fact_support_interactions")
        dates = star_store.read("dim_date")
    else:
        interactions = facts.fact_support_interactions(
            read_clean(spark, data_dir), settings
        )
        dates = dimensions.dim_date(spark, settings.calendar)
    return reports.compute_weekly_support_load(interactions, dates)


def account_health_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the monthly distribution of subscribed accounts and their MRR by health score."""
    if star_store := find_star_schema_store(spark, data_dir, settings):
        accounts = star_store.read("dim_account")
        revenue = star_store.read("fact_subscription_revenue")
        scores = star_store.read("fact_customer_health").filter(
            "support_ticket_count > 0"
        )
    else:
        clean = read_clean(spark, data_dir)
        accounts = clean.accounts
        revenue = facts.fact_subscription_revenue(clean, settings)
        scores = facts.aggregate_monthly_support(clean.tickets, settings.calendar)
        scores = scores.withColumn("date_key", month_key(scores["month_index"]))
    return reports.compute_health_trend(accounts, scores, revenue)


def ticket_audit_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a deterministic sample of 50 tickets per churn stage and high-priority level."""
    return support.sample_tickets_for_audit(read_clean(spark, data_dir), settings)
