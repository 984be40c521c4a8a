"""Individual clean layer and star schema tables, computed directly from the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnmart.config import DEFAULTS, Settings
from churnmart.operators import dimensions, facts
from churnmart.queries.inputs import read_clean


def clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all accounts with normalized labels."""
    return read_clean(spark, data_dir).accounts


def clean_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscriptions with a valid date range, normalized labels and open ones flagged."""
    return read_clean(spark, data_dir).subscriptions


def clean_churn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn events with non-null dates and normalized reason codes."""
    return read_clean(spark, data_dir).churn_events


def clean_feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage rows with non-null dates and normalized feature names."""
    return read_clean(spark, data_dir).usage


def clean_support_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets with non-null submission dates and normalized priorities."""
    return read_clean(spark, data_dir).tickets


def dim_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account dimension."""
    return dimensions.dim_account(read_clean(spark, data_dir))


def dim_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the subscription dimension."""
    return dimensions.dim_subscription(read_clean(spark, data_dir))


def dim_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature dimension with surrogate keys."""
    return dimensions.dim_feature(read_clean(spark, data_dir))


def dim_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the churn reason dimension with surrogate keys."""
    return dimensions.dim_reason(read_clean(spark, data_dir))


def fact_subscription_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute recurring revenue per subscription and month."""
    return facts.fact_subscription_revenue(read_clean(spark, data_dir), settings)


def fact_churn_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich churn events with time since signup and the subscription active at churn."""
    clean = read_clean(spark, data_dir)
    return facts.fact_churn_events(clean, dimensions.dim_reason(clean), settings)


def fact_feature_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate usage by subscription, feature and day."""
    clean = read_clean(spark, data_dir)
    return facts.fact_feature_usage(clean, dimensions.dim_feature(clean), settings)


def fact_support_interactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich tickets with weekend and resolution metrics."""
    return facts.fact_support_interactions(read_clean(spark, data_dir), settings)


def fact_account_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a dense monthly snapshot of every account."""
    return facts.fact_account_monthly(read_clean(spark, data_dir), settings)


def fact_feature_adoption(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate usage and active days by account, month and feature."""
    clean = read_clean(spark, data_dir)
    return facts.fact_feature_adoption(
        facts.aggregate_monthly_usage(clean, settings.calendar)
    )


def fact_customer_health(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a dense monthly snapshot of every account's health score."""
    clean = read_clean(spark, data_dir)
    usage = facts.aggregate_monthly_usage(clean, settings.calendar, known_only=False)
    return facts.fact_customer_health(clean, usage, settings)
