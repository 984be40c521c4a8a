"""Queries for the Customer 360 views and their components, each reading only the tables it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnmart.config import DEFAULTS, Settings
from churnmart.operators import customer360, risk
from churnmart.plans.refresh import publish_view
from churnmart.queries.inputs import read_clean


def customer_360_account(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish and return the account-level Customer 360 view."""
    return publish_view("customer_360_account", read_clean(spark, data_dir), settings)


def customer_360_subscription(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish and return the view that joins each subscription to its account's churn events."""
    return publish_view(
        "customer_360_subscription", read_clean(spark, data_dir), settings
    )


def account_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime subscription and recurring revenue totals for each account."""
    clean = read_clean(spark, data_dir)
    return customer360.with_revenue(
        clean.accounts.select(*customer360.IDENTITY_COLUMNS), clean
    )


def early_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct features each account used by day 14 and day 30 after signup."""
    clean = read_clean(spark, data_dir)
    signups = clean.accounts.select("account_id", "signup_date")
    return customer360.with_adoption(signups, clean).drop("signup_date")


def support_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket volume and resolution time for each account ID with tickets."""
    return customer360.compute_support_metrics(read_clean(spark, data_dir).tickets)


def churn_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one churn status row for each account ID with churn events."""
    return customer360.compute_churn_status(
        read_clean(spark, data_dir).churn_events, settings.as_of
    )


def churn_event_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the churn status of each event, as used by the subscription view."""
    return customer360.compute_churn_event_status(
        read_clean(spark, data_dir).churn_events, settings.as_of
    )


def account_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each account's churn risk score and level."""
    scored = risk.account_risk(read_clean(spark, data_dir), settings)
    return scored.select("account_id", *customer360.RISK_COLUMNS)


def account_lifecycle_stage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each account's lifespan band and its lifecycle stage at churn."""
    accounts = customer360.build_account_lifecycles(
        read_clean(spark, data_dir), settings
    )
    return accounts.select("account_id", *customer360.LIFECYCLE_COLUMNS)


def churned_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the recurring revenue lost since each account churned."""
    accounts = customer360.build_account_outcomes(read_clean(spark, data_dir), settings)
    return accounts.select("account_id", *customer360.LOST_REVENUE_COLUMNS)


def signup_cohort(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each account's signup cohort and cohort age band."""
    accounts = customer360.build_account_lifecycles(
        read_clean(spark, data_dir), settings
    )
    return accounts.select("account_id", *customer360.COHORT_COLUMNS)
