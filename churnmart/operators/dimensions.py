"""The five dimension tables of the star schema. They contain no measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.config import Calendar
from churnmart.functions.dates import (
    date_key,
    to_date_column,
    sunday_week_of_year,
    year_month,
)
from churnmart.functions.numbers import coalesce_zero
from churnmart.operators.cleaning import CleanLayer
from churnmart.operators.joins import join_null_safe
from churnmart.operators.ranking import with_surrogate_key
from churnmart.runtime import checkpoint
from churnmart.sources.entities import ACCOUNTS, SUBSCRIPTIONS

ACCOUNT_ATTRIBUTES = [
    "industry",
    "country",
    "signup_date",
    "referral_source",
    "account_plan_tier",
]
FEATURE_COLUMNS = ["feature_name", "is_beta_feature"]
ACCOUNT_COLUMNS = ["account_id", *ACCOUNT_ATTRIBUTES]
SUBSCRIPTION_COLUMNS = [
    "subscription_id",
    "account_id",
    "plan_tier",
    "billing_frequency",
    "seats",
    "start_date",
    "end_date",
    "is_active_subscription",
]


def dim_account(clean: CleanLayer) -> DataFrame:
    """Return one row per account, identified by its natural key."""
    return clean.accounts.select(*ACCOUNT_COLUMNS)


def dim_subscription(clean: CleanLayer) -> DataFrame:
    """Return one row per subscription, with its date range and attributes."""
    return clean.subscriptions.select(*SUBSCRIPTION_COLUMNS)


def dim_feature(clean: CleanLayer) -> DataFrame:
    """Return one row per distinct feature name and beta flag in the usage data, including nulls."""
    return with_surrogate_key(
        clean.usage.select(*FEATURE_COLUMNS).distinct(), "feature_key"
    )


def get_distinct_reasons(clean: CleanLayer) -> DataFrame:
    return clean.churn_events.select("reason_code").dropna().distinct()


def dim_reason(clean: CleanLayer) -> DataFrame:
    """Return one row per distinct non-null churn reason."""
    return with_surrogate_key(get_distinct_reasons(clean), "reason_key")


def assign_stable_surrogate_keys(
    members: DataFrame, existing_dim: DataFrame
) -> DataFrame:
    """Reuse the surrogate keys of existing members and assign new keys above the current maximum."""
    key = existing_dim.columns[0]
    (max_key,) = existing_dim.agg(coalesce_zero(F.max(key))).first()
    joined = checkpoint(join_null_safe(members, existing_dim, members.columns, "left"))
    new_members = with_surrogate_key(joined.filter(F.col(key).isNull()).drop(key), key)
    return new_members.withColumn(key, F.col(key) + max_key).unionByName(
        joined.dropna(subset=key)
    )


def dim_date(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Return one row per calendar day. `week` and `day_of_week` both start on Sunday."""
    day = F.date_add(to_date_column(calendar.start), F.col("id").cast("int"))
    return spark.range(calendar.day_count, numPartitions=1).select(
        date_key(day).alias("date_key"),
        day.alias("date"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.date_format(day, "MMMM yyyy").alias("month_year"),
        year_month(date_key(day)).alias("month_year_sort"),
        F.date_format(day, "EEEE").alias("day_name"),
        F.quarter(day).alias("quarter"),
        sunday_week_of_year(day).alias("week"),
        F.weekofyear(day).alias("iso_week"),
        F.dayofweek(day).alias("day_of_week"),
    )


# Dimensions that are projections of a clean table, followed by those with a surrogate key.
DIMENSION_PROJECTIONS = {
    "dim_account": (ACCOUNTS, ACCOUNT_COLUMNS),
    "dim_subscription": (SUBSCRIPTIONS, SUBSCRIPTION_COLUMNS),
}
SURROGATE_KEY_DIMENSIONS = {"dim_feature": dim_feature, "dim_reason": dim_reason}
