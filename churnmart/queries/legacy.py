"""Legacy SQL warehouse tables that violate their declared grain, for migration reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnmart.config import DEFAULTS, Settings
from churnmart.operators import dimensions, migration
from churnmart.queries.inputs import read_clean


def grain_inflation_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare row counts of eight tables at their declared grain with the legacy warehouse."""
    return migration.audit_grain_inflation(read_clean(spark, data_dir), settings)


def legacy_dim_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy reason dimension, which has one row per churn event."""
    return migration.legacy_dim_reason(read_clean(spark, data_dir))


def legacy_subscription_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the legacy revenue fact, which covers only each subscription's first month."""
    return migration.legacy_subscription_revenue(read_clean(spark, data_dir), settings)


def legacy_feature_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the legacy usage fact, which is unaggregated and joins features on name only."""
    clean = read_clean(spark, data_dir)
    return migration.legacy_feature_usage(
        clean, dimensions.dim_feature(clean), settings
    )


def legacy_account_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the legacy account snapshot at daily grain, ignoring ended subscriptions."""
    return migration.legacy_account_monthly(read_clean(spark, data_dir), settings)


def legacy_feature_adoption(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the legacy adoption fact by subscription and day."""
    return migration.legacy_feature_adoption(read_clean(spark, data_dir), settings)


def legacy_customer_health(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the legacy health fact at daily grain, reproducing its incorrect usage join key."""
    return migration.legacy_customer_health(read_clean(spark, data_dir), settings)


def legacy_customer_360_subscription(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the legacy subscription view with a duplicate count for each row."""
    return migration.legacy_customer_360_subscription(
        read_clean(spark, data_dir), settings
    )
