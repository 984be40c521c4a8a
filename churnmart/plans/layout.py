"""Warehouse table definitions and partitioning.

Tables are partitioned by values that are stable across updates: keyed records by the month of their
first load, usage and facts by event month, and rejected rows by load ID. Inserts therefore only add
files, and updating a record rewrites a single partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.config import Settings
from churnmart.functions.dates import date_key, year_month
from churnmart.functions.numbers import coalesce_zero
from churnmart.operators import customer360
from churnmart.operators.cleaning import CLEANERS, CleanLayer
from churnmart.sources.entities import ENTITIES, FEATURE_USAGE, LOAD_TIME, Entity
from churnmart.sources.readers import Source
from churnmart.sources.store import TableStore

LOAD_MONTH = "load_month"
USAGE_MONTH = "usage_month"
FACT_MONTH = "month_year_sort"
LOAD_ID = "load_id"
PARTITION_COLUMNS = [LOAD_MONTH, USAGE_MONTH, FACT_MONTH]

# Key column of each dimension table.
DIMENSION_KEYS = {
    "dim_account": "account_id",
    "dim_subscription": "subscription_id",
    "dim_feature": "feature_key",
    "dim_date": "date_key",
    "dim_reason": "reason_key",
}
# Key columns of each fact table.
FACT_KEYS = {
    "fact_subscription_revenue": ["subscription_id", "date_key"],
    "fact_churn_events": ["churn_event_id"],
    "fact_feature_usage": ["subscription_id", "feature_key", "date_key"],
    "fact_support_interactions": ["ticket_id"],
    "fact_account_monthly": ["account_id", "date_key"],
    "fact_feature_adoption": ["account_id", "date_key", "feature_name"],
    "fact_customer_health": ["account_id", "date_key"],
}
VIEWS = {
    "customer_360_account": customer360.customer_360_account,
    "customer_360_subscription": customer360.customer_360_subscription,
}
LAYERS = {
    "raw": [entity.raw_table for entity in ENTITIES],
    "clean": [entity.clean_table for entity in ENTITIES],
    "dimension": list(DIMENSION_KEYS),
    "fact": list(FACT_KEYS),
    "view": list(VIEWS),
}
TABLES = [name for names in LAYERS.values() for name in names if name not in VIEWS]

# Optional materialized copy of the account view.
ACCOUNT_360_TABLE = "account_360"
SIGNUP_MONTH = "signup_month"

# Metadata keys: star schema build settings, and whether raw tables were replaced without a rebuild.
STAR_PERIOD = "star_schema_period"
RAW_REPLACED = "raw_replaced"


def get_star_settings_key(settings: Settings) -> str:
    """Return a key identifying the settings that the star schema depends on."""
    return f"{settings.calendar.start} to {settings.calendar.end}, month {settings.current_month}"


def get_view_settings_key(settings: Settings) -> str:
    """Return a key identifying the settings that the views depend on."""
    return f"{settings.as_of}, {settings.risk}"


def has_star_schema(store: TableStore, settings: Settings) -> bool:
    """Return whether the store has all dimensions and facts, built for this calendar and month."""
    return store.mark(STAR_PERIOD) == get_star_settings_key(settings)


def month_partition(date_col: Column | str) -> Column:
    """Return the yyyyMM partition value, or 0 for a null date."""
    return coalesce_zero(year_month(date_key(date_col)))


def partition_column(entity: Entity) -> str:
    """Return the partition column of an entity's raw and clean tables."""
    return USAGE_MONTH if entity is FEATURE_USAGE else LOAD_MONTH


def raw_to_store(raw: DataFrame, entity: Entity) -> DataFrame:
    """Add the entity's partition column to raw rows."""
    date_col = "usage_date" if entity is FEATURE_USAGE else LOAD_TIME
    return raw.withColumn(partition_column(entity), month_partition(date_col))


def prepare_clean_layer(partitioned_raw: Source) -> CleanLayer:
    """Build the clean layer from partitioned raw tables, preserving their partition columns."""
    return CleanLayer(lambda e: CLEANERS[e](partitioned_raw(e), [partition_column(e)]))


def with_load_id(rejected: DataFrame) -> DataFrame:
    """Add the quarantine partition column: the load time in microseconds since the epoch."""
    epoch_micros = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', {LOAD_TIME})"
    return rejected.withColumn(LOAD_ID, F.expr(epoch_micros))


def with_fact_month(fact: DataFrame) -> DataFrame:
    """Add the yyyyMM partition column to a fact table."""
    return fact.withColumn(FACT_MONTH, year_month(F.col("date_key")))


def prepare_account_360(clean: CleanLayer, settings: Settings) -> DataFrame:
    view = customer360.customer_360_account(clean, settings)
    return view.withColumn(SIGNUP_MONTH, month_partition("signup_date"))


def read_staging_layer(store: TableStore) -> Source:
    """Return a reader for the warehouse's staging tables."""
    return lambda entity: store.read(entity.staging_table)


def read_raw_layer(store: TableStore) -> Source:
    """Return a reader for the warehouse's raw tables, without their partition columns."""
    return lambda entity: store.read(entity.raw_table).drop(partition_column(entity))


def read_clean_layer(store: TableStore) -> CleanLayer:
    """Read the warehouse's clean tables, deriving any missing ones from the raw tables."""

    def read_table(entity: Entity) -> DataFrame:
        if store.exists(entity.clean_table):
            return store.read(entity.clean_table).drop(partition_column(entity))
        return CLEANERS[entity](store.read(entity.raw_table))

    return CleanLayer(read_table)
