"""Jobs that rebuild warehouse layers. Each returns a result read back from the written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.config import DEFAULTS, Settings
from churnmart.operators.dashboard import compute_monthly_metrics
from churnmart.plans import catalog, layout, reconciliation, refresh
from churnmart.queries.inputs import (
    read_clean,
    read_raw,
    open_store,
    find_star_schema_store,
)
from churnmart.sources import entities
from churnmart.sources.readers import read_raw_parquet, staged_csv, staged_parquet

DASHBOARD_TABLE = "dashboard_monthly"


def warehouse_full_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild all 22 tables and both views from staging and return their row counts."""
    store = open_store(spark, output)
    refresh.full_refresh(staged_parquet(spark, data_dir), store, settings, strict)
    return reconciliation.warehouse_report(store)


def import_csv_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import the CSV files under `<data_dir>/<entity>/` into staging and return control totals."""
    store = open_store(spark, output)
    refresh.import_staging(staged_csv(spark, data_dir), store)
    return reconciliation.staging_report(store)


def reload_raw_layer(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Reload the five raw tables and reconcile their row counts against staging."""
    staged = staged_parquet(spark, data_dir)
    store = open_store(spark, output)
    refresh.reload_raw(staged, store, settings, strict)
    return reconciliation.raw_report(staged, store)


def _load_entity(
    spark: SparkSession,
    data_dir: str,
    entity: entities.Entity,
    settings: Settings,
    output: str | None,
) -> DataFrame:
    store = open_store(spark, output)
    refresh.reload_raw(
        staged_parquet(spark, data_dir), store, settings, entities=[entity]
    )
    return layout.read_raw_layer(store)(entity)


def load_accounts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Reload only the raw accounts table and return it."""
    return _load_entity(spark, data_dir, entities.ACCOUNTS, settings, output)


def load_subscriptions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Reload only the raw subscriptions table and return it."""
    return _load_entity(spark, data_dir, entities.SUBSCRIPTIONS, settings, output)


def load_churn_events(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Reload only the raw churn events table and return it."""
    return _load_entity(spark, data_dir, entities.CHURN_EVENTS, settings, output)


def load_feature_usage(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Reload only the raw feature usage table and return it."""
    return _load_entity(spark, data_dir, entities.FEATURE_USAGE, settings, output)


def load_support_tickets(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Reload only the raw support tickets table and return it."""
    return _load_entity(spark, data_dir, entities.SUPPORT_TICKETS, settings, output)


def build_clean_layer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the five clean tables and return the retained and dropped row counts."""
    raw = read_raw(spark, data_dir)
    store = open_store(spark, output)
    refresh.build_clean(raw, store)
    return reconciliation.clean_report(raw, store)


def build_dimensions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write the five dimension tables and return their row and key counts."""
    store = open_store(spark, output)
    refresh.build_dimensions(read_clean(spark, data_dir), store, settings)
    return reconciliation.dimension_report(store)


def build_facts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write the seven fact tables and their dimensions, and return monthly fact row counts."""
    store = open_store(spark, output)
    refresh.build_star_schema(read_clean(spark, data_dir), store, settings)
    return reconciliation.fact_report(store)


def star_schema_dashboard(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write the monthly dashboard metrics, materializing the star schema first if needed."""
    store = open_store(spark, output)
    star_store = find_star_schema_store(
        spark, data_dir, settings
    ) or find_star_schema_store(spark, store.root, settings)
    if star_store is None:
        refresh.build_star_schema(read_clean(spark, data_dir), store, settings)
        star_store = store.snapshot()
    store.replace(DASHBOARD_TABLE, compute_monthly_metrics(star_store.read))
    return store.read(DASHBOARD_TABLE)


def publish_warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish to the catalog from staging, then from raw; verify each release in a new session."""
    store, database = (
        open_store(spark, output),
        database or f"warehouse_{uuid.uuid4().hex}",
    )

    def publish_release(release_number: int) -> DataFrame:
        catalog.register_warehouse(store, database, settings)
        report = reconciliation.release_report(spark.newSession(), database)
        return report.select(F.lit(release_number).alias("release_number"), "*")

    refresh.full_refresh(staged_parquet(spark, data_dir), store, settings)
    first_report = publish_release(1)
    refresh.build_from_raw_tables(read_raw_parquet(spark, data_dir), store, settings)
    store.replace("release_checks", first_report.union(publish_release(2)).coalesce(1))
    return store.read("release_checks")
