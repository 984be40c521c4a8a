"""Streaming jobs that process the files available in `data_dir` and return their sink tables.

Rerunning a job with the same `output` processes only the files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnmart.config import DEFAULTS, Settings
from churnmart.operators.cleaning import CLEANERS
from churnmart.plans.layout import FACT_MONTH, USAGE_MONTH
from churnmart.queries.inputs import read_clean, open_store
from churnmart.sources.entities import (
    CHURN_EVENTS,
    FEATURE_USAGE,
    SUPPORT_TICKETS,
    Entity,
)
from churnmart.sources.readers import read_parquet_stream, table_path
from churnmart.streaming import support, usage


def _read_raw_stream(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, entity.raw_table), entity.raw_schema
    )


def _read_clean_stream(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return CLEANERS[entity](_read_raw_stream(spark, data_dir, entity))


def stream_usage_ingest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Incrementally append new staging files to the clean usage table."""
    store = open_store(spark, output)
    path = table_path(data_dir, FEATURE_USAGE.staging_table)
    stream = read_parquet_stream(spark, path, FEATURE_USAGE.staging_schema)
    usage.ingest_usage(stream, store, settings).awaitTermination()
    return store.read(FEATURE_USAGE.clean_table).drop(USAGE_MONTH)


def stream_daily_feature_usage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily usage totals per feature, deduplicating redelivered rows."""
    store = open_store(spark, output)
    usage.track_daily_usage(
        _read_raw_stream(spark, data_dir, FEATURE_USAGE), store
    ).awaitTermination()
    return store.read(usage.DAILY_TOTALS_TABLE).drop(USAGE_MONTH)


def stream_account_activation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each account's early feature adoption and activation date."""
    store = open_store(spark, output)
    stream = _read_clean_stream(spark, data_dir, FEATURE_USAGE)
    usage.track_activation(
        stream, read_clean(spark, data_dir), store
    ).awaitTermination()
    return store.read(usage.ACTIVATION_TABLE).drop(usage.SIGNUP_QUARTER)


def stream_support_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Emit an alert for each account that crosses one of the risk score's support thresholds."""
    store = open_store(spark, output)
    stream = _read_clean_stream(spark, data_dir, SUPPORT_TICKETS)
    support.raise_risk_alerts(stream, store, settings).awaitTermination()
    return store.read(support.ALERTS_TABLE).drop(support.BUCKET)


def stream_account_health(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Maintain the health score for each account and month that has tickets."""
    store = open_store(spark, output)
    stream = _read_clean_stream(spark, data_dir, SUPPORT_TICKETS)
    support.track_health(
        stream, read_clean(spark, data_dir), store, settings
    ).awaitTermination()
    return store.read(support.HEALTH_TABLE).drop(FACT_MONTH)


def stream_tickets_before_churn(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each churn event to the urgent tickets from the preceding 30 days."""
    store = open_store(spark, output)
    tickets, events = (
        _read_clean_stream(spark, data_dir, e) for e in (SUPPORT_TICKETS, CHURN_EVENTS)
    )
    support.link_tickets_to_churn(tickets, events, store).awaitTermination()
    return store.read(support.CHURN_TICKETS_TABLE).drop(support.PERIOD)
