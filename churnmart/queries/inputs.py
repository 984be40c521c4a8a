"""Helpers for reading query inputs and opening output stores."""

from __future__ import annotations

from pyspark.sql import SparkSession

from churnmart.config import Settings
from churnmart.operators.cleaning import CleanLayer
from churnmart.plans.layout import has_star_schema, read_clean_layer, read_raw_layer
from churnmart.sources.entities import ACCOUNTS
from churnmart.sources.readers import Source, read_raw_parquet
from churnmart.sources.store import TableStore


def read_raw(spark: SparkSession, data_dir: str) -> Source:
    """Read the warehouse raw layer in `data_dir`, falling back to `raw_<entity>.parquet`."""
    warehouse = TableStore(spark, data_dir).snapshot()
    if warehouse.exists(ACCOUNTS.raw_table):
        return read_raw_layer(warehouse)
    return read_raw_parquet(spark, data_dir)


def read_clean(spark: SparkSession, data_dir: str) -> CleanLayer:
    """Read the clean layer in `data_dir`, or derive it from the raw tables if it is missing."""
    warehouse = TableStore(spark, data_dir).snapshot()
    if warehouse.exists(ACCOUNTS.clean_table):
        return read_clean_layer(warehouse)
    return CleanLayer.from_raw(read_raw(spark, data_dir))


def find_star_schema_store(
    spark: SparkSession, data_dir: str, settings: Settings
) -> TableStore | None:
    """Return a snapshot of `data_dir` if it has a star schema for these settings, else None."""
    warehouse = TableStore(spark, data_dir).snapshot()
    return warehouse if has_star_schema(warehouse, settings) else None


def open_store(spark: SparkSession, output: str | None) -> TableStore:
    """Open the store at `output`, defaulting to a new scratch store in the checkpoint directory."""
    return TableStore(spark, output) if output else TableStore.scratch(spark)
