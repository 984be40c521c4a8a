"""Data quality queries: staging data profiles and audits of the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnmart.operators import audits, profiling
from churnmart.queries.inputs import read_clean, read_raw
from churnmart.sources.entities import ENTITIES
from churnmart.sources.readers import staged_parquet


def staging_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each staging column."""
    return profiling.run_check_per_table(
        profiling.null_profile, staged_parquet(spark, data_dir)
    )


def staging_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key, length and strict type violations, and whether each table can load in full."""
    return profiling.run_check_per_table(
        profiling.constraint_check, staged_parquet(spark, data_dir)
    )


def conversion_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit staged values that would be cast to null or cause their row to be rejected."""
    return profiling.run_check_per_table(
        profiling.conversion_losses, staged_parquet(spark, data_dir)
    )


def approx_staging_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the approximate distinct count and maximum length of each staging column."""
    return profiling.run_check_per_table(
        profiling.cardinality_profile, staged_parquet(spark, data_dir)
    )


def raw_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table."""
    raw = read_raw(spark, data_dir)
    return profiling.count_table_rows(
        {entity.raw_table: raw(entity) for entity in ENTITIES}
    )


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit clean records that have no matching parent in the clean layer."""
    return audits.orphan_audit(read_clean(spark, data_dir))


def churn_signal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the account and subscription churn flags against the churn events."""
    return audits.churn_signal_reconciliation(read_clean(spark, data_dir))
