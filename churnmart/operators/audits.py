"""Referential integrity and consistency checks for the clean tables, which have no foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmart.functions.numbers import sum_money, coalesce_zero, safe_divide
from churnmart.operators.cleaning import CleanLayer
from churnmart.operators.customer360 import with_first_churn_date
from churnmart.operators.joins import union_all
from churnmart.sources.entities import ENTITIES, Entity


def orphan_audit(clean: CleanLayer) -> DataFrame:
    """Count clean rows with no clean parent, per child entity. Account results exclude them."""
    return union_all(
        _count_orphans(clean, entity) for entity in ENTITIES if entity.parent_id
    )


def _count_orphans(clean: CleanLayer, child: Entity) -> DataFrame:
    parent = next(entity for entity in ENTITIES if entity.id == child.parent_id)
    parent_keys = clean.table(parent).select(parent.id, F.lit(True).alias("is_known"))
    is_orphan = F.col("is_known").isNull()
    return (
        clean.table(child)
        .groupBy(parent.id)
        .agg(F.count("*").alias("rows"))
        .join(parent_keys, parent.id, "left")
        .agg(
            F.lit(child.name).alias("entity"),
            coalesce_zero(F.sum("rows")).alias("clean_rows"),
            coalesce_zero(F.sum(F.when(is_orphan, F.col("rows")))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("missing_parents"),
        )
        .withColumn("orphan_share", safe_divide("orphan_rows", "clean_rows"))
    )


def churn_signal_reconciliation(clean: CleanLayer) -> DataFrame:
    """Return account counts and ARR for all eight combinations of the three churn signals."""
    subscription_totals = clean.subscriptions.groupBy("account_id").agg(
        F.bool_or("churn_flag").alias("any_term_flag"), F.sum("arr_amount").alias("arr")
    )
    signals = {
        "account_flag": F.col("raw_churn_flag").eqNullSafe(True),
        "subscription_flag": F.col("any_term_flag").eqNullSafe(True),
        "has_churn_event": F.col("first_churn_date").isNotNull(),
    }
    accounts = (
        with_first_churn_date(clean.accounts, clean)
        .join(subscription_totals, "account_id", "left")
        .select(
            "account_id",
            "arr",
            *(signal.alias(name) for name, signal in signals.items()),
        )
    )
    all_combinations = accounts.sparkSession.range(
        2 ** len(signals), numPartitions=1
    ).select(
        *(
            (F.getbit("id", F.lit(bit)) == 1).alias(name)
            for bit, name in enumerate(signals)
        )
    )
    return (
        union_all([accounts, all_combinations])
        .groupBy(*signals)
        .agg(
            F.count("account_id").alias("accounts"), sum_money("arr").alias("total_arr")
        )
    )
