"""Streaming jobs that consume feature usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnmart.config import DEFAULTS, Settings
from churnmart.functions.numbers import flag
from churnmart.functions.scoring import ACTIVE_USER_FEATURES
from churnmart.operators.changes import INSERTED, MERGE_ACTION
from churnmart.operators.cleaning import CleanLayer, clean_feature_usage
from churnmart.operators.customer360 import get_early_features
from churnmart.operators.joins import build_prefilter, filter_by_keys
from churnmart.operators.loading import cast_and_validate
from churnmart.operators.usage import (
    FIRST_USE_MEASURES,
    USAGE_TOTALS,
    aggregate_measures,
)
from churnmart.plans import layout
from churnmart.plans.layout import LOAD_ID, USAGE_MONTH
from churnmart.plans.propagation import apply_changes
from churnmart.runtime import checkpoint, run_concurrently
from churnmart.sources.entities import ACCOUNTS, FEATURE_USAGE, SUBSCRIPTIONS
from churnmart.sources.store import TableStore
from churnmart.streaming.runner import start_stream

DAILY_TOTALS_TABLE = "daily_feature_usage"
ACTIVATION_TABLE = "account_activation"
EARLY_FEATURES_TABLE = "account_activation_features"
SIGNUP_QUARTER = "signup_quarter"


def ingest_usage(
    staged_usage: DataFrame,
    store: TableStore,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Cast, validate and clean staged usage, and append it to the clean or quarantine table.

    If the store holds a complete warehouse, the usage also propagates to the raw and fact tables.
    """

    def write_valid_rows(valid_df: DataFrame, txn: TableStore) -> None:
        if all(map(txn.exists, layout.TABLES)):
            inserts_df = checkpoint(valid_df.withColumn(MERGE_ACTION, F.lit(INSERTED)))
            apply_changes(txn, {FEATURE_USAGE: inserts_df}, settings)
        else:
            clean_df = clean_feature_usage(
                layout.raw_to_store(valid_df, FEATURE_USAGE), [USAGE_MONTH]
            )
            txn.append(FEATURE_USAGE.clean_table, clean_df, USAGE_MONTH)

    def process_batch(batch_df: DataFrame, txn: TableStore) -> None:
        valid_df, rejected_df = cast_and_validate(
            batch_df, FEATURE_USAGE, settings.loaded_at
        )
        rejected_df = layout.with_load_id(rejected_df)
        run_concurrently(
            store.spark,
            lambda: write_valid_rows(valid_df, txn),
            lambda: txn.append(FEATURE_USAGE.quarantine_table, rejected_df, LOAD_ID),
        )

    return start_stream("ingest_usage", staged_usage, store, process_batch, interval)


def track_daily_usage(
    raw_usage: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain totals per day and feature in `DAILY_TOTALS_TABLE`, deduplicating redelivered rows.

    The streaming state tracks the rows seen so far, and a batch updates only the affected totals.
    """
    key_cols = ["usage_date", "feature_name"]
    measures = dict.fromkeys(["usage_rows", *USAGE_TOTALS.values()], F.sum)
    # Unlike `dropDuplicates`, an aggregation combines duplicates map-side, before the shuffle.
    # `current_timestamp` is the batch timestamp, which stays the same when the batch is replayed.
    deduplicated_usage = (
        raw_usage.filter(F.col("usage_date").isNotNull())
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*FEATURE_USAGE.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def process_batch(batch_df: DataFrame, txn: TableStore) -> None:
        increments = clean_feature_usage(batch_df.filter("is_new")).select(
            *key_cols,
            layout.month_partition("usage_date").alias(USAGE_MONTH),
            F.lit(1).alias("usage_rows"),
            *(F.col(measure).alias(total) for measure, total in USAGE_TOTALS.items()),
        )
        totals = checkpoint(aggregate_measures(increments, measures))
        if txn.exists(DAILY_TOTALS_TABLE):
            existing_totals = filter_by_keys(
                txn.read(DAILY_TOTALS_TABLE, totals), totals.select(*key_cols)
            )
            totals = checkpoint(
                aggregate_measures(existing_totals.unionByName(totals), measures)
            )
        txn.upsert(DAILY_TOTALS_TABLE, totals, key_cols, USAGE_MONTH)

    return start_stream(
        "track_daily_usage",
        deduplicated_usage,
        store,
        process_batch,
        interval,
        "update",
    )


def compute_activation_status(
    first_usage: DataFrame, *extra_group_cols: str
) -> DataFrame:
    """Compute each account's early feature count and the date it met the active-user threshold."""
    first_use_date = F.col("first_use_date")
    cumulative_features = F.sum("features").over(
        Window.partitionBy("account_id").orderBy(first_use_date)
    )
    return (
        first_usage.groupBy("account_id", *extra_group_cols, first_use_date)
        .agg(F.count("*").alias("features"))
        .withColumn(
            "active_on",
            F.when(cumulative_features >= ACTIVE_USER_FEATURES, first_use_date),
        )
        .groupBy("account_id", *extra_group_cols)
        .agg(
            F.sum("features").alias("feature_usage_first_30d"),
            F.min(first_use_date).alias("first_use_date"),
            F.min("active_on").alias("activation_date"),
        )
        .withColumn("active_user", flag(F.col("activation_date").isNotNull()))
    )


def track_activation(
    usage: DataFrame,
    static_layer: CleanLayer,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each account's activation status in `ACTIVATION_TABLE` as clean usage arrives.

    Early usage comes mostly from recent signups, so this table and `EARLY_FEATURES_TABLE` are
    partitioned by signup quarter and a batch touches few partitions. Rebuild from scratch if
    signup dates have been corrected.
    """
    quarter = F.year("signup_date") * 10 + F.quarter("signup_date")

    def process_batch(batch_df: DataFrame, txn: TableStore) -> None:
        batch_usage = batch_df.select("subscription_id", "feature_name", "usage_date")
        batch_usage = checkpoint(aggregate_measures(batch_usage, {"usage_date": F.min}))
        subscriptions = static_layer.table(SUBSCRIPTIONS).select(
            "subscription_id", "account_id"
        )
        subscriptions = checkpoint(
            subscriptions.transform(build_prefilter(batch_usage, ["subscription_id"]))
        )
        accounts = static_layer.table(ACCOUNTS).transform(
            build_prefilter(subscriptions, ["account_id"])
        )
        batch_layer = static_layer.replacing(
            feature_usage=batch_usage, subscriptions=subscriptions, accounts=accounts
        )
        merged_features = new_features = checkpoint(
            get_early_features(batch_layer)
            .withColumn(SIGNUP_QUARTER, quarter)
            .drop("signup_date")
        )
        if txn.exists(EARLY_FEATURES_TABLE):
            existing_features = filter_by_keys(
                txn.read(EARLY_FEATURES_TABLE, new_features),
                new_features.select("account_id"),
            )
            existing_features = checkpoint(existing_features)
            merged_features = checkpoint(
                aggregate_measures(
                    existing_features.unionByName(new_features), FIRST_USE_MEASURES
                ).select(*new_features.columns)
            )
            new_features = merged_features.subtract(existing_features)
        status = checkpoint(compute_activation_status(merged_features, SIGNUP_QUARTER))
        run_concurrently(
            store.spark,
            lambda: txn.append(EARLY_FEATURES_TABLE, new_features, SIGNUP_QUARTER),
            lambda: txn.upsert(
                ACTIVATION_TABLE, status, ["account_id"], SIGNUP_QUARTER
            ),
        )

    return start_stream("track_activation", usage, store, process_batch, interval)
