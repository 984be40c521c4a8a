"""Incrementally propagate raw changes to the derived tables that exist in a store.

Only affected records and accounts are recomputed. The result is compared with the stored rows,
so a partition is rewritten only if at least one of its rows actually changed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmart.config import DEFAULTS, Settings
from churnmart.functions.dates import date_key, in_calendar_range
from churnmart.operators import changes, dimensions, facts
from churnmart.operators.changes import MERGE_ACTION, UPDATED
from churnmart.operators.cleaning import CleanLayer, clean_feature_usage
from churnmart.operators.joins import build_prefilter, filter_by_keys
from churnmart.plans import layout, refresh
from churnmart.plans.layout import (
    ACCOUNT_360_TABLE,
    FACT_MONTH,
    FACT_KEYS,
    LOAD_MONTH,
    USAGE_MONTH,
    with_fact_month,
)
from churnmart.runtime import checkpoint, map_concurrently, run_concurrently
from churnmart.sources.entities import (
    ACCOUNTS,
    CHURN_EVENTS,
    ENTITIES,
    FEATURE_USAGE,
    SUBSCRIPTIONS,
    SUPPORT_TICKETS,
    Entity,
)
from churnmart.sources.scratch import Materializer, eager_shuffle_cleanup, work_tables
from churnmart.sources.store import TableStore

# Maps each table that is recomputed per account to its source entities.
ACCOUNT_TABLE_DEPENDENCIES = {
    "fact_churn_events": {ACCOUNTS, SUBSCRIPTIONS, CHURN_EVENTS},
    "fact_account_monthly": {ACCOUNTS, SUBSCRIPTIONS, CHURN_EVENTS},
    "fact_feature_adoption": {ACCOUNTS, SUBSCRIPTIONS, FEATURE_USAGE},
    "fact_customer_health": {ACCOUNTS, SUBSCRIPTIONS, FEATURE_USAGE, SUPPORT_TICKETS},
    ACCOUNT_360_TABLE: set(ENTITIES),
}

ChangeSet = Mapping[Entity, DataFrame]


def apply_changes(
    store: TableStore, changed: ChangeSet, settings: Settings = DEFAULTS
) -> None:
    """Apply checkpointed raw rows, each with a `merge_action`, to all layers in one transaction.

    Tables built with different settings, or from raw tables that have since been replaced, are
    fully rebuilt because any of their rows may be stale.
    """
    with eager_shuffle_cleanup(store.spark), store.transaction() as txn:
        if txn.mark(layout.RAW_REPLACED) and txn.exists(ACCOUNTS.clean_table):
            refresh.rebuild_from_raw(txn, settings)
        before = txn.snapshot()
        map_concurrently(
            txn.spark, lambda entity: _write(txn, entity, changed[entity]), changed
        )
        stale = set(txn.tables())
        if txn.mark(layout.STAR_PERIOD) and not layout.has_star_schema(txn, settings):
            partitioned_clean = layout.prepare_clean_layer(
                lambda entity: txn.read(entity.raw_table)
            )
            refresh.build_star_schema(partitioned_clean, txn, settings)
            stale -= {*layout.DIMENSION_KEYS, *FACT_KEYS}
        if txn.mark(ACCOUNT_360_TABLE) not in (
            None,
            layout.get_view_settings_key(settings),
        ):
            refresh.materialize_account_360(txn, settings)
            stale.remove(ACCOUNT_360_TABLE)
        if CHURN_EVENTS in changed and "dim_reason" in stale:
            reasons = dimensions.get_distinct_reasons(layout.read_clean_layer(txn))
            existing_dim = txn.read("dim_reason")
            txn.replace(
                "dim_reason",
                dimensions.assign_stable_surrogate_keys(reasons, existing_dim),
            )
        record_jobs = (
            partial(_update_record_level_tables, txn, *c, stale, settings)
            for c in changed.items()
        )
        with work_tables(txn.spark, "changed-accounts") as save:
            account_job = partial(
                _update_account_level_tables,
                txn,
                before,
                changed,
                stale,
                settings,
                save,
            )
            run_concurrently(txn.spark, account_job, *record_jobs)


def _build_clean_layer(raw: DataFrame) -> CleanLayer:
    return layout.prepare_clean_layer(partial(layout.raw_to_store, raw))


def _write(store: TableStore, entity: Entity, rows: DataFrame) -> None:
    """Upsert or append rows to the entity's raw table, and to its clean table if it exists."""
    updated = layout.raw_to_store(rows.filter(F.col(MERGE_ACTION) == UPDATED), entity)
    rows_by_table = {
        entity.raw_table: layout.raw_to_store(rows.drop(MERGE_ACTION), entity),
        entity.clean_table: _build_clean_layer(rows).table(entity),
    }

    def write_table(table: str) -> None:
        if entity.id_is_unique:
            store.upsert(table, rows_by_table[table], [entity.id], outdated=updated)
        else:
            store.append(table, rows_by_table[table])

    map_concurrently(store.spark, write_table, filter(store.exists, rows_by_table))


def _sync_table(
    store: TableStore,
    table: str,
    key_columns: Sequence[str],
    recomputed: DataFrame,
    affected_keys: DataFrame,
    partitions_of: DataFrame | None = None,
) -> None:
    """Sync the stored rows matching `affected_keys` with `recomputed`, applying only the diff."""
    existing = filter_by_keys(store.read(table, partitions_of), affected_keys)
    with work_tables(store.spark, "difference") as save:
        diff = save(changes.difference(existing, recomputed))
        if not diff.isEmpty():
            added, removed = (
                diff.filter(F.col("gain") == n).drop("gain") for n in (1, -1)
            )
            store.upsert(table, added, key_columns, outdated=removed)


def _update_record_level_tables(
    store: TableStore,
    entity: Entity,
    rows: DataFrame,
    stale: set[str],
    settings: Settings,
) -> None:
    """Update the tables whose affected rows are determined by the changed records alone."""
    clean = _build_clean_layer(rows)
    changed_ids = rows.select(entity.id)
    for table, (source, columns) in dimensions.DIMENSION_PROJECTIONS.items():
        if source is entity and table in stale:
            recomputed = clean.table(entity).select(*columns, LOAD_MONTH)
            _sync_table(store, table, [entity.id], recomputed, changed_ids)
    for table, source, build in (
        ("fact_subscription_revenue", SUBSCRIPTIONS, facts.fact_subscription_revenue),
        ("fact_support_interactions", SUPPORT_TICKETS, facts.fact_support_interactions),
    ):
        if source is entity and table in stale:
            _sync_table(
                store,
                table,
                FACT_KEYS[table],
                with_fact_month(build(clean, settings)),
                changed_ids,
            )
    if entity is FEATURE_USAGE and "dim_feature" in stale:
        existing_dim = store.read("dim_feature")
        features = clean.usage.select(*dimensions.FEATURE_COLUMNS).union(
            existing_dim.drop("feature_key")
        )
        store.replace(
            "dim_feature",
            dimensions.assign_stable_surrogate_keys(features.distinct(), existing_dim),
        )
    if entity is FEATURE_USAGE and "fact_feature_usage" in stale:
        _update_daily_usage(store, clean.usage, settings)


def _read_affected_usage_months(
    store: TableStore, late_usage: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return all clean usage for months with late-arriving rows, and their fact partition values."""
    months = checkpoint(late_usage.select(USAGE_MONTH).distinct())
    usage = clean_feature_usage(
        store.read(FEATURE_USAGE.raw_table, partitions_of=months)
    )
    return usage, months.toDF(FACT_MONTH)


def _update_daily_usage(
    store: TableStore, late_usage: DataFrame, settings: Settings
) -> None:
    table = "fact_feature_usage"
    usage_keys = late_usage.select("subscription_id", "usage_date")
    usage, months = _read_affected_usage_months(store, late_usage)
    clean = layout.read_clean_layer(store).replacing(
        feature_usage=filter_by_keys(usage, usage_keys)
    )
    recomputed = with_fact_month(
        facts.fact_feature_usage(clean, store.read("dim_feature"), settings)
    )
    affected_keys = usage_keys.select(
        "subscription_id", date_key("usage_date").alias("date_key")
    )
    _sync_table(store, table, FACT_KEYS[table], recomputed, affected_keys, months)


def _update_account_level_tables(
    store: TableStore,
    before: TableStore,
    changed: ChangeSet,
    stale: set[str],
    settings: Settings,
    save: Materializer,
) -> None:
    """Update the tables that depend on all of an account's records."""
    tables = [
        name
        for name, inputs in ACCOUNT_TABLE_DEPENDENCIES.items()
        if name in stale and inputs & {*changed}
    ]
    if not tables:
        return
    affected_accounts = checkpoint(
        changes.touched_accounts(layout.read_raw_layer(before), changed)
    )
    clean, months = (
        _filter_by_accounts(layout.read_clean_layer(store), affected_accounts, save),
        None,
    )
    pruned_clean = clean
    if changed.keys() == {FEATURE_USAGE}:
        # Late rows with unknown subscriptions affect no account, so their months need not be read.
        subscription_filter = build_prefilter(clean.subscriptions, ["subscription_id"])
        usage, months = _read_affected_usage_months(
            store, subscription_filter(_build_clean_layer(changed[FEATURE_USAGE]).usage)
        )
        usage = subscription_filter(
            usage.filter(in_calendar_range("usage_date", settings.calendar))
        )
        pruned_clean = clean.replacing(feature_usage=save(usage.drop(FEATURE_USAGE.id)))
    monthly_usage = facts.aggregate_monthly_usage(pruned_clean, settings.calendar)
    if {"fact_feature_adoption", "fact_customer_health"} <= {*tables}:
        monthly_usage = save(monthly_usage)
    builders: dict[str, Callable[[], DataFrame]] = {
        "fact_churn_events": lambda: facts.fact_churn_events(
            clean, store.read("dim_reason"), settings
        ),
        "fact_account_monthly": lambda: facts.fact_account_monthly(clean, settings),
        "fact_feature_adoption": lambda: facts.fact_feature_adoption(monthly_usage),
        "fact_customer_health": lambda: facts.fact_customer_health(
            clean, monthly_usage, settings
        ),
    }

    def update_table(table: str) -> None:
        if table == ACCOUNT_360_TABLE:
            recomputed = layout.prepare_account_360(clean, settings)
            _sync_table(store, table, ["account_id"], recomputed, affected_accounts)
            return
        recomputed = with_fact_month(builders[table]())
        recomputed = (
            recomputed if months is None else filter_by_keys(recomputed, months)
        )
        _sync_table(
            store, table, FACT_KEYS[table], recomputed, affected_accounts, months
        )

    map_concurrently(store.spark, update_table, tables)


def _filter_by_accounts(
    clean: CleanLayer, account_ids: DataFrame, save: Materializer
) -> CleanLayer:
    """Filter the clean layer to the given accounts.

    Accounts and churn events are filtered exactly. The other tables keep all matching rows but
    may include a few false positives.
    """
    account_filter = build_prefilter(account_ids, ["account_id"])
    subscriptions = save(account_filter(clean.subscriptions))
    subscription_filter = build_prefilter(subscriptions, ["subscription_id"])

    def filter_table(entity: Entity) -> DataFrame:
        if entity in (ACCOUNTS, CHURN_EVENTS):
            return filter_by_keys(clean.table(entity), account_ids)
        prefilter = subscription_filter if entity is FEATURE_USAGE else account_filter
        return prefilter(clean.table(entity))

    return CleanLayer(filter_table).replacing(subscriptions=subscriptions)
