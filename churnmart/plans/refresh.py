"""Full refresh of each layer in order: staging, raw, clean, dimensions, facts and views.

Each step reads the previous step's output and writes its own tables concurrently. A job commits
all its tables atomically, so readers always see a consistent version across layers.
`reconciliation` provides a report for each step.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.config import DEFAULTS, Settings
from churnmart.operators import dimensions, facts, profiling
from churnmart.operators.cleaning import CleanLayer
from churnmart.operators.loading import cast_and_validate
from churnmart.plans import layout
from churnmart.plans.layout import (
    FACT_MONTH,
    LOAD_ID,
    LOAD_MONTH,
    VIEWS,
    with_fact_month,
)
from churnmart.runtime import map_concurrently, run_concurrently
from churnmart.sources.entities import ENTITIES, Entity
from churnmart.sources.readers import Source
from churnmart.sources.scratch import eager_shuffle_cleanup, work_tables
from churnmart.sources.store import TableStore, gathered, gathered_if_scattered

log = logging.getLogger(__name__)

NULL_PROFILE_TABLE = "staging_null_profile"

# Each task sorts all its rows by month before writing. This many rows take about 130 MB.
FACT_ROWS_PER_TASK = 750_000


class LoadValidationError(Exception):
    """Raised when a strict load finds constraint violations. Nothing is written."""


def import_staging(exports: Source, store: TableStore) -> None:
    """Replace the five staging tables atomically. If any export is rejected, no table changes."""
    tables = {entity.staging_table: exports(entity) for entity in ENTITIES}
    store.replace_all(tables, tables.get)


def require_no_violations(
    staged: Source, entities: Sequence[Entity] = ENTITIES
) -> None:
    """Raise `LoadValidationError` if loading the tables would quarantine any row."""
    check_results = profiling.run_check_per_table(
        profiling.constraint_check, staged, entities
    )
    failed_checks = check_results.filter(F.col("violations") > 0).collect()
    if failed_checks:
        raise LoadValidationError(
            "; ".join(
                f"{r.table_name}: {r.violations} x {r.rule}({r.column_name})"
                for r in failed_checks
            )
        )


def reload_raw(
    staged: Source,
    store: TableStore,
    settings: Settings = DEFAULTS,
    strict: bool = False,
    entities: Sequence[Entity] = ENTITIES,
) -> None:
    """Cast and validate the staged data, then replace the raw and quarantine tables."""
    if strict:
        require_no_violations(staged, entities)

    def load_entity(entity: Entity) -> None:
        accepted, rejected = cast_and_validate(
            staged(entity), entity, settings.loaded_at
        )
        partition_col, df = layout.partition_column(entity), layout.raw_to_store(
            accepted, entity
        )
        # All rows in a load share one load month, so only usage may need repartitioning.
        df = (
            df
            if partition_col == LOAD_MONTH
            else gathered_if_scattered(df, partition_col)
        )
        run_concurrently(
            store.spark,
            lambda: txn.replace(entity.raw_table, df, partition_col),
            lambda: txn.replace(
                entity.quarantine_table, layout.with_load_id(rejected), LOAD_ID
            ),
        )

    with eager_shuffle_cleanup(store.spark), store.transaction() as txn:
        map_concurrently(store.spark, load_entity, entities)
        txn.set_mark(layout.RAW_REPLACED, True)


def copy_raw(
    raw: Source, store: TableStore, entities: Sequence[Entity] = ENTITIES
) -> None:
    """Replace the raw tables with copies of already typed source tables."""

    def copy_table(entity: Entity) -> None:
        partition_col = layout.partition_column(entity)
        df = layout.raw_to_store(raw(entity), entity)
        txn.replace(
            entity.raw_table, gathered_if_scattered(df, partition_col), partition_col
        )

    with eager_shuffle_cleanup(store.spark), store.transaction() as txn:
        map_concurrently(store.spark, copy_table, entities)
        txn.set_mark(layout.RAW_REPLACED, True)


def build_clean(raw: Source, store: TableStore) -> None:
    """Replace the five clean tables, reusing the raw partitioning to avoid a shuffle."""
    clean = layout.prepare_clean_layer(
        lambda entity: layout.raw_to_store(raw(entity), entity)
    )

    def write_table(entity: Entity) -> None:
        txn.replace(
            entity.clean_table, clean.table(entity), layout.partition_column(entity)
        )

    with store.transaction() as txn:
        map_concurrently(store.spark, write_table, ENTITIES)


def build_dimensions(
    clean: CleanLayer, store: TableStore, settings: Settings = DEFAULTS
) -> None:
    """Replace the five dimensions. Surrogate keys may change, so stored facts are rebuilt too."""
    if store.mark(layout.STAR_PERIOD):
        build_star_schema(clean, store, settings)
        return
    with store.transaction() as txn:
        write_table = partial(
            _write_dimension, clean=clean, store=txn, settings=settings
        )
        map_concurrently(store.spark, write_table, layout.DIMENSION_KEYS)


def _write_dimension(
    name: str, clean: CleanLayer, store: TableStore, settings: Settings
) -> None:
    if name == "dim_date":
        store.replace(name, dimensions.dim_date(store.spark, settings.calendar))
    elif name in dimensions.SURROGATE_KEY_DIMENSIONS:
        store.replace(name, dimensions.SURROGATE_KEY_DIMENSIONS[name](clean))
    else:
        entity, columns = dimensions.DIMENSION_PROJECTIONS[name]
        df = clean.table(entity)
        # Reuse the clean table's partition values when they are available.
        month = F.col(LOAD_MONTH) if LOAD_MONTH in df.columns else F.lit(0)
        store.replace(name, df.select(*columns, month.alias(LOAD_MONTH)), LOAD_MONTH)


def _estimate_write_tasks(df: DataFrame, months_per_row: Column) -> int | None:
    """Estimate the number of write tasks needed once each row is exploded by month.

    Returns None if the default parallelism is enough. Spark sizes tasks by their input, which
    here is only a small fraction of the data they have to sort.
    """
    (output_row_count,) = df.agg(F.sum(months_per_row)).first()
    num_tasks = math.ceil((output_row_count or 0) / FACT_ROWS_PER_TASK)
    return (
        num_tasks
        if num_tasks > df.sparkSession.sparkContext.defaultParallelism
        else None
    )


def build_star_schema(
    clean: CleanLayer, store: TableStore, settings: Settings = DEFAULTS
) -> None:
    """Atomically replace the dimensions and the seven fact tables that reference them."""

    def build_dimension(name: str, source: CleanLayer = clean) -> DataFrame:
        _write_dimension(name, source, txn, settings)
        return txn.read(name)

    def repartition_and_write_fact(
        name: str, fact: DataFrame, repartition: Callable = gathered
    ) -> None:
        txn.replace(name, repartition(with_fact_month(fact), FACT_MONTH), FACT_MONTH)

    def write_fact(name: str, fact: DataFrame) -> None:
        # No repartition needed: each task has few months, or enough exploded rows for a file per month.
        txn.replace(name, with_fact_month(fact), FACT_MONTH)

    def write_revenue() -> None:
        num_tasks = _estimate_write_tasks(
            clean.subscriptions, F.array_size(facts.revenue_months(settings))
        )
        fact = facts.fact_subscription_revenue(clean, settings, num_tasks)
        write_fact("fact_subscription_revenue", fact)

    def write_usage_facts() -> None:
        features, hot_keys = facts.profile_usage(clean.usage, settings.calendar)
        run_concurrently(
            store.spark,
            lambda: write_daily_usage(features),
            lambda: write_adoption_and_health(hot_keys),
        )

    def write_daily_usage(features: DataFrame) -> None:
        dim_feature = build_dimension(
            "dim_feature", clean.replacing(feature_usage=features)
        )
        write_fact(
            "fact_feature_usage", facts.fact_feature_usage(clean, dim_feature, settings)
        )

    def write_adoption_and_health(hot_keys: DataFrame) -> None:
        with work_tables(store.spark, "monthly-usage") as save:
            usage = save(
                facts.aggregate_monthly_usage(clean, settings.calendar, busy=hot_keys)
            )
            health = facts.fact_customer_health(
                clean, usage, settings, num_account_tasks
            )
            run_concurrently(
                store.spark,
                lambda: write_fact(
                    "fact_feature_adoption", facts.fact_feature_adoption(usage)
                ),
                lambda: write_fact("fact_customer_health", health),
            )

    with eager_shuffle_cleanup(store.spark), store.transaction() as txn:
        num_account_tasks = _estimate_write_tasks(
            clean.accounts, F.lit(settings.calendar.month_count)
        )
        run_concurrently(
            store.spark,
            write_usage_facts,
            lambda: repartition_and_write_fact(
                "fact_churn_events",
                facts.fact_churn_events(clean, build_dimension("dim_reason"), settings),
            ),
            lambda: repartition_and_write_fact(
                "fact_support_interactions",
                facts.fact_support_interactions(clean, settings),
                gathered_if_scattered,
            ),
            write_revenue,
            lambda: write_fact(
                "fact_account_monthly",
                facts.fact_account_monthly(clean, settings, num_account_tasks),
            ),
            lambda: [
                build_dimension(name)
                for name in ("dim_date", *dimensions.DIMENSION_PROJECTIONS)
            ],
        )
        txn.set_mark(layout.STAR_PERIOD, layout.get_star_settings_key(settings))


def publish_view(
    name: str, clean: CleanLayer, settings: Settings = DEFAULTS
) -> DataFrame:
    """Create or replace one of the `VIEWS` as a temporary view, recomputed on every read."""
    view = VIEWS[name](clean, settings)
    view.createOrReplaceTempView(name)
    return view


def publish_views(store: TableStore, settings: Settings = DEFAULTS) -> None:
    """Publish both views over the stored clean layer in this session; see also `catalog`."""
    clean = layout.read_clean_layer(store.snapshot())
    map_concurrently(
        store.spark, lambda name: publish_view(name, clean, settings), VIEWS
    )


def register_session_views(store: TableStore, settings: Settings = DEFAULTS) -> None:
    """Register all stored tables and both Customer 360 views as temporary views."""
    store = store.snapshot()
    for name, df in store.read_all(store.tables()).items():
        df.createOrReplaceTempView(name)
    publish_views(store, settings)


def materialize_account_360(store: TableStore, settings: Settings = DEFAULTS) -> None:
    """Materialize the account view as a table. Later merges and rebuilds keep it up to date."""
    with store.transaction() as txn:
        df = layout.prepare_account_360(layout.read_clean_layer(txn), settings)
        txn.replace(
            layout.ACCOUNT_360_TABLE,
            gathered(df, layout.SIGNUP_MONTH),
            layout.SIGNUP_MONTH,
        )
        txn.set_mark(layout.ACCOUNT_360_TABLE, layout.get_view_settings_key(settings))


def rebuild_from_raw(store: TableStore, settings: Settings = DEFAULTS) -> None:
    """Rebuild the clean layer and the star schema from the stored raw layer."""
    with store.transaction() as txn:
        log.info("building the clean layer")
        build_clean(layout.read_raw_layer(txn), txn)
        log.info("building the star schema")
        tables = txn.read_all(layout.LAYERS["clean"])
        build_star_schema(
            CleanLayer(lambda entity: tables[entity.clean_table]), txn, settings
        )
        if txn.exists(layout.ACCOUNT_360_TABLE):
            materialize_account_360(txn, settings)
        txn.set_mark(layout.RAW_REPLACED, False)


def build_from_raw_tables(
    raw: Source, store: TableStore, settings: Settings = DEFAULTS
) -> None:
    """Rebuild the whole warehouse from already typed raw tables."""
    with store.transaction() as txn:
        copy_raw(raw, txn)
        rebuild_from_raw(txn, settings)


def report_staging_nulls(staged: Source, store: TableStore) -> None:
    """Write the staged data's null counts to `NULL_PROFILE_TABLE` and log the non-zero ones."""
    store.replace(
        NULL_PROFILE_TABLE,
        profiling.run_check_per_table(profiling.null_profile, staged),
    )
    for table, column, null_count in (
        store.read(NULL_PROFILE_TABLE).filter("null_count > 0").collect()
    ):
        log.info("%s.%s has %d nulls", table, column, null_count)


def full_refresh(
    staged: Source,
    store: TableStore,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> None:
    """Rebuild the warehouse from staged data, using the as-of date and load time in `settings`."""
    if strict:
        require_no_violations(staged)

    def rebuild() -> None:
        log.info("loading the raw layer")
        reload_raw(staged, txn, settings)
        rebuild_from_raw(txn, settings)

    with store.transaction() as txn:
        run_concurrently(
            store.spark, rebuild, lambda: report_staging_nulls(staged, txn)
        )
    publish_views(store, settings)
