"""Pre-load data quality checks for a staged batch. Each check scans every staged table once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.functions.numbers import coalesce_zero
from churnmart.operators.joins import union_all
from churnmart.operators.loading import has_id, is_unparseable, build_row_constraints
from churnmart.sources.entities import ENTITIES, Entity
from churnmart.sources.readers import Source

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14


def run_check_per_table(
    check: Callable[[DataFrame, Entity], DataFrame],
    staged: Source,
    entities: Iterable[Entity] = ENTITIES,
) -> DataFrame:
    """Run a check on each staged table and union the results, labelled with `table_name`."""
    return union_all(
        check(staged(entity), entity).select(
            F.lit(entity.staging_table).alias("table_name"), "*"
        )
        for entity in entities
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named table."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def _aggregate_per_column(
    df: DataFrame, columns: list[str], build_metrics: Callable[[Column], list[Column]]
) -> DataFrame:
    """Compute one row of aggregates per column in a single pass."""
    profiles = [
        F.struct(F.lit(c).alias("column_name"), *build_metrics(F.col(c)))
        for c in columns
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def null_profile(staged: DataFrame, entity: Entity) -> DataFrame:
    """Count nulls per column. Empty strings do not count as null."""
    return _aggregate_per_column(
        staged,
        entity.columns,
        lambda column: [(F.count("*") - F.count(column)).alias("null_count")],
    )


def compute_control_totals(staged: DataFrame, entity: Entity) -> DataFrame:
    """Compute control totals per column to reconcile an import with its source system."""
    return _aggregate_per_column(
        staged,
        entity.columns,
        lambda column: [
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column)).alias("null_count"),
            F.count_if(column == "").alias("empty_count"),
            coalesce_zero(F.sum(F.length(column))).alias("total_chars"),
        ],
    )


def cardinality_profile(staged: DataFrame, entity: Entity) -> DataFrame:
    """Return the non-null count, max length and approximate distinct count per trimmed column."""

    def build_metrics(column: Column) -> list[Column]:
        text = F.trim(column)
        # Hash the values first because the HLL sketch ignores empty strings.
        hashed = F.when(column.isNotNull(), F.xxhash64(text))
        sketch = F.hll_sketch_agg(hashed, SKETCH_PRECISION)
        return [
            F.count(column).alias("non_null_values"),
            F.max(F.length(text)).alias("max_length"),
            F.hll_sketch_estimate(sketch).alias("approx_distinct"),
        ]

    return _aggregate_per_column(staged, entity.columns, build_metrics)


def constraint_check(staged: DataFrame, entity: Entity) -> DataFrame:
    """Count violations per rule and column, and flag whether an all-or-nothing load would pass."""
    violation_counts = [
        (c.rule, c.column, F.count_if(c.is_broken))
        for c in build_row_constraints(entity)
    ]
    if entity.id_is_unique:
        duplicate_count = F.count("*") - F.count_distinct(F.trim(entity.id))
        violation_counts.insert(0, ("primary_key", entity.id, duplicate_count))
    findings = (
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(name).alias("column_name"),
            count.alias("violations"),
        )
        for rule, name, count in violation_counts
    )
    return (
        staged.filter(has_id(entity))
        .agg(F.array(*findings).alias("findings"))
        .select(
            F.inline("findings"),
            (F.array_max("findings.violations") == 0).alias("load_allowed"),
        )
    )


def conversion_losses(staged: DataFrame, entity: Entity) -> DataFrame:
    """Count unparseable non-blank values per typed column and report the most frequent one."""
    typed_fields = [field for field in entity.fields if not field.is_text]
    stack_args = []
    for position, field in enumerate(typed_fields):
        text = F.trim(field.name)
        stack_args += [F.lit(position), text != "", F.when(is_unparseable(field), text)]
    value_counts = (
        staged.select(
            F.stack(F.lit(len(typed_fields)), *stack_args).alias(
                "position", "filled", "unreadable"
            )
        )
        .filter("filled")
        .groupBy("position", "unreadable")
        .agg(F.count("*").alias("rows"))
    )
    column_positions = staged.sparkSession.range(
        len(typed_fields), numPartitions=1
    ).toDF("position")
    failure_count = F.when(F.col("unreadable").isNotNull(), F.col("rows"))
    most_frequent = F.min(
        F.when(failure_count > 0, F.struct(-failure_count, "unreadable"))
    )
    column_names = F.array(*(F.lit(field.name) for field in typed_fields))
    return (
        union_all([value_counts, column_positions])
        .groupBy(column_names[F.col("position")].alias("column_name"))
        .agg(
            coalesce_zero(F.sum("rows")).alias("filled_values"),
            coalesce_zero(F.sum(failure_count)).alias("unreadable_values"),
            most_frequent["unreadable"].alias("commonest_unreadable"),
            coalesce_zero(F.max(failure_count)).alias("commonest_count"),
        )
    )
