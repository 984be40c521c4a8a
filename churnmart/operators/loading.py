"""Cast staged text to typed raw rows and quarantine rows that violate a constraint."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.functions.dates import timestamp_ntz_literal
from churnmart.functions.text import PARSERS
from churnmart.operators.joins import lookup_join_by_row_count
from churnmart.runtime import checkpoint
from churnmart.sources.entities import LOAD_TIME, Entity, Field

REJECT_REASON = "reject_reason"


class Constraint(NamedTuple):
    """A validation rule for staged rows and the condition that identifies a violation."""

    rule: str
    column: str
    is_broken: Column


class ValidationResult(NamedTuple):
    """`accepted` has the raw table's schema; `rejected` has the staged text and a reject reason."""

    accepted: DataFrame
    rejected: DataFrame


def has_id(entity: Entity) -> Column:
    """Check for a non-blank id. Rows without one are not records and are dropped, not rejected."""
    return F.trim(entity.id) != ""


def cast_field(field: Field) -> Column:
    """Cast a staged column to its raw type, returning null if it cannot be parsed."""
    text = F.trim(field.name)
    if not field.is_text:
        return PARSERS[field.data_type](text)
    if field.cut_to is not None:
        text = F.substring(text, 1, field.cut_to)
    return text if field.default is None else F.coalesce(text, F.lit(field.default))


def is_unparseable(field: Field) -> Column:
    """Check whether a staged value is non-blank but cannot be parsed as the column's type."""
    return (F.trim(field.name) != "") & cast_field(field).isNull()


def build_row_constraints(entity: Entity) -> list[Constraint]:
    """Build all constraints except the primary key, which cannot be checked on a single row."""
    constraints = []
    if entity.parent_id:
        constraints.append(
            Constraint("not_null", entity.parent_id, F.isnull(entity.parent_id))
        )
    for field in entity.fields:
        if field.max_length is not None:
            too_long = F.length(F.trim(field.name)) > field.max_length
            constraints.append(Constraint("max_length", field.name, too_long))
        if field.strict:
            constraints.append(
                Constraint("convertible", field.name, is_unparseable(field))
            )
    return constraints


def cast_and_validate(
    staged: DataFrame, entity: Entity, loaded_at: datetime
) -> ValidationResult:
    """Cast the staged rows and split them into accepted and rejected rows.

    For entities with unique ids, rows that are identical after casting are deduplicated, and
    conflicting rows for an id are all rejected: staging is unordered, so there is no latest row.
    """
    violations = (
        F.when(c.is_broken, f"{c.rule}({c.column})")
        for c in build_row_constraints(entity)
    )
    validated_df = staged.filter(has_id(entity)).select(
        *entity.columns, F.concat_ws(", ", *violations).alias(REJECT_REASON)
    )
    is_valid = F.col(REJECT_REASON) == ""
    accepted_df = validated_df.filter(is_valid).select(
        *(cast_field(f).alias(f.name) for f in entity.fields)
    )
    if entity.id_is_unique:
        accepted_df, conflicting_ids = _deduplicate_ids(accepted_df, entity)
        validated_df = _flag_conflicting_ids(validated_df, conflicting_ids, entity)
    load_time = timestamp_ntz_literal(loaded_at)
    return ValidationResult(
        accepted_df.withColumn(LOAD_TIME, load_time),
        validated_df.filter(~is_valid).withColumn(LOAD_TIME, load_time),
    )


def _deduplicate_ids(
    typed_df: DataFrame, entity: Entity
) -> tuple[DataFrame, DataFrame]:
    """Return one row per id whose rows are identical, and the ids with conflicting rows.

    An id's rows are identical if and only if their min equals their max. Both are aggregated
    map-side, so each id shuffles at most two rows per task, however many duplicates it has.
    """
    record = F.struct(*entity.columns[1:])
    aggregated_df = checkpoint(
        typed_df.groupBy(entity.id).agg(
            F.min(record).alias("record"),
            (F.min(record) == F.max(record)).alias("agreed"),
        )
    )
    return (
        aggregated_df.filter("agreed").select(entity.id, "record.*"),
        aggregated_df.filter("not agreed").select(
            F.col(entity.id).alias("_id"), "agreed"
        ),
    )


def _flag_conflicting_ids(
    validated_df: DataFrame, conflicting_ids: DataFrame, entity: Entity
) -> DataFrame:
    # Exact duplicates differ only by input partition, so include the partition id in the salt.
    salt_cols = [F.spark_partition_id(), *entity.columns]
    keyed_df = validated_df.withColumn("_id", F.trim(entity.id))
    joined_df = lookup_join_by_row_count(keyed_df, conflicting_ids, ["_id"], salt_cols)
    reason = F.col(REJECT_REASON)
    is_conflicting = (reason == "") & ~F.col("agreed")
    return joined_df.select(
        *entity.columns,
        F.when(is_conflicting, f"primary_key({entity.id})")
        .otherwise(reason)
        .alias(REJECT_REASON),
    )
