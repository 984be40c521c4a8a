"""Ranks and running totals within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnmart.functions.numbers import coalesce_zero
from churnmart.runtime import checkpoint


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), Spark applies the limit in
    every task before the shuffle, so a large group is never sent in full to a single partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def with_running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a running total (`<name>`) and a group total (`<name>_total`) for each named amount.
    `order` must have no ties within a group, and amounts must not be null.

    A window over the group would sort it in a single task. Instead, the rows are range-partitioned,
    and each partition's running total is offset by the sum of the preceding partitions.
    """
    # Range boundaries are resampled on each evaluation, so checkpoint to keep them stable.
    partitioned_df = checkpoint(
        df.repartitionByRange(*group, *order).withColumns(
            {
                "_range": F.struct(F.spark_partition_id().alias("_number"), *group),
                **amounts,
            }
        )
    )
    partition_window = Window.partitionBy("_range")
    running_window = partition_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    running_totals = {name: F.sum(name).over(running_window) for name in amounts}
    group_totals = {name: F.sum(name).over(partition_window) for name in amounts}
    if partitioned_df.rdd.getNumPartitions() > 1:
        partitioned_df = partitioned_df.join(
            _compute_range_offsets(partitioned_df, group, list(amounts)), "_range"
        )
        running_totals = {
            name: F.col(f"_before_{name}") + local_sum
            for name, local_sum in running_totals.items()
        }
        group_totals = {name: F.col(f"_all_{name}") for name in amounts}
    return partitioned_df.select(
        *df.columns,
        *(total.alias(name) for name, total in running_totals.items()),
        *(total.alias(f"{name}_total") for name, total in group_totals.items()),
    )


def _compute_range_offsets(
    partitioned_df: DataFrame, group: Sequence[str], amounts: list[str]
) -> DataFrame:
    """Return the sums of preceding ranges and the group totals for each range of a group."""
    group_window = Window.partitionBy(*(f"_range.{name}" for name in group))
    preceding_window = group_window.orderBy("_range._number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        partitioned_df.groupBy("_range")
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            "_range",
            *(
                coalesce_zero(F.sum(name).over(preceding_window)).alias(
                    f"_before_{name}"
                )
                for name in amounts
            ),
            *(F.sum(name).over(group_window).alias(f"_all_{name}") for name in amounts),
        )
    )


def with_surrogate_key(df: DataFrame, key_col: str) -> DataFrame:
    """Prepend a 1-based surrogate key, ordered by all columns, nulls first. Rows must be distinct."""
    numbered_df = with_running_totals(df, [], df.columns, {key_col: F.lit(1)})
    return numbered_df.select(F.col(key_col).cast("int"), *df.columns)
