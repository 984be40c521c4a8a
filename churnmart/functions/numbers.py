"""Numeric expressions for flags, ratios, integer means and monetary totals."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

REPORT_MONEY_TYPE = "decimal(38,2)"


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with zero. The tinyint literal avoids widening the value's type."""
    return F.coalesce(value, F.lit(0).cast("tinyint"))


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return `dividend / divisor` as a double, or null if `divisor` is 0."""
    dividend, divisor = (
        F.col(col) if isinstance(col, str) else col for col in (dividend, divisor)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def whole_mean(total: Column, count: Column) -> Column:
    """Return the integer mean, truncated toward zero, or null if `count` is 0."""
    return F.when(count > 0, F.call_function("div", coalesce_zero(total), count))


def sum_money(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, which is 0 for empty input."""
    return coalesce_zero(F.sum(amount)).cast(REPORT_MONEY_TYPE)


def grand_total(value: Column | str) -> Column:
    """Sum over an unpartitioned window. Use only on final reports with a small, fixed row count."""
    return F.sum(value).over(Window.partitionBy())
