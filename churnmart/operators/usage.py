"""Account-level usage aggregation. Usage, the largest table, has a subscription ID but no account ID."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.config import Calendar
from churnmart.functions.dates import bit_mask, in_calendar_range, to_month_index
from churnmart.operators.joins import fits_broadcast, lookup_join

# Maps each measure column to an aggregate function that can also merge its own partial results.
Measures = Mapping[str, Callable[[str], Column]]

# Maps each usage measure to the column name of its total.
USAGE_TOTALS = {
    "usage_count": "total_usage_count",
    "usage_duration_secs": "total_duration_secs",
    "error_count": "total_error_count",
}
MONTHLY_MEASURES: Measures = {
    "usage_rows": F.sum,
    "days": F.bit_or,
    **dict.fromkeys(USAGE_TOTALS.values(), F.sum),
}
FIRST_USE_MEASURES: Measures = {"first_use_date": F.min}


def filter_named_usage(usage: DataFrame) -> DataFrame:
    """Return usage rows with a non-null feature name. Empty strings are kept."""
    return usage.filter(F.col("feature_name").isNotNull())


def prepare_first_usage(usage: DataFrame, *by: str) -> DataFrame:
    """Prepare usage rows that have a feature name for aggregation with `FIRST_USE_MEASURES`."""
    first_use_date = F.col("usage_date").alias("first_use_date")
    return filter_named_usage(usage).select("subscription_id", *by, first_use_date)


def prepare_monthly_usage(
    usage: DataFrame, calendar: Calendar, by: str = "subscription_id"
) -> DataFrame:
    """Prepare usage rows for aggregation by month and feature with `MONTHLY_MEASURES`.

    `days` is a day-of-month bitmask, so active days are counted exactly without a distinct count.
    """
    return usage.filter(in_calendar_range("usage_date", calendar)).select(
        by,
        to_month_index("usage_date").alias("month_index"),
        "feature_name",
        F.lit(1).alias("usage_rows"),
        bit_mask(F.dayofmonth("usage_date")).alias("days"),
        *(F.col(measure).alias(total) for measure, total in USAGE_TOTALS.items()),
    )


def aggregate_measures(df: DataFrame, measures: Measures) -> DataFrame:
    """Aggregate the measures, grouping by all other columns."""
    if not measures:
        return df.distinct()
    keys = [name for name in df.columns if name not in measures]
    return df.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in measures.items())
    )


def map_usage_to_accounts(
    usage: DataFrame,
    measures: Measures,
    subscriptions: DataFrame,
    accounts: DataFrame | None = None,
) -> DataFrame:
    """Replace `subscription_id` with its `account_id`. The result may be partially aggregated.

    Usage without a matching clean subscription is dropped. If `accounts` is given, the result is
    restricted to those accounts and includes their columns.

    Usage can be heavily skewed towards one subscription. Unless the account lookup can be
    broadcast, usage is therefore pre-aggregated per subscription before the join.
    """
    account_lookup = subscriptions.select("subscription_id", "account_id")
    can_broadcast = fits_broadcast(account_lookup)
    if accounts is not None:
        account_lookup = lookup_join(
            account_lookup, accounts, ["account_id"], ["subscription_id"], "inner"
        )
    if can_broadcast:
        return usage.join(F.broadcast(account_lookup), "subscription_id").drop(
            "subscription_id"
        )
    return (
        aggregate_measures(usage, measures)
        .join(account_lookup, "subscription_id")
        .drop("subscription_id")
    )


def aggregate_by_account(
    usage: DataFrame,
    measures: Measures,
    subscriptions: DataFrame,
    accounts: DataFrame | None = None,
) -> DataFrame:
    """Fully aggregate the result of `map_usage_to_accounts`."""
    return aggregate_measures(
        map_usage_to_accounts(usage, measures, subscriptions, accounts), measures
    )
