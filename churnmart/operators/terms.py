"""Subscription terms over time: active term lookups, coverage intervals and renewal chains.

Subscriptions can be heavily skewed toward one account. These operators first aggregate them to
one row per account and date, so no step builds a Cartesian product of an account's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnmart.config import Calendar
from churnmart.functions.dates import to_date_column, to_month_index, month_sequence
from churnmart.functions.numbers import flag, coalesce_zero
from churnmart.operators.joins import in_tasks, lookup_join, build_prefilter, union_all
from churnmart.runtime import checkpoint

# Longer blocks split a subscription into fewer intervals, but allow more distinct ones per block.
BLOCK_DAYS = 128


def covered_months(first_month: int, last_month: int | Column) -> Column:
    """Return the months within the bounds that a subscription overlaps. A null end is unbounded."""
    return month_sequence(
        F.greatest(to_month_index("start_date"), F.lit(first_month)),
        F.least(to_month_index("end_date"), F.lit(last_month)),
    )


def covered_month_ends(first_month: int, last_month: int) -> Column:
    """Return the months within the bounds in which a subscription is active at month end."""
    return month_sequence(
        F.greatest(to_month_index("start_date"), F.lit(first_month)),
        F.least(first_lapsed_month() - 1, F.lit(last_month)),
    )


def first_lapsed_month() -> Column:
    """Return the first month whose last day is after `end_date`."""
    return to_month_index(F.date_add("end_date", 1))


def term(*columns: str) -> Column:
    """Pack a subscription into a struct that sorts by start date, then subscription ID."""
    return F.struct("start_date", "subscription_id", *columns)


def with_monthly_plans(
    accounts: DataFrame,
    subscriptions: DataFrame,
    first_month: int,
    last_month: int,
    tasks: int | None = None,
) -> DataFrame:
    """Add a `plans` array with the seats and tier of each month's latest active `term`, or null.

    Subscriptions covering the same months are deduplicated to the latest term, so the list
    collected per account is bounded by the number of month ranges: 666 for three years. The spans
    are applied in ascending term order, so later terms overwrite earlier ones.
    """
    num_months = max(last_month - first_month + 1, 0)
    start_offset = F.greatest(to_month_index("start_date") - first_month, F.lit(0))
    end_offset = F.least(
        to_month_index("end_date") - first_month + 1, F.lit(num_months)
    )
    spans = (
        subscriptions.filter(start_offset < end_offset)
        .withColumn("plan", F.struct("seats", "plan_tier"))
        .groupBy(
            "account_id", start_offset.alias("before"), end_offset.alias("through")
        )
        .agg(F.max(term("plan")).alias("term"))
        .transform(in_tasks, "account_id", tasks)
        .groupBy("account_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("term", "before", "through"))).alias(
                "spans"
            )
        )
    )

    def apply_span(plans: Column, span: Column) -> Column:
        return F.concat(
            F.slice(plans, 1, span["before"]),
            F.array_repeat(span["term"]["plan"], span["through"] - span["before"]),
            F.slice(plans, span["through"] + 1, num_months),
        )

    null_plans = F.array_repeat(
        F.lit(None).cast("struct<seats: int, plan_tier: string>"), num_months
    )
    return (
        in_tasks(accounts, "account_id", tasks)
        .join(spans.hint("merge"), "account_id", "left")
        .withColumn("plans", F.aggregate("spans", null_plans, apply_span))
        .drop("spans")
    )


def find_active_terms(
    records: DataFrame,
    date_col: str,
    subscriptions: DataFrame,
    calendar: Calendar,
    *columns: str,
) -> DataFrame:
    """Find the latest active `term` for each account and calendar date in `records`.

    A range join keyed on account would compare each of its records with each of its subscriptions.
    Instead, subscriptions are split at block boundaries and identical intervals are deduplicated
    to the latest term. This bounds the work per block regardless of account size. Intervals in
    blocks where the account has no records are filtered out before the first shuffle.
    """
    start_day = F.unix_date(F.greatest("start_date", to_date_column(calendar.start)))
    end_day = F.unix_date(F.least("end_date", to_date_column(calendar.end)))
    blocks = F.sequence(F.floor(start_day / BLOCK_DAYS), F.floor(end_day / BLOCK_DAYS))
    block_start = F.col("block") * BLOCK_DAYS
    record_dates = records.select(
        "account_id",
        F.floor(F.unix_date(date_col) / BLOCK_DAYS).alias("block"),
        date_col,
    )
    intervals = (
        subscriptions.filter(start_day <= end_day)
        .withColumn("block", F.explode(blocks))
        .transform(build_prefilter(record_dates, ["account_id", "block"]))
        .groupBy(
            F.col("account_id").alias("owner"),
            F.col("block").alias("piece_block"),
            F.greatest(start_day, block_start).alias("first_day"),
            F.least(end_day, block_start + (BLOCK_DAYS - 1)).alias("last_day"),
        )
        .agg(F.max(term(*columns)).alias("term"))
    )
    join_conditions = [
        F.col("account_id") == F.col("owner"),
        F.col("block") == F.col("piece_block"),
        F.unix_date(date_col).between(F.col("first_day"), F.col("last_day")),
    ]
    return (
        record_dates.distinct()
        .join(intervals.hint("merge"), join_conditions, "left")
        .groupBy("account_id", "block", date_col)
        .agg(F.max("term").alias("term"))
        .drop("block")
    )


def merge_coverage_intervals(subscriptions: DataFrame) -> DataFrame:
    """Merge each account's overlapping or adjacent subscriptions into continuous intervals."""
    open_end_sentinel = F.lit(2**31).cast("bigint")
    intervals = subscriptions.groupBy("account_id", "start_date").agg(
        F.max(F.coalesce(F.unix_date("end_date"), open_end_sentinel)).alias("end_day"),
        F.count("*").alias("subscriptions"),
    )
    account_window = Window.partitionBy("account_id").orderBy("start_date")
    previous_max_end = F.max("end_day").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.col("gap_days")
    end_day = F.max("end_day")
    return (
        intervals.withColumn(
            "gap_days", F.unix_date("start_date") - previous_max_end - 1
        )
        .withColumn(
            "spell_number", (F.sum(flag(gap > 0)).over(account_window) + 1).cast("int")
        )
        .groupBy("account_id", "spell_number")
        .agg(
            F.min("start_date").alias("spell_start"),
            F.date_from_unix_date(
                F.when(end_day < open_end_sentinel, end_day).cast("int")
            ).alias("spell_end"),
            F.sum("subscriptions").alias("subscriptions"),
            F.max(F.when(gap > 0, gap)).cast("int").alias("gap_days"),
        )
    )


def build_renewal_chains(subscriptions: DataFrame) -> DataFrame:
    """Trace each subscription back through its renewals to the root subscription.

    A subscription renews the latest `term` of its account that started earlier and ends on its
    start date or the day before. This depends only on the account and start date, so chains are
    resolved on those keys and then joined back to the subscriptions.
    """
    with_roots = lookup_join(
        subscriptions.select(
            "subscription_id", "account_id", "start_date", "mrr_amount"
        ),
        _resolve_roots(_build_renewal_links(subscriptions)),
        ["account_id", "start_date"],
        spread_by=["subscription_id"],
    )
    root = F.coalesce("root", term("mrr_amount"))
    return with_roots.select(
        "subscription_id",
        "account_id",
        "previous_subscription_id",
        root["subscription_id"].alias("root_subscription_id"),
        coalesce_zero("renewal_depth").alias("renewal_depth"),
        root["start_date"].alias("chain_start_date"),
        (F.col("mrr_amount") - root["mrr_amount"]).alias("mrr_growth"),
    )


def _build_renewal_links(subscriptions: DataFrame) -> DataFrame:
    """Return each account's renewal start dates, with the renewed term as the initial `root`."""
    renewal_date = F.explode(F.array("end_date", F.date_add("end_date", 1)))
    candidates = (
        subscriptions.filter(F.col("end_date").isNotNull())
        .select(
            "account_id",
            renewal_date.alias("start_date"),
            term("mrr_amount").alias("root"),
        )
        .filter(F.col("start_date") > F.col("root.start_date"))
    )
    start_dates = subscriptions.select(
        "account_id", "start_date", F.lit(True).alias("is_start")
    )
    return (
        union_all([candidates, start_dates])
        .groupBy("account_id", "start_date")
        .agg(F.max("root").alias("root"), F.max("is_start").alias("is_start"))
        .filter(F.col("is_start") & F.col("root").isNotNull())
        .select(
            "account_id",
            "start_date",
            F.col("root.subscription_id").alias("previous_subscription_id"),
            "root",
            F.lit(1).alias("renewal_depth"),
            F.lit(False).alias("is_final"),
        )
    )


def _resolve_roots(links: DataFrame) -> DataFrame:
    """Resolve roots by pointer jumping: repeatedly replace a link's root with that root's root.

    The distance covered doubles with each iteration, so a chain of n renewals takes log2(n)
    iterations. Only unresolved links are checkpointed again.
    """
    resolved_batches: list[DataFrame] = []
    current_links = checkpoint(links)
    while not (unresolved_links := current_links.filter(~F.col("is_final"))).isEmpty():
        ancestor_links = union_all([current_links, *resolved_batches]).select(
            F.col("account_id").alias("owner"),
            F.col("start_date").alias("root_start"),
            F.struct("root", "renewal_depth", "is_final").alias("onward"),
        )
        join_conditions = [
            F.col("account_id") == F.col("owner"),
            F.col("root.start_date") == F.col("root_start"),
        ]
        resolved_batches.append(current_links.filter("is_final"))
        current_links = checkpoint(
            unresolved_links.join(ancestor_links, join_conditions, "left").select(
                "account_id",
                "start_date",
                "previous_subscription_id",
                F.coalesce("onward.root", "root").alias("root"),
                (F.col("renewal_depth") + coalesce_zero("onward.renewal_depth")).alias(
                    "renewal_depth"
                ),
                F.coalesce("onward.is_final", F.lit(True)).alias("is_final"),
            )
        )
    return union_all([current_links, *resolved_batches]).drop("is_final")
