"""Reconciliation with a legacy SQL warehouse whose joins violate the grain of eight tables.

The legacy tables have the same names as ours, but contain duplicates or use a daily grain where
ours is monthly. `audit_grain_inflation` predicts their row counts without building them, and the
`legacy_*` functions reproduce their contents, so that a migration can be validated row by row.
Duplicate legacy rows are returned once, with their count in `copies`. The legacy churn fact is
only counted, because it pairs every active subscription with every other one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnmart.config import DEFAULTS, Calendar, Settings
from churnmart.functions.dates import (
    bit_mask,
    date_key,
    to_date_column,
    in_calendar_range,
    to_month_index,
    month_of_year,
    month_sequence,
    year_from_month_index,
)
from churnmart.functions.numbers import flag, coalesce_zero
from churnmart.operators import customer360, facts
from churnmart.operators.cleaning import CleanLayer
from churnmart.operators.dimensions import FEATURE_COLUMNS
from churnmart.operators.joins import lookup_join_by_row_count, lookup_join, union_all
from churnmart.operators.ranking import with_surrogate_key
from churnmart.operators.usage import (
    MONTHLY_MEASURES,
    USAGE_TOTALS,
    prepare_monthly_usage,
    filter_named_usage,
    aggregate_measures,
)

WIDE_COUNT_TYPE = "decimal(38,0)"


def legacy_dim_reason(clean: CleanLayer) -> DataFrame:
    """Return one row, with its own surrogate key, per churn event that has a reason."""
    reasons = clean.churn_events.select("reason_code", "churn_event_id").dropna()
    return with_surrogate_key(reasons, "reason_key").drop("churn_event_id")


def legacy_subscription_revenue(
    clean: CleanLayer, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return revenue for only the first month of each subscription."""
    return facts.fact_subscription_revenue(clean, settings).filter(
        F.col("is_first_month") == 1
    )


def legacy_feature_usage(
    clean: CleanLayer, dim_feature: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Repeat each unaggregated usage row per key of its feature name (beta, non-beta, unknown)."""
    feature_keys = dim_feature.groupBy("feature_name").agg(
        F.collect_list("feature_key").alias("keys")
    )
    usage = filter_named_usage(clean.usage).filter(
        in_calendar_range("usage_date", settings.calendar)
    )
    salt_cols = [F.spark_partition_id(), "usage_id"]
    return lookup_join_by_row_count(
        usage, feature_keys, ["feature_name"], salt_cols
    ).select(
        "subscription_id",
        F.explode("keys").alias("feature_key"),
        date_key("usage_date").alias("date_key"),
        *USAGE_TOTALS,
    )


def legacy_account_monthly(
    clean: CleanLayer, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per account, day and plan, considering only open-ended subscriptions."""
    tenure = F.col("month_index") - to_month_index("signup_date")
    return (
        _build_open_subscription_grid(clean, settings)
        .withColumn("day", F.explode(F.sequence(*_month_date_bounds(settings))))
        .select(
            "account_id",
            *_day_columns("day"),
            flag(F.col("terms") > 0).alias("has_active_subscription"),
            F.col("seats").alias("current_seats"),
            F.col("plan_tier").alias("current_plan_tier"),
            tenure.alias("account_tenure_months"),
            flag((tenure == 0) & (F.dayofmonth("day") == 1)).alias(
                "is_new_account_month"
            ),
            flag(F.col("events") > 0).alias("churned_this_month"),
            _to_bigint_count(_fan_out("terms") * _fan_out("events")).alias("copies"),
        )
    )


def legacy_feature_adoption(
    clean: CleanLayer, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per subscription, day and feature name, so `days_used` is always 1."""
    daily_usage = (
        clean.usage.filter(in_calendar_range("usage_date", settings.calendar))
        .groupBy("subscription_id", "usage_date", "feature_name")
        .agg(
            *(
                F.sum(measure).alias(total_col)
                for measure, total_col in USAGE_TOTALS.items()
            )
        )
    )
    matched_subscriptions = lookup_join(
        clean.subscriptions.select("subscription_id", "account_id"),
        clean.accounts.select("account_id"),
        ["account_id"],
        spread_by=["subscription_id"],
        how="left_semi",
    )
    return daily_usage.join(matched_subscriptions, "subscription_id").select(
        "subscription_id",
        "account_id",
        *_day_columns("usage_date"),
        "feature_name",
        *USAGE_TOTALS.values(),
        F.lit(1).cast("bigint").alias("days_used"),
        flag(F.col("total_usage_count") > 0).alias("used_feature_flag"),
    )


def legacy_customer_health(
    clean: CleanLayer, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly customer health, repeated for each day of the month.

    Usage is included only where a subscription id equals the account id, and the month's ticket
    counts are then multiplied by the number of matching usage rows.
    """
    calendar = settings.calendar
    join_keys = ["account_id", "month_index"]
    usage = prepare_monthly_usage(clean.usage, calendar).withColumnRenamed(
        "subscription_id", "account_id"
    )
    monthly_usage = aggregate_measures(usage, MONTHLY_MEASURES)
    multiplier = F.greatest("usage_rows", F.lit(1))
    monthly_support = (
        facts.aggregate_monthly_support(clean.tickets, calendar)
        .join(
            monthly_usage.groupBy(*join_keys).agg(
                F.sum("usage_rows").alias("usage_rows")
            ),
            join_keys,
            "left",
        )
        .withColumns(
            {
                c: F.col(c) * multiplier
                for c in ("support_ticket_count", "escalation_count")
            }
        )
    )
    monthly_health = facts.build_monthly_health(
        clean.accounts, monthly_support, monthly_usage, calendar
    )
    month_end_key = date_key(F.last_day(F.make_date("year", "month", F.lit(1))))
    return monthly_health.withColumn(
        "date_key", F.explode(F.sequence("date_key", month_end_key))
    )


def legacy_customer_360_subscription(
    clean: CleanLayer, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the legacy view, counting each churn event row once per subscription of its account."""
    subscription_counts = _count_rows_per_account(clean.subscriptions, "terms")
    clean_with_counts = clean.replacing(
        accounts=clean.accounts.join(subscription_counts, "account_id", "left")
    )
    copies = F.when(customer360.is_churned(), _fan_out("terms")).otherwise(1)
    view = customer360.customer_360_subscription(
        clean_with_counts, settings, account_columns=["terms"]
    )
    return view.withColumn("copies", _to_bigint_count(copies)).drop("terms")


def audit_grain_inflation(
    clean: CleanLayer, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare row counts at the declared grain with legacy row counts, which can exceed 64 bits."""
    calendar = settings.calendar
    # Each entry holds partial counts that sum to the table's declared and legacy row counts.
    partial_counts = {
        "dim_reason": _count_reason_rows(clean),
        "fact_subscription_revenue": facts.fact_subscription_revenue(
            clean, settings
        ).select(F.lit(1), "is_first_month"),
        "fact_churn_events": _count_churn_event_rows(clean, calendar),
        "fact_feature_usage": _count_feature_usage_rows(clean, calendar),
        "fact_account_monthly": _count_account_monthly_rows(clean, settings),
        "fact_feature_adoption": _count_feature_adoption_rows(clean, calendar),
        "fact_customer_health": clean.accounts.select(
            F.lit(calendar.month_count), F.lit(calendar.day_count)
        ),
        "customer_360_subscription": _count_subscription_view_rows(clean),
    }
    return union_all(
        df.toDF("declared", "literal").agg(
            F.lit(table_name).alias("table_name"),
            _to_bigint_count(coalesce_zero(F.sum("declared"))).alias("declared_rows"),
            coalesce_zero(F.sum(F.col("literal").cast(WIDE_COUNT_TYPE))).alias(
                "literal_rows"
            ),
        )
        for table_name, df in partial_counts.items()
    )


def _fan_out(match_count: Column | str) -> Column:
    """Return a row's left-join fan-out, in a type wide enough to multiply without overflow."""
    return F.greatest(match_count, F.lit(1)).cast(WIDE_COUNT_TYPE)


def _to_bigint_count(row_count: Column) -> Column:
    return F.coalesce(
        row_count.try_cast("bigint"), F.raise_error("a row count exceeds 64 bits")
    )


def _day_columns(date_col: str) -> list[Column]:
    return [
        date_key(date_col).alias("date_key"),
        F.year(date_col).alias("year"),
        F.month(date_col).alias("month"),
    ]


def _month_date_bounds(settings: Settings) -> tuple[Column, Column]:
    month = F.col("month_index")
    first_day = F.make_date(
        year_from_month_index(month), month_of_year(month), F.lit(1)
    )
    return first_day, F.least(F.last_day(first_day), to_date_column(settings.as_of))


def _count_rows_per_account(
    df: DataFrame, count_col: str, *group_cols: Column | str
) -> DataFrame:
    return df.groupBy("account_id", *group_cols).agg(F.count("*").alias(count_col))


def _build_open_subscription_grid(clean: CleanLayer, settings: Settings) -> DataFrame:
    """Count open-ended subscriptions (`terms`) and churn `events` by account, month and plan.

    Months are exploded after the last shuffle. An account's earliest plan also produces the rows
    for the months before it starts, with null plan columns.
    """
    first_month = settings.calendar.first_month
    last_month = settings.current_month
    month = F.col("month_index")
    plan_cols = ["seats", "plan_tier"]
    start_month = F.greatest(to_month_index("start_date"), F.lit(first_month)).alias(
        "since"
    )
    open_subscriptions = clean.subscriptions.filter(F.col("end_date").isNull())
    plans = (
        _count_rows_per_account(open_subscriptions, "terms", *plan_cols, start_month)
        .filter(F.col("since") <= last_month)
        .groupBy("account_id", *plan_cols)
        .agg(F.sort_array(F.collect_list(F.struct("since", "terms"))).alias("begun"))
    )
    events_in_range = clean.churn_events.filter(
        in_calendar_range("churn_date", settings.calendar)
    )
    event_counts = _count_rows_per_account(
        events_in_range, "events", to_month_index("churn_date").alias("month_index")
    )
    plan_rank = F.row_number().over(
        Window.partitionBy("account_id").orderBy("begun", *plan_cols)
    )
    starts_to_date = F.filter("begun", lambda start: start["since"] <= month)["terms"]
    active_count = F.aggregate(
        starts_to_date, F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return (
        clean.accounts.select("account_id", "signup_date")
        .join(
            facts.build_month_map(event_counts, F.col("events"), "events"),
            "account_id",
            "left",
        )
        .join(plans, "account_id", "left")
        .withColumn("place", plan_rank)
        .withColumn("month_index", F.explode(month_sequence(first_month, last_month)))
        .withColumns(
            {"terms": active_count, "events": facts.lookup_month_value("events")}
        )
        .filter((F.col("terms") > 0) | (F.col("place") == 1))
        .withColumns(
            {name: F.when(F.col("terms") > 0, F.col(name)) for name in plan_cols}
        )
    )


def _count_reason_rows(clean: CleanLayer) -> DataFrame:
    reason_counts = (
        clean.churn_events.dropna(subset="reason_code").groupBy("reason_code").count()
    )
    return reason_counts.select(F.lit(1), "count")


def _count_churn_event_rows(clean: CleanLayer, calendar: Calendar) -> DataFrame:
    """Count events; legacy rows repeat per same-reason event and per active subscription pair."""
    deltas = F.stack(
        F.lit(2), "start_date", F.lit(1), F.date_add("end_date", 1), F.lit(-1)
    )
    account_day_cols = ["account_id", "churn_date"]
    timeline = union_all(
        [
            clean.subscriptions.select(
                "account_id", deltas.alias("churn_date", "step")
            ).dropna(),
            clean.churn_events.select(
                *account_day_cols, "reason_code", F.lit(1).alias("events")
            ),
        ]
    )
    active_count = F.sum("step").over(
        Window.partitionBy("account_id").orderBy("churn_date")
    )
    in_range_count = F.when(in_calendar_range("churn_date", calendar), F.col("events"))
    same_reason_count = F.when(F.col("reason_code").isNotNull(), F.sum("events"))
    pair_count = _fan_out("covering") * _fan_out("covering")
    return (
        timeline.groupBy(*account_day_cols, "reason_code")
        .agg(F.sum("step").alias("step"), F.sum("events").alias("events"))
        .withColumn("covering", active_count)
        .groupBy("reason_code")
        .agg(
            F.sum(in_range_count),
            F.sum(in_range_count * pair_count) * _fan_out(same_reason_count),
        )
        .drop("reason_code")
    )


def _count_feature_usage_rows(clean: CleanLayer, calendar: Calendar) -> DataFrame:
    """Count usage; legacy rows repeat per beta flag seen for the feature name, even out of range."""
    in_range = F.col("month_index").between(calendar.first_month, calendar.last_month)
    return (
        filter_named_usage(clean.usage)
        .groupBy(
            *FEATURE_COLUMNS,
            "subscription_id",
            to_month_index("usage_date").alias("month_index"),
        )
        .agg(
            F.bit_count(F.bit_or(bit_mask(F.dayofmonth("usage_date")))).alias("days"),
            F.count("*").alias("rows"),
        )
        .groupBy(*FEATURE_COLUMNS)
        .agg(
            *(
                F.sum(F.when(in_range, F.col(name))).alias(name)
                for name in ("days", "rows")
            )
        )
        .groupBy("feature_name")
        .agg(F.sum("days"), F.sum("rows") * F.count("*"))
        .drop("feature_name")
    )


def _count_account_monthly_rows(clean: CleanLayer, settings: Settings) -> DataFrame:
    """Count declared and legacy rows per account and month.

    Each legacy day repeats per open-ended subscription started by that month and per event in it.
    """
    first_month = settings.calendar.first_month
    last_month = settings.current_month
    month = F.col("month_index")

    def count_by_month(df: DataFrame, month_expr: Column, output_col: str) -> DataFrame:
        counts = _count_rows_per_account(df, "rows", month_expr.alias("month_index"))
        return facts.build_month_map(
            counts.filter(month.between(first_month, last_month)),
            F.col("rows"),
            output_col,
        )

    open_subscriptions = clean.subscriptions.filter(F.col("end_date").isNull())
    start_counts = count_by_month(
        open_subscriptions,
        F.greatest(to_month_index("start_date"), F.lit(first_month)),
        "begun",
    )
    event_counts = count_by_month(
        clean.churn_events, to_month_index("churn_date"), "events"
    )
    active_count = F.sum("begun").over(Window.partitionBy("account_id").orderBy(month))
    first_day, last_day = _month_date_bounds(settings)
    day_count = F.datediff(last_day, first_day) + 1
    return (
        clean.accounts.join(start_counts.hint("merge"), "account_id", "left")
        .join(event_counts, "account_id", "left")
        .withColumn("month_index", F.explode(month_sequence(first_month, last_month)))
        .withColumns(
            {name: facts.lookup_month_value(name) for name in ("begun", "events")}
        )
        .select(F.lit(1), day_count * _fan_out(active_count) * _fan_out("events"))
    )


def _count_feature_adoption_rows(clean: CleanLayer, calendar: Calendar) -> DataFrame:
    return (
        aggregate_measures(
            prepare_monthly_usage(clean.usage, calendar), MONTHLY_MEASURES
        )
        .join(clean.subscriptions, "subscription_id")
        .groupBy("account_id", "month_index", "feature_name")
        .agg(F.sum(F.bit_count("days")).alias("days"))
        .groupBy("account_id")
        .agg(F.count("*"), F.sum("days"))
        .join(clean.accounts, "account_id", "left_semi")
        .drop("account_id")
    )


def _count_subscription_view_rows(clean: CleanLayer) -> DataFrame:
    subscription_rows = _fan_out("terms")
    event_count = F.col("events")
    return (
        clean.accounts.join(
            _count_rows_per_account(clean.subscriptions, "terms"), "account_id", "left"
        )
        .join(
            _count_rows_per_account(clean.churn_events, "events"), "account_id", "left"
        )
        .select(
            subscription_rows * _fan_out(event_count),
            subscription_rows * _fan_out(event_count * subscription_rows),
        )
    )
