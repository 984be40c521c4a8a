"""The seven fact tables of the star schema, each unique at the grain stated in its docstring.

Date keys are computed rather than looked up, and the calendar range is applied as a scan filter.
Facts that explode rows into months accept `tasks` to control the parallelism of that step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.config import DEFAULTS, Calendar, Settings
from churnmart.functions import scoring
from churnmart.functions.dates import (
    date_key,
    days_between,
    hours_since_midnight,
    in_calendar_range,
    month_key,
    to_month_index,
    month_of_year,
    month_sequence,
    months_crossed,
    year_from_month_index,
)
from churnmart.functions.numbers import flag, coalesce_zero, whole_mean
from churnmart.operators.cleaning import CleanLayer
from churnmart.operators.dimensions import FEATURE_COLUMNS
from churnmart.operators.joins import (
    ROWS_PER_PIECE,
    lookup_join_by_row_count,
    in_tasks,
    lookup_join,
    skew_split_join,
)
from churnmart.operators.terms import (
    covered_months,
    find_active_terms,
    with_monthly_plans,
)
from churnmart.operators.usage import (
    MONTHLY_MEASURES,
    USAGE_TOTALS,
    prepare_monthly_usage,
    filter_named_usage,
    aggregate_measures,
)
from churnmart.runtime import checkpoint

SUNDAY, SATURDAY = 1, 7

SUPPORT_MEASURES = [
    "avg_resolution_time_hours",
    "avg_satisfaction_score",
    "support_ticket_count",
    "escalation_count",
]
USAGE_MEASURES = ["avg_daily_usage", "avg_daily_errors", "unique_features_used"]


def _month_columns() -> list[Column]:
    month = F.col("month_index")
    return [
        month_key(month).alias("date_key"),
        year_from_month_index(month).alias("year"),
        month_of_year(month).alias("month"),
    ]


def build_month_map(monthly_df: DataFrame, value: Column, map_column: str) -> DataFrame:
    """Aggregate account-month rows into one map per account, keyed by `month_index`.

    Dense facts join these maps to the accounts before exploding into months, so the dense grid is
    never shuffled. Each map has at most one entry per calendar month.
    """
    entries = F.collect_list(F.struct("month_index", value))
    return monthly_df.groupBy("account_id").agg(
        F.map_from_entries(entries).alias(map_column)
    )


def lookup_month_value(map_column: str) -> Column:
    """Look up the row's `month_index` in a map from `build_month_map`, returning null if absent."""
    return F.try_element_at(map_column, "month_index")


def revenue_months(settings: Settings) -> Column:
    """Return the calendar months a subscription covers, through the as-of month. Subscriptions
    that start after the as-of month include only their first month.
    """
    calendar = settings.calendar
    start_month = to_month_index("start_date")
    last_month = F.least(
        F.greatest(start_month, F.lit(settings.current_month)),
        F.lit(calendar.last_month),
    )
    return covered_months(calendar.first_month, last_month)


def fact_subscription_revenue(
    clean: CleanLayer, settings: Settings = DEFAULTS, tasks: int | None = None
) -> DataFrame:
    """Return one row per subscription and month in its `revenue_months`.

    Amounts are constant over a subscription term, so the previous month's MRR is derived from the
    row's position without shuffling the exploded rows.
    """
    start_month = to_month_index("start_date")
    exploded_months = F.posexplode(revenue_months(settings))
    months_since_start = F.col("month_index") - F.col("start_month")
    previous_mrr = F.when(F.col("position") > 0, F.col("mrr_amount"))
    return (
        in_tasks(clean.subscriptions, "subscription_id", tasks)
        .withColumn("start_month", start_month)
        .select("*", exploded_months.alias("position", "month_index"))
        .select(
            "subscription_id",
            "account_id",
            month_key(F.col("month_index")).alias("date_key"),
            "mrr_amount",
            "arr_amount",
            "billing_frequency",
            "is_active_subscription",
            "seats",
            "plan_tier",
            months_since_start.alias("months_since_start"),
            flag(months_since_start == 0).alias("is_first_month"),
            previous_mrr.alias("prev_month_mrr"),
            (F.col("mrr_amount") - previous_mrr).alias("mrr_change"),
        )
    )


def fact_churn_events(
    clean: CleanLayer, dim_reason: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per churn event, with time since signup and the subscription active at churn."""
    calendar = settings.calendar
    events = clean.churn_events.filter(in_calendar_range("churn_date", calendar))
    attributes_at_churn = find_active_terms(
        events,
        "churn_date",
        clean.subscriptions,
        calendar,
        "plan_tier",
        "mrr_amount",
        "seats",
    ).join(clean.accounts.select("account_id", "signup_date"), "account_id", "left")
    events = lookup_join(
        events, attributes_at_churn, ["account_id", "churn_date"], ["churn_event_id"]
    )
    return lookup_join_by_row_count(
        events, dim_reason, ["reason_code"], ["churn_event_id"]
    ).select(
        "churn_event_id",
        "account_id",
        date_key("churn_date").alias("date_key"),
        "reason_key",
        "reason_code",
        "refund_amount_usd",
        "is_reactivation",
        days_between("signup_date", "churn_date").alias("days_to_churn"),
        months_crossed("signup_date", "churn_date").alias("months_to_churn"),
        F.col("term.plan_tier").alias("plan_at_churn"),
        F.col("term.mrr_amount").alias("mrr_at_churn"),
        F.col("term.seats").alias("seats_at_churn"),
    )


def fact_feature_usage(
    clean: CleanLayer, dim_feature: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per subscription, feature (name and beta flag) and day.

    The aggregation shuffle also range-partitions the output by month and subscription.
    """
    month = to_month_index("usage_date").alias("month_index")
    usage = (
        filter_named_usage(clean.usage)
        .filter(in_calendar_range("usage_date", settings.calendar))
        .select(*FEATURE_COLUMNS, month, "subscription_id", "usage_date", *USAGE_TOTALS)
    )
    grain = ["month_index", "subscription_id", "usage_date", "feature_key"]
    daily_usage = (
        lookup_join_by_row_count(
            usage, dim_feature, FEATURE_COLUMNS, ["subscription_id", "usage_date"]
        )
        .repartitionByRange(*grain)
        .groupBy(*grain, *FEATURE_COLUMNS)
        .agg(*(F.sum(measure).alias(measure) for measure in USAGE_TOTALS))
    )
    return daily_usage.select(
        "subscription_id",
        "feature_key",
        *FEATURE_COLUMNS,
        date_key("usage_date").alias("date_key"),
        *USAGE_TOTALS,
    )


def fact_support_interactions(
    clean: CleanLayer, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per ticket. `submitted_at` has no time, so actual hours count from midnight."""
    return clean.tickets.filter(
        in_calendar_range("submitted_at", settings.calendar)
    ).select(
        "ticket_id",
        "account_id",
        date_key("submitted_at").alias("date_key"),
        "resolution_time_hours",
        "satisfaction_score",
        "priority",
        "escalation_flag",
        flag(F.dayofweek("submitted_at").isin(SUNDAY, SATURDAY)).alias("is_weekend"),
        hours_since_midnight("submitted_at", "closed_at").alias(
            "resolution_time_hours_actual"
        ),
        flag(scoring.is_resolved_fast(F.col("resolution_time_hours"))).alias(
            "resolved_within_24h"
        ),
    )


def fact_account_monthly(
    clean: CleanLayer, settings: Settings = DEFAULTS, tasks: int | None = None
) -> DataFrame:
    """Return one row per account and month through the as-of month, including pre-signup months."""
    first_month = settings.calendar.first_month
    last_month = settings.current_month
    churn_months = (
        clean.churn_events.filter(in_calendar_range("churn_date", settings.calendar))
        .groupBy("account_id")
        .agg(F.collect_set(to_month_index("churn_date")).alias("churn_months"))
    )
    plan = F.col("plan")
    tenure = F.col("month_index") - F.col("signup_month")
    churned_this_month = F.array_contains("churn_months", F.col("month_index"))
    return (
        clean.accounts.select(
            "account_id", to_month_index("signup_date").alias("signup_month")
        )
        .transform(
            with_monthly_plans, clean.subscriptions, first_month, last_month, tasks
        )
        .join(in_tasks(churn_months, "account_id", tasks), "account_id", "left")
        .withColumn("month_index", F.explode(month_sequence(first_month, last_month)))
        .withColumn("plan", F.get("plans", F.col("month_index") - first_month))
        .select(
            "account_id",
            *_month_columns(),
            flag(plan.isNotNull()).alias("has_active_subscription"),
            plan["seats"].alias("current_seats"),
            plan["plan_tier"].alias("current_plan_tier"),
            tenure.alias("account_tenure_months"),
            flag(tenure == 0).alias("is_new_account_month"),
            flag(churned_this_month).alias("churned_this_month"),
        )
    )


def profile_usage(usage: DataFrame, calendar: Calendar) -> tuple[DataFrame, DataFrame]:
    """Collect the statistics needed to build the usage facts in a single scan.

    Returns all distinct features, and the hot subscription keys with their row `count` within the
    calendar range.
    """
    is_feature_group = F.grouping("subscription_id") == 1
    profile = checkpoint(
        usage.groupingSets(
            [FEATURE_COLUMNS, ["subscription_id"]], *FEATURE_COLUMNS, "subscription_id"
        )
        .agg(
            is_feature_group.alias("of_feature"),
            F.count_if(in_calendar_range("usage_date", calendar)).alias("count"),
        )
        .filter(F.col("of_feature") | (F.col("count") > ROWS_PER_PIECE))
    )
    return (
        profile.filter("of_feature").select(*FEATURE_COLUMNS),
        profile.filter("not of_feature").select("subscription_id", "count"),
    )


def aggregate_monthly_usage(
    clean: CleanLayer,
    calendar: Calendar,
    known_only: bool = True,
    busy: DataFrame | None = None,
) -> DataFrame:
    """Aggregate usage per account, month and feature name for the adoption and health facts.

    Usage is shuffled once to join the subscription-to-account mapping, unless it can be broadcast,
    and once to aggregate, which range-partitions the output by month. If `known_only` is false,
    account IDs missing from the accounts table are retained. Pass the hot subscription keys from
    `profile_usage` as `busy` to avoid an extra scan of the usage table.
    """
    account_mapping = clean.subscriptions.select("subscription_id", "account_id")
    if known_only:
        account_mapping = account_mapping.join(
            clean.accounts, "account_id", "left_semi"
        )
    columns = ["feature_name", "subscription_id", "usage_date", *USAGE_TOTALS]
    usage = clean.usage.filter(in_calendar_range("usage_date", calendar)).select(
        *columns
    )
    # Range partitioning re-evaluates its input to sample partition bounds. Pre-aggregate and
    # checkpoint the hot subscriptions so that sampling does not rescan the usage table.
    monthly_usage = skew_split_join(
        usage,
        account_mapping,
        "subscription_id",
        counts=busy,
        shape=lambda joined: prepare_monthly_usage(joined, calendar, by="account_id"),
        fold=lambda hot_usage: checkpoint(
            aggregate_measures(hot_usage, MONTHLY_MEASURES)
        ),
    )
    partitioned_usage = monthly_usage.repartitionByRange(
        "month_index", "account_id", "feature_name"
    )
    return aggregate_measures(partitioned_usage, MONTHLY_MEASURES)


def fact_feature_adoption(usage: DataFrame) -> DataFrame:
    """Return one row per known account, month and feature name from `aggregate_monthly_usage`."""
    return usage.select(
        "account_id",
        *_month_columns(),
        "feature_name",
        *USAGE_TOTALS.values(),
        F.bit_count("days").cast("bigint").alias("days_used"),
        flag(F.col("total_usage_count") > 0).alias("used_feature_flag"),
    )


def aggregate_monthly_support(tickets: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute support measures and the health score for each account and month with tickets.

    Means are whole numbers and treat nulls as 0. Also supports streaming input.
    """
    ticket_count = F.count("*")
    health_score = scoring.health_score(
        F.col("support_ticket_count"), F.col("avg_satisfaction_score")
    )
    return (
        tickets.filter(in_calendar_range("submitted_at", calendar))
        .groupBy("account_id", to_month_index("submitted_at").alias("month_index"))
        .agg(
            ticket_count.alias("support_ticket_count"),
            F.count_if("escalation_flag").alias("escalation_count"),
            whole_mean(F.sum("resolution_time_hours"), ticket_count).alias(
                "avg_resolution_time_hours"
            ),
            whole_mean(F.sum("satisfaction_score"), ticket_count).alias(
                "avg_satisfaction_score"
            ),
        )
        .withColumn("health_score", health_score)
    )


def fact_customer_health(
    clean: CleanLayer,
    usage: DataFrame,
    settings: Settings = DEFAULTS,
    tasks: int | None = None,
) -> DataFrame:
    """Return one row per account and month of the full calendar, with support, usage and health.

    `usage` is the output of `aggregate_monthly_usage`.
    """
    support = aggregate_monthly_support(clean.tickets, settings.calendar)
    return build_monthly_health(
        clean.accounts, support, usage, settings.calendar, tasks
    )


def build_monthly_health(
    accounts: DataFrame,
    support: DataFrame,
    usage: DataFrame,
    calendar: Calendar,
    tasks: int | None = None,
) -> DataFrame:
    """Build the dense health fact from sparse monthly aggregates.

    `support` comes from `aggregate_monthly_support` and `usage` from `aggregate_monthly_usage`.
    """
    row_count = F.sum("usage_rows")
    usage_metrics = usage.groupBy("account_id", "month_index").agg(
        whole_mean(F.sum("total_usage_count"), row_count).alias("avg_daily_usage"),
        whole_mean(F.sum("total_error_count"), row_count).alias("avg_daily_errors"),
        F.count("feature_name").alias("unique_features_used"),
    )
    accounts, support, usage_metrics = (
        in_tasks(df, "account_id", tasks) for df in (accounts, support, usage_metrics)
    )
    usage_months = build_month_map(
        usage_metrics, F.struct(*USAGE_MEASURES), "usage_months"
    )
    support_months = build_month_map(
        support, F.struct(*SUPPORT_MEASURES, "health_score"), "support_months"
    )
    months = month_sequence(calendar.first_month, calendar.last_month)
    health_score = F.coalesce(
        "support.health_score", F.lit(scoring.HEALTH_WITHOUT_TICKETS)
    )
    return (
        accounts.select("account_id")
        .join(support_months, "account_id", "left")
        .join(usage_months, "account_id", "left")
        .withColumn("month_index", F.explode(months))
        .withColumns(
            {
                "support": lookup_month_value("support_months"),
                "usage": lookup_month_value("usage_months"),
            }
        )
        .select(
            "account_id",
            *_month_columns(),
            *(
                coalesce_zero(f"support.{name}").alias(name)
                for name in SUPPORT_MEASURES
            ),
            *(coalesce_zero(f"usage.{name}").alias(name) for name in USAGE_MEASURES),
            health_score.alias("health_score"),
        )
    )
