"""Account-level and subscription-level Customer 360 views and their transformations.

Each source is aggregated to one row per account before joining. This avoids fan-out between
subscriptions, usage, tickets and events, and lets the joins share a partitioning on `account_id`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.config import DEFAULTS, RiskRule, Settings
from churnmart.functions import scoring
from churnmart.functions.dates import days_between, to_month_index, months_crossed
from churnmart.functions.numbers import flag, coalesce_zero, whole_mean
from churnmart.operators.cleaning import CleanLayer
from churnmart.operators.joins import fits_broadcast, join_child_tables
from churnmart.operators.usage import (
    FIRST_USE_MEASURES,
    aggregate_by_account,
    prepare_first_usage,
    map_usage_to_accounts,
    aggregate_measures,
)

IDENTITY_COLUMNS = [
    "account_id",
    "account_name",
    "country",
    "signup_date",
    "account_plan_tier",
]
REVENUE_TOTAL_COLUMNS = ["total_subscriptions", "total_mrr_amount", "total_arr_amount"]
REVENUE_COLUMNS = [
    *REVENUE_TOTAL_COLUMNS,
    "first_subscription_start_date",
    "last_subscription_end_date",
]
SUBSCRIPTION_COLUMNS = [
    "subscription_id",
    "mrr_amount",
    "arr_amount",
    "start_date",
    "end_date",
    "is_active_subscription",
]
ADOPTION_COUNT_COLUMNS = ["feature_usage_first_14d", "feature_usage_first_30d"]
ADOPTION_FLAG_COLUMNS = [
    "features_used_in_first_14d",
    "features_used_in_first_30d",
    "active_user",
]
SUPPORT_COLUMNS = ["total_tickets", "high_priority_tickets", "avg_resolution_days"]
BEHAVIOUR_COLUMNS = [*ADOPTION_COUNT_COLUMNS, *SUPPORT_COLUMNS, *ADOPTION_FLAG_COLUMNS]
CHURN_COLUMNS = ["churn_date", "is_churned", "reason_code", "days_since_churn"]
RISK_COLUMNS = ["risk_score", "risk_level"]
LIFECYCLE_COLUMNS = [
    "account_lifespan_months",
    "account_lifespan_category",
    "months_to_churn",
    "churn_category",
]
LOST_REVENUE_COLUMNS = [
    "months_since_churn",
    "estimated_mrr_churned",
    "estimated_arr_churned",
]
COHORT_COLUMNS = ["cohort_month", "cohort_number", "cohort_bucket", "cohort_age"]
ASSESSMENT_COLUMNS = [
    *RISK_COLUMNS,
    *LIFECYCLE_COLUMNS,
    *LOST_REVENUE_COLUMNS,
    *COHORT_COLUMNS,
]
ACCOUNT_VIEW_COLUMNS = [
    *IDENTITY_COLUMNS,
    *REVENUE_COLUMNS,
    *BEHAVIOUR_COLUMNS,
    *CHURN_COLUMNS,
    "total_refund_amount_usd",
    *ASSESSMENT_COLUMNS,
]
SUBSCRIPTION_VIEW_COLUMNS = [
    *IDENTITY_COLUMNS,
    *SUBSCRIPTION_COLUMNS,
    *BEHAVIOUR_COLUMNS,
    *CHURN_COLUMNS,
    *ASSESSMENT_COLUMNS,
]


def is_churned() -> Column:
    """Return whether `churn_date` is set (never null). Reactivated accounts remain churned."""
    return F.col("churn_date").isNotNull()


def aggregate_account_revenue(subscriptions: DataFrame) -> DataFrame:
    """Aggregate all-time revenue totals per account, including ended and trial subscriptions."""
    return subscriptions.groupBy("account_id").agg(
        F.count("*").alias("total_subscriptions"),
        F.sum("mrr_amount").alias("total_mrr_amount"),
        F.sum("arr_amount").alias("total_arr_amount"),
        F.min("start_date").alias("first_subscription_start_date"),
        F.max("end_date").alias("last_subscription_end_date"),
    )


def _is_early_use() -> Column:
    return scoring.is_early_use(F.col("first_use_date"), F.col("signup_date"))


def _get_first_feature_usage(clean: CleanLayer) -> DataFrame:
    """Return the first use per account and feature; uses outside the early window may be omitted.

    If the subscription-to-account mapping can be broadcast, signup dates are joined too so that
    late usage is filtered at the scan. Large tables would need a salted join for this, which
    costs more than it saves.
    """
    usage = prepare_first_usage(clean.usage, "feature_name")
    account_mapping = clean.subscriptions.select("subscription_id", "account_id")
    if not fits_broadcast(account_mapping):
        return aggregate_by_account(usage, FIRST_USE_MEASURES, account_mapping)
    usage_with_signup = map_usage_to_accounts(
        usage,
        FIRST_USE_MEASURES,
        account_mapping,
        clean.accounts.select("account_id", "signup_date"),
    )
    return aggregate_measures(
        usage_with_signup.filter(_is_early_use()).drop("signup_date"),
        FIRST_USE_MEASURES,
    )


def get_early_features(clean: CleanLayer) -> DataFrame:
    """Return the features each known account used by day 30, with their first-use dates."""
    signups = clean.accounts.select("account_id", "signup_date")
    return (
        _get_first_feature_usage(clean)
        .join(signups, "account_id")
        .filter(_is_early_use())
    )


def compute_support_metrics(tickets: DataFrame) -> DataFrame:
    """Compute per-account ticket counts and mean resolution time of closed tickets in whole days."""
    resolution_days = days_between("submitted_at", "closed_at")
    return tickets.groupBy("account_id").agg(
        F.count("*").alias("total_tickets"),
        F.count_if(scoring.is_high_priority(F.col("priority"))).alias(
            "high_priority_tickets"
        ),
        whole_mean(F.sum(resolution_days), F.count("closed_at")).alias(
            "avg_resolution_days"
        ),
    )


def compute_churn_event_status(events: DataFrame, as_of: date) -> DataFrame:
    """Compute the churn status for each churn event."""
    return events.select(
        "churn_event_id",
        "account_id",
        "churn_date",
        F.lit(1).alias("is_churned"),
        days_between("churn_date", as_of).alias("days_since_churn"),
        "reason_code",
        "refund_amount_usd",
    )


def compute_churn_status(events: DataFrame, as_of: date) -> DataFrame:
    """Aggregate churn events to one row per account. Columns may come from different events.

    `churn_date` is the latest date, `days_since_churn` counts from the earliest, and
    `reason_code` is the lexicographic maximum.
    """
    return events.groupBy("account_id").agg(
        F.max("churn_date").alias("churn_date"),
        F.lit(1).alias("is_churned"),
        days_between(F.min("churn_date"), as_of).alias("days_since_churn"),
        F.max("reason_code").alias("reason_code"),
        F.sum("refund_amount_usd").alias("total_refund_amount_usd"),
    )


def with_first_churn_date(accounts: DataFrame, clean: CleanLayer) -> DataFrame:
    """Add `first_churn_date`, the date of each account's earliest churn event."""
    first_churn_date = F.min("churn_date").alias("first_churn_date")
    return accounts.join(
        clean.churn_events.groupBy("account_id").agg(first_churn_date),
        "account_id",
        "left",
    )


def _join_account_metrics(
    accounts: DataFrame, metrics: DataFrame, zero_fill_columns: list[str]
) -> DataFrame:
    joined = accounts.join(metrics, "account_id", "left")
    return joined.withColumns({name: coalesce_zero(name) for name in zero_fill_columns})


def with_revenue(accounts: DataFrame, clean: CleanLayer) -> DataFrame:
    """Add the revenue metrics in `REVENUE_COLUMNS`."""
    return _join_account_metrics(
        accounts, aggregate_account_revenue(clean.subscriptions), REVENUE_TOTAL_COLUMNS
    )


def with_adoption(accounts: DataFrame, clean: CleanLayer) -> DataFrame:
    """Add counts of distinct features used by day 14 and day 30, and the derived adoption flags.

    Each account's `signup_date` is compared with an array of first-use dates, one per feature.
    """
    first_use_dates = F.collect_list("first_use_date").alias("first_uses")
    first_uses_by_account = (
        _get_first_feature_usage(clean).groupBy("account_id").agg(first_use_dates)
    )

    def count_features_within(days: int) -> Column:
        signup_date = F.col("signup_date")
        early_use_dates = F.filter(
            "first_uses", lambda day: scoring.is_early_use(day, signup_date, days)
        )
        return coalesce_zero(F.array_size(early_use_dates)).cast("bigint")

    window_days = (scoring.EARLY_USAGE_DAYS, scoring.ADOPTION_DAYS)
    accounts_with_counts = (
        accounts.join(first_uses_by_account, "account_id", "left")
        .withColumns(
            dict(zip(ADOPTION_COUNT_COLUMNS, map(count_features_within, window_days)))
        )
        .drop("first_uses")
    )
    feature_count_14d, feature_count_30d = (
        F.col(name) for name in ADOPTION_COUNT_COLUMNS
    )
    return accounts_with_counts.withColumns(
        {
            "features_used_in_first_14d": flag(feature_count_14d > 0),
            "features_used_in_first_30d": flag(feature_count_30d > 0),
            "active_user": flag(feature_count_30d >= scoring.ACTIVE_USER_FEATURES),
        }
    )


def with_support(accounts: DataFrame, clean: CleanLayer) -> DataFrame:
    """Add the support metrics in `SUPPORT_COLUMNS`."""
    return _join_account_metrics(
        accounts, compute_support_metrics(clean.tickets), SUPPORT_COLUMNS
    )


def with_churn(accounts: DataFrame, clean: CleanLayer, as_of: date) -> DataFrame:
    """Add the churn status. For accounts with no churn event, `is_churned` is null rather than 0."""
    status = compute_churn_status(clean.churn_events, as_of)
    return _join_account_metrics(
        accounts, status, ["days_since_churn", "total_refund_amount_usd"]
    )


def with_risk(df: DataFrame, has_early_usage: Column, rule: RiskRule) -> DataFrame:
    """Add the three risk signals and `RISK_COLUMNS`. Requires the ticket count columns."""
    signals = scoring.risk_signals(
        has_early_usage, F.col("high_priority_tickets"), F.col("total_tickets"), rule
    )
    scored = df.withColumns(
        {**signals, "risk_score": scoring.risk_score(signals, rule)}
    )
    return scored.withColumn("risk_level", scoring.risk_level(F.col("risk_score")))


def with_lifecycle(df: DataFrame, as_of: date) -> DataFrame:
    """Add `LIFECYCLE_COLUMNS` and `COHORT_COLUMNS`. Requires `signup_date` and `churn_date`."""
    months_to_churn = F.col("months_to_churn")
    months_since_signup = F.col("cohort_number")
    lifespan = F.coalesce(months_to_churn, months_since_signup)
    return df.withColumns(
        {
            "months_to_churn": months_crossed("signup_date", "churn_date"),
            "cohort_number": months_crossed("signup_date", as_of),
            "cohort_month": F.trunc("signup_date", "month"),
        }
    ).withColumns(
        {
            "account_lifespan_months": lifespan,
            "account_lifespan_category": scoring.lifespan_category(lifespan),
            "churn_category": scoring.churn_category(months_to_churn),
            "cohort_bucket": scoring.cohort_bucket(months_since_signup),
            "cohort_age": months_to_churn,
        }
    )


def with_lost_revenue(
    df: DataFrame, mrr_column: str, arr_column: str, as_of: date
) -> DataFrame:
    """Add `LOST_REVENUE_COLUMNS`, multiplying each amount by the months since churn.

    The annual amount is not divided by 12, so `estimated_arr_churned` is about twelve times the
    actual lost revenue. Reports show the unmultiplied lost ARR alongside it.
    """
    months_since_churn = to_month_index(as_of) - to_month_index("churn_date")

    def estimate_loss(amount_column: str) -> Column:
        return F.when(
            is_churned(), F.col(amount_column) * months_since_churn
        ).otherwise(0)

    return df.withColumns(
        dict(
            zip(
                LOST_REVENUE_COLUMNS,
                (
                    months_since_churn,
                    estimate_loss(mrr_column),
                    estimate_loss(arr_column),
                ),
            )
        )
    )


def build_account_lifecycles(
    clean: CleanLayer, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return accounts with churn status, lifecycle stage and cohort."""
    return with_lifecycle(
        with_churn(clean.accounts, clean, settings.as_of), settings.as_of
    )


def build_account_outcomes(
    clean: CleanLayer, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extend `build_account_lifecycles` with each account's total and lost revenue."""
    accounts = with_revenue(build_account_lifecycles(clean, settings), clean)
    return with_lost_revenue(
        accounts, "total_mrr_amount", "total_arr_amount", settings.as_of
    )


def _with_behaviour_metrics(
    accounts: DataFrame, clean: CleanLayer, rule: RiskRule
) -> DataFrame:
    account_metrics = with_support(with_adoption(accounts, clean), clean)
    return with_risk(account_metrics, F.col("feature_usage_first_30d") > 0, rule)


def customer_360_account(clean: CleanLayer, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the Customer 360 view with one row per account."""
    outcomes = build_account_outcomes(clean, settings)
    return _with_behaviour_metrics(outcomes, clean, settings.risk).select(
        *ACCOUNT_VIEW_COLUMNS
    )


def customer_360_subscription(
    clean: CleanLayer,
    settings: Settings = DEFAULTS,
    account_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the Customer 360 view with one row per account, subscription and account churn event.

    Amounts are repeated for every event, so use the account view for revenue totals.
    `account_columns` lists extra columns to append from the clean accounts table.
    """
    as_of = settings.as_of
    events = compute_churn_event_status(clean.churn_events, as_of)
    joined = join_child_tables(
        _with_behaviour_metrics(
            clean.accounts.select(*IDENTITY_COLUMNS, *account_columns),
            clean,
            settings.risk,
        ),
        "account_id",
        (
            clean.subscriptions.select("account_id", *SUBSCRIPTION_COLUMNS),
            "subscription_id",
        ),
        (events, "churn_event_id"),
    ).withColumn("days_since_churn", coalesce_zero("days_since_churn"))
    return with_lost_revenue(
        with_lifecycle(joined, as_of), "mrr_amount", "arr_amount", as_of
    ).select(*SUBSCRIPTION_VIEW_COLUMNS, *account_columns)
