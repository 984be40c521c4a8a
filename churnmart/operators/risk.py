"""Rule-based churn risk: current scores, prioritized at-risk accounts and backtests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnmart.config import DEFAULTS, Settings, month_end
from churnmart.functions import scoring
from churnmart.functions.dates import to_date_column, days_between
from churnmart.functions.numbers import coalesce_zero, safe_divide
from churnmart.operators.cleaning import CleanLayer
from churnmart.operators.customer360 import (
    RISK_COLUMNS,
    with_first_churn_date,
    with_risk,
    with_support,
)
from churnmart.operators.ranking import top_n_per_group
from churnmart.operators.usage import (
    FIRST_USE_MEASURES,
    aggregate_by_account,
    prepare_first_usage,
    aggregate_measures,
)

BACKTEST_HORIZON_DAYS = 90


def account_risk(clean: CleanLayer, settings: Settings = DEFAULTS) -> DataFrame:
    """Return accounts with their risk signals, score and level.

    The score only needs to know whether there was any early use, so usage is aggregated to one
    date per subscription, which is much less data than the Customer 360 view needs.
    """
    first_use = aggregate_by_account(
        prepare_first_usage(clean.usage), FIRST_USE_MEASURES, clean.subscriptions
    )
    accounts = with_support(clean.accounts.join(first_use, "account_id", "left"), clean)
    has_early_use = scoring.is_early_use(F.col("first_use_date"), F.col("signup_date"))
    return with_risk(accounts, has_early_use, settings.risk)


def get_top_accounts_at_risk(
    clean: CleanLayer, settings: Settings = DEFAULTS, limit_per_tier: int = 100
) -> DataFrame:
    """Return each tier's top never-churned accounts with open subscriptions, by risk then MRR."""
    open_mrr = (
        clean.subscriptions.filter(F.col("end_date").isNull())
        .groupBy("account_id")
        .agg(coalesce_zero(F.sum("mrr_amount")).alias("open_mrr"))
    )
    active_accounts = (
        with_first_churn_date(account_risk(clean, settings), clean)
        .filter(F.col("first_churn_date").isNull())
        .join(open_mrr, "account_id")
    )
    order_cols = [F.desc("risk_score"), F.desc("open_mrr"), "account_id"]
    return top_n_per_group(
        active_accounts,
        ["account_plan_tier"],
        order_cols,
        limit_per_tier,
        "priority_rank",
    ).select(
        "account_id", "account_plan_tier", "priority_rank", *RISK_COLUMNS, "open_mrr"
    )


def get_backtest_cutoffs(settings: Settings) -> list[date]:
    """Return the calendar's quarter ends whose backtest horizon has elapsed by the as-of date."""
    months = range(settings.calendar.first_month, settings.calendar.last_month + 1)
    latest_cutoff = settings.as_of - timedelta(days=BACKTEST_HORIZON_DAYS)
    return [
        day
        for day in map(month_end, months)
        if day.month % 3 == 0 and day <= latest_cutoff
    ]


def backtest_risk_scores(
    clean: CleanLayer,
    settings: Settings = DEFAULTS,
    cutoffs: Sequence[date] | None = None,
) -> DataFrame:
    """Compute point-in-time risk scores at each cutoff and measure churn within the horizon.

    Each table is read once for all cutoffs, and accounts are exploded by cutoff after the joins.
    """
    cutoff_dates = [
        to_date_column(day) for day in cutoffs or get_backtest_cutoffs(settings)
    ]
    if not cutoff_dates:
        raise ValueError(
            "no quarter end of the calendar lies far enough before the as-of date"
        )
    is_urgent = scoring.is_high_priority(F.col("priority"))
    count_structs = [
        F.struct(
            F.count_if(submitted_by_cutoff).alias("total_tickets"),
            F.count_if(submitted_by_cutoff & F.col("is_urgent")).alias(
                "high_priority_tickets"
            ),
        )
        for submitted_by_cutoff in (
            F.col("submitted_at") <= day for day in cutoff_dates
        )
    ]
    ticket_counts = (
        clean.tickets.withColumn("is_urgent", is_urgent)
        .groupBy("account_id")
        .agg(F.array(*count_structs).alias("tickets_by_cutoff"))
    )
    cutoff = F.col("cutoff_date")
    days_to_churn = days_between(cutoff, "first_churn_date")
    snapshots = (
        with_first_churn_date(clean.accounts, clean)
        .join(_get_early_use_known_date(clean), "account_id", "left")
        .join(ticket_counts, "account_id", "left")
        .select(
            "*", F.posexplode(F.array(*cutoff_dates)).alias("position", "cutoff_date")
        )
        .filter(days_between("signup_date", cutoff) >= scoring.ADOPTION_DAYS)
        .filter(days_to_churn.isNull() | (days_to_churn > 0))
        .withColumn("tickets", F.col("tickets_by_cutoff")[F.col("position")])
        .select("*", "tickets.*")
    )
    cutoff_window = Window.partitionBy(cutoff)
    base_rate = safe_divide(
        F.sum("churned_accounts").over(cutoff_window),
        F.sum("accounts").over(cutoff_window),
    )
    return (
        with_risk(snapshots, F.col("known_from") <= cutoff, settings.risk)
        .groupBy(cutoff, "risk_level")
        .agg(
            F.count("*").alias("accounts"),
            F.count_if(days_to_churn <= BACKTEST_HORIZON_DAYS).alias(
                "churned_accounts"
            ),
        )
        .withColumn("churn_rate", safe_divide("churned_accounts", "accounts"))
        .withColumn("lift", safe_divide("churn_rate", base_rate))
    )


def _get_early_use_known_date(clean: CleanLayer) -> DataFrame:
    """Return the first date by which each account had early use on a started subscription."""
    return (
        aggregate_measures(prepare_first_usage(clean.usage), FIRST_USE_MEASURES)
        .join(clean.subscriptions, "subscription_id")
        .groupBy("account_id", "first_use_date")
        .agg(F.min("start_date").alias("start_date"))
        .join(clean.accounts.select("account_id", "signup_date"), "account_id")
        .filter(scoring.is_early_use(F.col("first_use_date"), F.col("signup_date")))
        .groupBy("account_id")
        .agg(F.min(F.greatest("first_use_date", "start_date")).alias("known_from"))
    )
