"""Account retention: cohort curves, survival curves and churn forecasts by health score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnmart.config import DEFAULTS, Settings
from churnmart.functions.dates import (
    to_date_column,
    to_month_index,
    month_sequence,
    months_crossed,
)
from churnmart.functions.numbers import coalesce_zero, safe_divide
from churnmart.functions.scoring import HEALTH_SCORES, HEALTH_WITHOUT_TICKETS
from churnmart.operators.cleaning import CleanLayer
from churnmart.operators.customer360 import with_first_churn_date
from churnmart.operators.facts import build_month_map, aggregate_monthly_support


def compute_cohort_retention(accounts: DataFrame) -> DataFrame:
    """Compute the retention rate of each monthly cohort at every age it has reached.

    `accounts` must have the cohort columns of the Customer 360 view. Accounts are pre-aggregated
    by cohort and age, so later steps process one row per pair of months.
    """
    churn_age = F.col("cohort_age")
    current_age = F.col("cohort_number")
    # Accounts that have not churned by the cohort's current age go into the next age bucket.
    age_bucket = F.when(churn_age < 0, 0).otherwise(F.least(churn_age, current_age + 1))
    cumulative_churned = F.sum(F.try_element_at("losses", "age_months")).over(
        Window.partitionBy("cohort_month", current_age).orderBy("age_months")
    )
    return (
        accounts.filter(current_age >= 0)
        .groupBy("cohort_month", current_age, age_bucket.alias("age"))
        .agg(F.count("*").alias("accounts"))
        .groupBy("cohort_month", current_age)
        .agg(
            F.sum("accounts").alias("cohort_accounts"),
            F.map_from_entries(F.collect_list(F.struct("age", "accounts"))).alias(
                "losses"
            ),
        )
        .withColumn("age_months", F.explode(month_sequence(0, current_age)))
        .select(
            "cohort_month",
            "age_months",
            "cohort_accounts",
            (F.col("cohort_accounts") - coalesce_zero(cumulative_churned)).alias(
                "retained_accounts"
            ),
        )
        .withColumn(
            "retention_rate", safe_divide("retained_accounts", "cohort_accounts")
        )
    )


def estimate_survival_curves(
    clean: CleanLayer,
    settings: Settings = DEFAULTS,
    group_col: str = "account_plan_tier",
) -> DataFrame:
    """Estimate Kaplan-Meier curves for months to first churn, censored at the as-of date."""
    as_of = to_date_column(settings.as_of)
    observation_end = F.least("first_churn_date", as_of)
    duration = F.greatest(months_crossed("signup_date", observation_end), F.lit(0))
    churned_count = F.count_if(F.col("first_churn_date") <= as_of)
    group_window = Window.partitionBy(group_col)
    exit_count = F.col("churned") + F.col("censored")
    return (
        with_first_churn_date(
            clean.accounts.filter(F.col("signup_date") <= as_of), clean
        )
        .groupBy(group_col, duration.alias("duration_months"))
        .agg(
            churned_count.alias("churned"),
            (F.count("*") - churned_count).alias("censored"),
        )
        .select(
            group_col,
            "duration_months",
            F.sum(exit_count)
            .over(group_window.orderBy(F.desc("duration_months")))
            .alias("at_risk"),
            "churned",
            "censored",
        )
        .withColumn(
            "survival",
            F.product(1 - safe_divide("churned", "at_risk")).over(
                group_window.orderBy("duration_months")
            ),
        )
    )


def count_health_transitions(
    clean: CleanLayer, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count monthly transitions from each health score to each `next_score` (null for churn).

    An account contributes transitions from its signup month until the month of its first churn.
    """
    monthly_support = aggregate_monthly_support(clean.tickets, settings.calendar)
    month = F.col("month_index")
    churn_month = F.col("churn_month")
    active_months = month_sequence(
        F.greatest(to_month_index("signup_date"), F.lit(settings.calendar.first_month)),
        F.least(churn_month, F.lit(settings.current_month)) - 1,
    )

    def get_health_score(month: Column) -> Column:
        return F.coalesce(
            F.try_element_at("scores", month), F.lit(HEALTH_WITHOUT_TICKETS)
        )

    return (
        with_first_churn_date(
            clean.accounts.filter(F.col("signup_date").isNotNull()), clean
        )
        .join(
            build_month_map(monthly_support, F.col("health_score"), "scores"),
            "account_id",
            "left",
        )
        .withColumn("churn_month", to_month_index("first_churn_date"))
        .withColumn("month_index", F.explode(active_months))
        .groupBy(
            get_health_score(month).alias("health_score"),
            F.when(
                ~churn_month.eqNullSafe(month + 1), get_health_score(month + 1)
            ).alias("next_score"),
        )
        .agg(F.count("*").alias("moves"))
    )


def forecast_churn_probability(
    transitions: DataFrame, max_horizon_months: int = 24
) -> DataFrame:
    """Forecast cumulative churn probability per health score and horizon with a Markov chain.

    `transitions` is the output of `count_health_transitions`. The probability of churn within n
    months is that of immediate churn, plus each other transition's probability times its target's
    churn probability within n - 1 months. A score with no outgoing transitions is absorbing.
    """
    source_score = F.col("health_score")
    target_score = F.col("next_score")

    def transition_probability(condition: Column) -> Column:
        return coalesce_zero(
            safe_divide(F.sum(F.when(condition, F.col("moves"))), F.sum("moves"))
        )

    states = transitions.groupBy(source_score).agg(
        F.sum("moves").alias("observed_moves"),
        transition_probability(target_score.isNull()).alias("to_churn"),
        F.map_from_arrays(
            F.lit(list(HEALTH_SCORES)),
            F.array(
                *(transition_probability(target_score == s) for s in HEALTH_SCORES)
            ),
        ).alias("to_score"),
        F.lit(0.0).alias("churn_probability"),
    )

    def advance_chain(chain: Column, _month: Column) -> Column:
        def update_state(state: Column) -> Column:
            def add_transition(acc: Column, next_state: Column) -> Column:
                return (
                    acc
                    + state["to_score"][next_state["health_score"]]
                    * next_state["churn_probability"]
                )

            probability = F.aggregate(chain, state["to_churn"], add_transition)
            return state.withField(
                "churn_probability", F.least(probability, F.lit(1.0))
            )

        return F.transform(chain, update_state)

    return (
        states.agg(F.collect_list(F.struct("*")).alias("chain"))
        .withColumn("horizon_months", F.explode(month_sequence(1, max_horizon_months)))
        .select(
            "horizon_months",
            F.inline(
                F.aggregate(
                    month_sequence(1, F.col("horizon_months")), "chain", advance_chain
                )
            ),
        )
        .select(source_score, "horizon_months", "observed_moves", "churn_probability")
    )
