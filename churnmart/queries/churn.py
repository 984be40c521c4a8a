"""Churn reporting queries: rates, timing, reasons and revenue impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnmart.config import DEFAULTS, Settings
from churnmart.operators import feedback, reports, retention, risk
from churnmart.operators.customer360 import (
    build_account_lifecycles,
    build_account_outcomes,
    with_churn,
)
from churnmart.queries.inputs import read_clean


def churn_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the churn KPIs: churn rate, retention rate and lost ARR."""
    return reports.churn_kpis(
        build_account_outcomes(read_clean(spark, data_dir), settings)
    )


def churn_by_plan_tier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the churn KPIs for each account plan tier."""
    accounts = build_account_outcomes(read_clean(spark, data_dir), settings)
    return reports.churn_kpis(accounts, "account_plan_tier")


def churn_segment_cube(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate churn and lost ARR for every combination of the dashboard's account filters."""
    return reports.build_churn_segment_cube(
        build_account_outcomes(read_clean(spark, data_dir), settings)
    )


def churn_reasons_by_stage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank churn reasons within the early and late churn stages."""
    return reports.rank_churn_reasons_by_stage(
        build_account_lifecycles(read_clean(spark, data_dir), settings)
    )


def churn_feedback_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent feedback terms for each churn reason."""
    return feedback.extract_top_feedback_terms(read_clean(spark, data_dir).churn_events)


def cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the retention rate by signup cohort and cohort age."""
    return retention.compute_cohort_retention(
        build_account_lifecycles(read_clean(spark, data_dir), settings)
    )


def cohort_revenue_concentration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the concentration of lost ARR by cohort age band."""
    accounts = build_account_outcomes(read_clean(spark, data_dir), settings)
    return reports.compute_cohort_revenue_concentration(accounts)


def churn_survival_curves(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate survival curves for time to first churn, by plan tier."""
    return retention.estimate_survival_curves(read_clean(spark, data_dir), settings)


def health_churn_outlook(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast the probability of churn within 1 to 24 months for each health score."""
    return retention.forecast_churn_probability(
        retention.count_health_transitions(read_clean(spark, data_dir), settings)
    )


def lost_arr_pareto(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank churned accounts by lost ARR within each tier, with the cumulative share of the loss."""
    return reports.compute_lost_arr_pareto(
        build_account_outcomes(read_clean(spark, data_dir), settings)
    )


def retention_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the ARR that each proposed retention initiative would recover."""
    return reports.estimate_retention_impact(
        build_account_outcomes(read_clean(spark, data_dir), settings)
    )


def combined_retention_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the ARR recovered by all initiatives combined, counting each account once."""
    accounts = build_account_outcomes(read_clean(spark, data_dir), settings)
    return reports.estimate_combined_retention_impact(accounts)


def acquisition_need_by_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate how higher retention cuts the acquisitions and spend needed to sustain revenue."""
    return reports.estimate_required_acquisitions(
        build_account_outcomes(read_clean(spark, data_dir), settings)
    )


def risk_model_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether the risk levels separate churned accounts from retained accounts."""
    clean = read_clean(spark, data_dir)
    accounts = with_churn(risk.account_risk(clean, settings), clean, settings.as_of)
    return reports.compute_churn_by_risk_level(accounts)


def risk_score_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest risk levels at past quarter ends against churn in the following 90 days."""
    return risk.backtest_risk_scores(read_clean(spark, data_dir), settings)


def top_accounts_at_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top 100 current accounts per tier, ranked by risk and value."""
    return risk.get_top_accounts_at_risk(read_clean(spark, data_dir), settings)
