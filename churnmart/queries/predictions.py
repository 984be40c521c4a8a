"""Machine learning queries. Predictive models hold out the last six months for evaluation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from churnmart.config import DEFAULTS, Settings, month_end, month_index
from churnmart.models import (
    forecast,
    propensity,
    reasons,
    risk_weights,
    segments,
    topics,
)
from churnmart.queries.inputs import read_clean, open_store

HOLDOUT_MONTHS = 6
SEGMENT_PROFILES_TABLE = "usage_segment_profiles"


def _get_holdout_cutoff(settings: Settings) -> date:
    return month_end(month_index(settings.as_of) - HOLDOUT_MONTHS)


def risk_weight_refit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the three risk signal weights on observed churn and compare with the assigned points."""
    return risk_weights.refit_risk_weights(read_clean(spark, data_dir), settings)


def churn_propensity_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Fit and save the churn model, then score the accounts that were customers at the cutoff."""
    clean = read_clean(spark, data_dir)
    cutoff = _get_holdout_cutoff(settings)
    model = propensity.fit_propensity(clean, cutoff)
    open_store(spark, output).save_model(propensity.MODEL_NAME, model)
    return propensity.score_propensity(model, clean, cutoff)


def account_usage_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster accounts into five segments by feature usage mix and write the segment profiles."""
    accounts, profiles = segments.segment_accounts(read_clean(spark, data_dir))
    open_store(spark, output).replace(SEGMENT_PROFILES_TABLE, profiles)
    return accounts


def churn_reason_from_feedback(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Fit and save the reason model, then classify holdout and unknown-reason events."""
    events = read_clean(spark, data_dir).churn_events
    holdout_start = _get_holdout_cutoff(settings) + timedelta(days=1)
    model = reasons.fit_reason_model(events, holdout_start)
    model.save(open_store(spark, output))
    return reasons.predict_reasons(model, events, holdout_start)


def mrr_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast MRR per tier for the six months after the cutoff and compare with actuals."""
    subscriptions = read_clean(spark, data_dir).subscriptions
    return forecast.forecast_mrr(
        subscriptions, _get_holdout_cutoff(settings), HOLDOUT_MONTHS
    )


def churn_feedback_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring topics from the feedback of early and late churners."""
    return topics.feedback_topics(read_clean(spark, data_dir))
