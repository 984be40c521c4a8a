"""A behavioural model that predicts which current accounts will churn in the next six months.

The model trains on a snapshot taken one horizon before the cutoff, whose labels were known by the
cutoff, and scores the snapshot at the cutoff. No later data leaks into either snapshot's features.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.functions import scoring
from churnmart.functions.dates import to_date_column, days_between
from churnmart.functions.numbers import flag, coalesce_zero, safe_divide
from churnmart.operators.cleaning import CleanLayer
from churnmart.operators.customer360 import with_first_churn_date
from churnmart.operators.usage import aggregate_by_account
from churnmart.runtime import checkpoint

MODEL_NAME = "churn_propensity"
HORIZON_MONTHS = 6
RECENT_DAYS = (30, 90, 180)
NEUTRAL_SATISFACTION = 3
REGULARISATION = 0.01


def _usage_as_of(
    as_of: Column, usage: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    usage_date = F.col("usage_date")
    counts = {
        "uses": F.lit(1),
        "failed_uses": flag(F.col("error_count") > 0),
        **{
            f"uses_{days}d": flag(days_between(usage_date, as_of) < days)
            for days in RECENT_DAYS
        },
    }
    usage_events = usage.filter(usage_date <= as_of).select(
        "subscription_id",
        usage_date.alias("first_use"),
        usage_date.alias("last_use"),
        *(count.alias(name) for name, count in counts.items()),
    )
    measures = {"first_use": F.min, "last_use": F.max, **dict.fromkeys(counts, F.sum)}
    return aggregate_by_account(usage_events, measures, subscriptions)


def _tickets_as_of(as_of: Column, tickets: DataFrame) -> DataFrame:
    is_closed = F.to_date("closed_at") <= as_of
    score = F.col("satisfaction_score")
    return (
        tickets.filter(F.col("submitted_at") <= as_of)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("tickets"),
            F.count_if(days_between("submitted_at", as_of) < 90).alias("tickets_90d"),
            F.count_if(scoring.is_high_priority(F.col("priority"))).alias(
                "urgent_tickets"
            ),
            F.count_if(is_closed & F.col("escalation_flag")).alias("escalations"),
            F.avg(F.when(is_closed & score.between(1, 5), score)).alias("satisfaction"),
        )
    )


def _build_features(as_of: Column) -> dict[str, Column]:
    log_inputs = {
        "tenure_days": days_between("signup_date", as_of),
        "idle_days": days_between(F.coalesce("last_use", "signup_date"), as_of),
    }
    count_cols = [
        "seats",
        "terms",
        "running_terms",
        "uses",
        *(f"uses_{d}d" for d in RECENT_DAYS),
    ]
    count_cols += ["tickets", "tickets_90d", "urgent_tickets", "escalations"]
    log_inputs |= {name: F.col(name) for name in count_cols}
    return {
        **{
            name: F.log1p(F.greatest(value, F.lit(0)))
            for name, value in log_inputs.items()
        },
        "used_early": flag(
            scoring.is_early_use(F.col("first_use"), F.col("signup_date"))
        ),
        "failure_rate": coalesce_zero(safe_divide("failed_uses", "uses")),
        "satisfaction": coalesce_zero(F.col("satisfaction") - NEUTRAL_SATISFACTION),
        "began_as_trial": flag(F.col("is_trial")),
    }


def snapshot(clean: CleanLayer, as_of: Column) -> DataFrame:
    """Return the ID, first churn date and features, in that order, of each customer on `as_of`."""
    started_subscriptions = clean.subscriptions.filter(F.col("start_date") <= as_of)
    term_counts = started_subscriptions.groupBy("account_id").agg(
        F.count("*").alias("terms"),
        (F.count("*") - F.count_if(F.col("end_date") <= as_of)).alias("running_terms"),
    )
    churn_date = F.col("first_churn_date")
    return (
        with_first_churn_date(
            clean.accounts.filter(F.col("signup_date") <= as_of), clean
        )
        .filter(churn_date.isNull() | (churn_date > as_of))
        .join(term_counts, "account_id", "left")
        .join(
            _usage_as_of(as_of, clean.usage, started_subscriptions),
            "account_id",
            "left",
        )
        .join(_tickets_as_of(as_of, clean.tickets), "account_id", "left")
        .select(
            "account_id",
            churn_date,
            *(value.alias(name) for name, value in _build_features(as_of).items()),
        )
    )


def fit_propensity(clean: CleanLayer, cutoff: date) -> PipelineModel:
    """Fit a logistic regression on the data available at the cutoff."""
    as_of = to_date_column(cutoff)
    train_df = snapshot(
        clean, F.date_sub(F.add_months(F.date_add(as_of, 1), -HORIZON_MONTHS), 1)
    )
    feature_cols = train_df.columns[2:]
    examples = train_df.select(
        flag(F.col("first_churn_date") <= as_of).alias("label"), *feature_cols
    )
    # Add one all-zero example per class so that the fit is defined even with no historical data.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        "id", *[F.lit(0)] * len(feature_cols)
    )
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(regParam=REGULARISATION),
    ]
    return Pipeline(stages=stages).fit(checkpoint(examples.union(prior)))


def score_propensity(
    model: PipelineModel, clean: CleanLayer, cutoff: date
) -> DataFrame:
    """Return each customer's churn probability at the cutoff and outcome within the horizon."""
    as_of = to_date_column(cutoff)
    after_horizon = F.add_months(F.date_add(as_of, 1), HORIZON_MONTHS)
    return model.transform(snapshot(clean, as_of)).select(
        "account_id",
        vector_to_array(F.col("probability"))[1].alias("churn_probability"),
        flag(F.col("first_churn_date") < after_horizon).alias("churned_later"),
    )
