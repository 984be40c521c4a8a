"""A naive Bayes classifier that predicts the churn reason from customer feedback.

The model is a table of counts with one row per vocabulary word, so scoring is a join.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.functions.dates import to_date_column
from churnmart.functions.numbers import flag, coalesce_zero
from churnmart.functions.text import has_feedback, words
from churnmart.operators.joins import lookup_join_by_row_count
from churnmart.runtime import checkpoint
from churnmart.sources.store import TableStore

KNOWN_REASONS = ["pricing", "support", "features", "budget", "competitor"]
SMOOTHING = 0.5

# Words are far from independent, so log-likelihoods are calibrated by the best of these factors.
SHARPNESS_GRID = [step / 10 for step in range(2, 31)]

MODEL_TABLES = ["churn_reason_words", "churn_reason_totals"]


class ReasonModel(NamedTuple):
    """The count tables of a fitted naive Bayes model.

    `words` holds each word's `mentions` by reason. `totals` is a single row with `events` and
    `all_mentions` by reason, the `vocabulary` size, and the `sharpness` calibration factor.
    """

    words: DataFrame
    totals: DataFrame

    def save(self, store: TableStore) -> None:
        store.replace_all(MODEL_TABLES, dict(zip(MODEL_TABLES, self)).get)

    @classmethod
    def load(cls, store: TableStore) -> ReasonModel:
        return cls(*store.read_all(MODEL_TABLES).values())


def fit_reason_model(events: DataFrame, cutoff: date) -> ReasonModel:
    """Fit the model using only events before `cutoff` that have feedback and a known reason."""
    label = F.array_position(F.lit(KNOWN_REASONS), F.col("reason_code")) - 1
    examples = checkpoint(
        _with_words(events)
        .filter(_is_training_example(cutoff))
        .select("churn_event_id", label.alias("label"), "words")
    )
    reason_counts = F.array(
        *(F.count_if(F.col("label") == n) for n in range(len(KNOWN_REASONS)))
    )
    mentions = examples.select("label", F.explode("words").alias("word"))
    counts = checkpoint(mentions.groupBy("word").agg(reason_counts.alias("mentions")))
    totals = counts.agg(
        _sum_by_reason("mentions").alias("all_mentions"),
        F.count("*").alias("vocabulary"),
    )
    totals = checkpoint(
        totals.withColumn("events", examples.agg(reason_counts).scalar())
    )

    # Use leave-one-out scoring to estimate performance on unseen texts.
    scored = _with_log_likelihoods(
        examples, ReasonModel(counts, totals), own_label=F.col("label")
    )
    losses = (
        scored.withColumn("sharpness", F.explode(F.lit(SHARPNESS_GRID)))
        .transform(_with_probabilities)
        .groupBy("sharpness")
        .agg(F.round(-F.avg(F.log(F.get("chances", "label") + 1e-9)), 9).alias("loss"))
    )
    best_sharpness = losses.agg(
        F.min(F.struct("loss", "sharpness"))["sharpness"]
    ).scalar()
    return ReasonModel(
        counts, checkpoint(totals.withColumn("sharpness", best_sharpness))
    )


def predict_reasons(model: ReasonModel, events: DataFrame, cutoff: date) -> DataFrame:
    """Predict the reason for every event with feedback that is not in the training set.

    Events with a known reason form the holdout set for evaluation. A reason with no training
    examples is never predicted, and the prediction is null if the training set was empty.
    """
    unseen = (
        _with_words(events)
        .filter(~_is_training_example(cutoff))
        .select(
            "churn_event_id",
            "reason_code",
            _has_known_reason().alias("is_holdout"),
            "words",
        )
    )
    confidence = F.array_max("chances")
    best_position = F.array_position("chances", confidence).cast("int")
    reason = F.when(
        confidence.isNotNull(), F.element_at(F.lit(KNOWN_REASONS), best_position)
    )
    return _with_probabilities(
        _with_log_likelihoods(unseen, model, own_label=F.lit(None))
    ).select(
        *unseen.columns[:-1],
        reason.alias("predicted_reason"),
        confidence.alias("confidence"),
    )


def _has_known_reason() -> Column:
    return F.coalesce(F.col("reason_code").isin(KNOWN_REASONS), F.lit(False))


def _is_training_example(cutoff: date) -> Column:
    return _has_known_reason() & (F.col("churn_date") < to_date_column(cutoff))


def _with_words(events: DataFrame) -> DataFrame:
    # Upper-casing normalises spellings such as "ß" and "SS" to one form; lower-casing does not.
    tokens = F.array_distinct(
        F.transform(words("feedback_text"), lambda word: F.upper(word))
    )
    return events.filter(has_feedback("feedback_text")).withColumn("words", tokens)


def _sum_by_reason(array_col: str) -> Column:
    return F.array(
        *(coalesce_zero(F.sum(F.col(array_col)[n])) for n in range(len(KNOWN_REASONS)))
    )


def _with_log_likelihoods(
    texts: DataFrame, model: ReasonModel, own_label: Column
) -> DataFrame:
    """Add the model totals and `evidence`, the per-reason log-likelihood of in-vocabulary words."""

    def log_likelihood(mentions: Column, reason: Column) -> Column:
        adjusted_count = mentions - flag(reason == own_label)
        total = F.get("all_mentions", reason) + SMOOTHING * F.col("vocabulary")
        # Decimal sums are order-independent, so identical texts get identical scores.
        return F.log((adjusted_count + SMOOTHING) / total).cast("decimal(12,9)")

    totals = F.inline(F.array("totals"))
    group_cols = texts.drop("words").columns
    totals_struct = model.totals.select(F.struct("*")).scalar()
    mentions = texts.select(*group_cols, F.explode_outer("words").alias("word"))
    return (
        lookup_join_by_row_count(mentions, model.words, ["word"], ["churn_event_id"])
        .withColumn("totals", totals_struct)
        .select("*", totals)
        .withColumn("evidence", F.transform("mentions", log_likelihood))
        .groupBy(*group_cols)
        .agg(
            _sum_by_reason("evidence").alias("evidence"),
            F.count("mentions").alias("known_words"),
        )
        .withColumn("totals", totals_struct)
        .select("*", totals)
    )


def _with_probabilities(rows: DataFrame) -> DataFrame:
    """Add the softmax probability of each reason; null for reasons with no training examples."""
    scale = F.col("sharpness") / F.sqrt(F.greatest("known_words", F.lit(1)))
    logits = F.zip_with(
        "events", "evidence", lambda n, log_lik: F.log(n) + scale * log_lik
    )
    total = F.aggregate("odds", F.lit(0.0), lambda acc, odds: acc + coalesce_zero(odds))
    return (
        rows.withColumn("odds", logits)
        .withColumn(
            "odds", F.transform("odds", lambda x: F.exp(x - F.array_max("odds")))
        )
        .withColumn("chances", F.transform("odds", lambda odds: odds / total))
    )
