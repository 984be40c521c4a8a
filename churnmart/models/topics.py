"""Extract recurring pain points from churn feedback without using the reason codes.

Customers often raise several points at once, so topics are assigned per sentence. A sentence tends
to start with its subject and end with the complaint, so its topic is its last collocation: a pair
of words that are strongly associated across all feedback. The topic count and vocabulary size are
unbounded, and no stop word list ties the method to a language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.functions.dates import months_crossed
from churnmart.functions.numbers import safe_divide
from churnmart.functions.scoring import binary_churn_stage
from churnmart.functions.text import has_feedback, words
from churnmart.operators.cleaning import CleanLayer
from churnmart.operators.joins import (
    lookup_join_by_row_count,
    join_null_safe,
    lookup_join,
)
from churnmart.operators.ranking import with_running_totals
from churnmart.runtime import checkpoint

SENTENCE_END_PATTERN = r"[.!?;/\n。！？\p{So}]+|:-?[()]"

# Two words form a collocation if they occur within COOCCURRENCE_WINDOW positions of each other in
# at least MIN_SENTENCES sentences, with a Dice coefficient of at least MIN_COHESION.
COOCCURRENCE_WINDOW = 4
MIN_SENTENCES = 3
MIN_COHESION = 0.3

# A word or pair is typical of a topic if at least this share of the topic's sentences contain it.
TOP_TERM_MIN_SHARE = 0.8

# Boilerplate threshold: greetings and sign-offs accompany complaints but rarely appear alone.
MIN_STANDALONE_SHARE = 0.02

PAIN_POINT = "pain_point"
BOILERPLATE = "boilerplate"
UNASSIGNED = "unassigned"


def feedback_topics(clean: CleanLayer) -> DataFrame:
    """Return one row per churn stage (early or late) and topic mentioned in its feedback.

    `kind` distinguishes pain points, boilerplate and the single row for sentences without a topic.
    Topics are numbered from 1, pain points first and then by descending event count. `top_terms`
    and the stage's most frequent sentence describe the topic. `stage_share` is the share of the
    stage's events with feedback that mention it. `main_reason` is the most common reason code
    among those events; a low share means that the codes do not capture the topic.
    """
    feedback = checkpoint(_feedback_with_churn_stage(clean))
    sentences = checkpoint(
        feedback.withColumn(
            "sentence", F.explode(F.split("feedback_text", SENTENCE_END_PATTERN))
        )
        .withColumns({"sentence": F.trim("sentence"), "words": words("sentence")})
        .filter(F.size("words") > 0)
        .groupBy("churn_event_id", "stage", "reason_code", "words")
        .agg(F.min("sentence").alias("sentence"))
    )
    assignments = checkpoint(
        _assign_topics(checkpoint(sentences.groupBy("words").count()))
    )
    labelled = lookup_join_by_row_count(
        sentences, assignments.drop("count"), ["words"], ["churn_event_id"]
    )
    labelled = checkpoint(labelled)
    group_cols = ["stage", "pair"]
    examples = (
        labelled.groupBy(*group_cols, "sentence")
        .count()
        .groupBy(*group_cols)
        .agg(_weighted_mode("sentence").alias("example_sentence"))
    )
    # Safe to broadcast: two rows, one per stage.
    stage_totals = F.broadcast(
        feedback.groupBy("stage").agg(F.count("*").alias("stage_events"))
    )
    return (
        labelled.groupBy(*group_cols, "reason_code")
        .agg(F.count_distinct("churn_event_id").alias("count"))
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("events"),
            _weighted_mode("reason_code").alias("main_reason"),
            safe_divide(F.max("count"), F.sum("count")).alias("main_reason_share"),
        )
        .transform(join_null_safe, examples, group_cols, "inner")
        .transform(join_null_safe, _rank_topics(labelled), ["pair"], "inner")
        .join(_extract_top_terms(assignments), "pair", "left")
        .join(stage_totals, "stage")
        .select(
            "stage",
            F.col("topic").cast("int"),
            "kind",
            F.coalesce("top_terms", F.lit("(other)")).alias("top_terms"),
            "example_sentence",
            "events",
            safe_divide("events", "stage_events").alias("stage_share"),
            "main_reason",
            "main_reason_share",
        )
    )


def _feedback_with_churn_stage(clean: CleanLayer) -> DataFrame:
    signups = clean.accounts.select("account_id", "signup_date").dropna()
    events = clean.churn_events.filter(has_feedback("feedback_text"))
    return lookup_join(
        events, signups, ["account_id"], ["churn_event_id"], "inner"
    ).select(
        "churn_event_id",
        binary_churn_stage(months_crossed("signup_date", "churn_date")).alias("stage"),
        "reason_code",
        "feedback_text",
    )


def _weighted_mode(value_col: str) -> Column:
    """Aggregate to the value with the highest `count`, breaking ties by the smallest value."""
    return F.min(F.struct(-F.col("count"), value_col))[value_col]


def _with_group_total(
    rows: DataFrame, counted: DataFrame, by: str, name: str
) -> DataFrame:
    """Sum `count` in `counted` per `by` key and join the total to `rows` as column `name`."""
    totals = checkpoint(counted.groupBy(by).agg(F.sum("count").alias(name)))
    return lookup_join_by_row_count(rows, totals, [by], rows.columns)


def _find_collocations(sentences: DataFrame) -> DataFrame:
    """Return each sentence's collocations with their end positions.

    In a one-word sentence, the word is paired with itself.
    """
    end = F.col("end")
    lookback = F.least(end, F.lit(COOCCURRENCE_WINDOW))
    preceding_words = F.when(
        F.size("words") > 1, F.slice("words", end - lookback + 1, lookback)
    )
    pairs = checkpoint(
        sentences.select("*", F.posexplode("words").alias("end", "word"))
        .withColumn("other", F.explode(F.coalesce(preceding_words, "words")))
        .groupBy("words", "count", F.sort_array(F.array("word", "other")).alias("pair"))
        .agg(F.max(end).alias("end"))
    )
    word_counts = sentences.select(
        F.explode(F.array_distinct("words")).alias("word"), "count"
    )
    frequent_pairs = (
        pairs.groupBy("pair")
        .agg(F.sum("count").alias("together"))
        .filter(F.col("together") >= MIN_SENTENCES)
        .withColumn("word", F.explode("pair"))
    )
    collocations = checkpoint(
        _with_group_total(frequent_pairs, word_counts, "word", "uses")
        .groupBy("pair", "together")
        .agg((F.col("together") / F.avg("uses")).alias("cohesion"))
        .filter(F.col("cohesion") >= MIN_COHESION)
    )
    return lookup_join_by_row_count(pairs, collocations, ["pair"], ["words"], "inner")


def _assign_topics(sentences: DataFrame) -> DataFrame:
    """Add a topic `pair` to the distinct sentence counts, dropping sentences without a topic.

    Nearly all sentences ending in "wrong invoice again" also contain "wrong invoice", so each
    final pair is mapped to the most frequent pair that is typical of its sentences.
    """
    final_pair = F.max(F.struct("end", "cohesion", "pair"))["pair"].alias("closing")
    sentence_pairs = checkpoint(
        _find_collocations(sentences)
        .groupBy("words", "count")
        .agg(final_pair, F.collect_list(F.struct("together", "pair")).alias("pairs"))
    )
    candidates = sentence_pairs.select("closing", "count", F.inline("pairs"))
    candidates = candidates.groupBy("closing", "together", "pair").agg(
        F.sum("count").alias("holding")
    )
    is_often_final = F.col("closes") >= (1 - TOP_TERM_MIN_SHARE) * F.col("together")
    topics = checkpoint(
        candidates.transform(_with_group_total, sentence_pairs, "closing", "sentences")
        .transform(
            _with_group_total,
            sentence_pairs.withColumnRenamed("closing", "pair"),
            "pair",
            "closes",
        )
        .filter(F.col("holding") >= TOP_TERM_MIN_SHARE * F.col("sentences"))
        .filter(is_often_final | (F.col("pair") == F.col("closing")))
        .groupBy("closing")
        .agg(F.max(F.struct("together", "closes", "pair")).alias("best"))
        .filter(F.col("best.closes") >= MIN_SENTENCES)
        .select("closing", "best.pair")
    )
    return lookup_join_by_row_count(
        sentence_pairs, topics, ["closing"], ["words"], "inner"
    ).drop("closing", "pairs")


def _extract_top_terms(assignments: DataFrame) -> DataFrame:
    """Return each topic's typical words as `top_terms`, sorted by mean offset from sentence end."""
    distinct_words = F.array_distinct("words")
    word_positions = assignments.select(
        "*", F.posexplode(distinct_words).alias("place", "word")
    )
    mean_offset = F.sum(
        (F.col("place") - F.size(distinct_words)) * F.col("count")
    ) / F.sum("count")
    ordered_words = F.sort_array(F.collect_list(F.struct("from_end", "word")))["word"]
    return (
        word_positions.groupBy("pair", "word")
        .agg(F.sum("count").alias("holding"), mean_offset.alias("from_end"))
        .transform(_with_group_total, assignments, "pair", "sentences")
        .filter(F.col("holding") >= TOP_TERM_MIN_SHARE * F.col("sentences"))
        .groupBy("pair")
        .agg(F.array_join(ordered_words, " ").alias("top_terms"))
    )


def _rank_topics(labelled: DataFrame) -> DataFrame:
    """Return the `kind` and rank (`topic`) of each `pair`, including the null pair."""
    event_topics = labelled.groupBy("churn_event_id").agg(
        F.collect_set(F.struct("pair")).alias("pairs")
    )
    is_standalone = F.avg((F.size("pairs") == 1).cast("int")) >= MIN_STANDALONE_SHARE
    kind = F.when(F.isnull("pair"), UNASSIGNED).when(is_standalone, PAIN_POINT)
    topics = (
        event_topics.select("pairs", F.inline("pairs"))
        .groupBy("pair")
        .agg(kind.otherwise(BOILERPLATE).alias("kind"), F.count("*").alias("mentions"))
    )
    order_by = [F.col("kind") != PAIN_POINT, F.desc("mentions"), "pair"]
    return with_running_totals(checkpoint(topics), [], order_by, {"topic": F.lit(1)})
