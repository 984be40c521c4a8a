"""Text analysis of churn feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnmart.functions.numbers import safe_divide
from churnmart.functions.text import has_feedback, words
from churnmart.operators.ranking import top_n_per_group


def extract_top_feedback_terms(events: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the top words per churn reason, ranked by the number of events that mention them.

    `reason_share` is the reason's share of a word's mentions across all reasons.
    """
    total_mentions = F.sum("mentions").over(Window.partitionBy("word"))
    mention_counts = (
        events.filter(has_feedback("feedback_text"))
        .select(
            "reason_code",
            F.explode(F.array_distinct(words("feedback_text"))).alias("word"),
        )
        .groupBy("reason_code", "word")
        .agg(F.count("*").alias("mentions"))
        .withColumn("reason_share", safe_divide("mentions", total_mentions))
    )
    order_by = [F.desc("mentions"), "word"]
    return top_n_per_group(
        mention_counts, ["reason_code"], order_by, top_n, "word_rank"
    )
