"""A smoothed word unigram model, used as a baseline for stronger language models."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.llm import blocks
from churnmart.llm.documents import select_unique_texts
from churnmart.llm.term_statistics import TermExtractor
from churnmart.sources.scratch import work_tables


def _extract_words(texts: pa.Array) -> blocks.EncodedTerms:
    words = blocks.split_words(texts, blocks.BY_WHITESPACE)
    return words._replace(vocabulary=words.vocabulary.cast(pa.string()))


WORD_EXTRACTOR = TermExtractor(_extract_words, "string")


def unigram_scores(
    docs: DataFrame, train_docs: DataFrame, smoothing: float = 0.5
) -> DataFrame:
    """Score each document with a unigram model fitted on `train_docs`.

    Returns `doc_id`, `n_tokens`, `n_known`, `train_tokens` and `log10_probability`.

    Text is split on ASCII whitespace with A-Z lower-cased, and one end token is appended; null or
    blank text has only the end token. All out-of-vocabulary tokens share one extra vocabulary
    entry. Both inputs are deduplicated as in `deduplicate_documents`, and either may be empty.
    """
    train_docs = select_unique_texts(train_docs)
    with work_tables(docs.sparkSession, "unigram") as save:
        counts = save(WORD_EXTRACTOR.count(train_docs))
        n_words, n_distinct = counts.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        n_end_tokens = train_docs.count()
        denominator = (
            n_words + n_end_tokens + smoothing * (n_distinct + (n_end_tokens > 0) + 1)
        )

        def log10_probability(count: Column) -> Column:
            return F.log10((count + smoothing) / denominator)

        def with_term_weights(terms: DataFrame) -> DataFrame:
            return terms.join(counts, "term", "left").select(
                *terms.columns,
                F.col("count").isNotNull().alias("known"),
                log10_probability(F.zeroifnull("count")).alias("log10"),
            )

        return WORD_EXTRACTOR.sum_weights(
            select_unique_texts(docs), with_term_weights
        ).select(
            "doc_id",
            (F.col("n_terms") + 1).alias("n_tokens"),
            (F.col("known").cast("long") + int(n_end_tokens > 0)).alias("n_known"),
            F.lit(n_words + n_end_tokens).cast("long").alias("train_tokens"),
            (F.col("log10") + log10_probability(F.lit(n_end_tokens))).alias(
                "log10_probability"
            ),
        )
