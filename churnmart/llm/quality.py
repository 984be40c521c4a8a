"""Document-level quality rules and host-level filtering.

A host whose documents mostly fail the rules is treated as spam or boilerplate, so its few passing
documents are dropped too. Raw failure rates would reject a small host for just two bad pages, so
rates are shrunk towards the corpus mean using a beta prior estimated from all hosts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.llm.arrays import count_matches, let, filter_with_neighbours
from churnmart.llm.documents import text_or_empty
from churnmart.operators.joins import lookup_join
from churnmart.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"

# Minimum and maximum effective sample size of the prior, in documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 10_000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two rules drop a document; all five count against its host.

    A host is rejected if its smoothed failure rate, minus `host_confidence` posterior standard
    deviations, still exceeds `max_host_failure_rate`.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (2.0, 12.0)
    max_host_failure_rate: float = 0.5
    host_confidence: float = 2.0

    def failures(self) -> dict[str, Column]:
        """Return each rule's failure condition over the `compute_document_metrics` columns."""
        n_words, (min_length, max_length) = F.col("n_words"), self.mean_word_length
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbol_heavy": F.col("n_symbols") > self.max_symbols_per_word * n_words,
            "duplicate_lines": F.col("n_dup_lines")
            > self.max_duplicate_line_share * F.col("n_lines"),
            "odd_word_length": ~F.col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


def extract_host(source: Column) -> Column:
    """Extract the lowercase host from a URL or bare host name. Return null if it is blank."""
    return F.nullif(
        F.regexp_extract(F.lower(F.trim(source)), HOST_PATTERN, 1), F.lit("")
    )


def repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting integers is much cheaper than sorting trigrams, so each trigram is packed into a long,
    with its hash in the upper 32 bits and its position in the lower 32. Only trigrams that share a
    hash are then compared as text.
    """

    def trigram_at(pos: Column) -> list[Column]:
        return [F.get(words, pos + offset) for offset in range(3)]

    def find_duplicates(sorted_array: Column, key) -> Column:
        return filter_with_neighbours(
            sorted_array, lambda a, x, b: (key(x) == key(a)) | (key(x) == key(b))
        )

    def unpack_trigram(packed_key: Column) -> Column:
        pos = packed_key.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *trigram_at(pos)).alias("text"), pos.alias("at")
        )

    starts = F.sequence(F.lit(0), F.array_size(words) - 3)
    packed_keys = F.transform(
        starts, lambda pos: F.shiftleft(F.xxhash64(*trigram_at(pos)), 32) + pos
    )
    candidates = find_duplicates(
        F.sort_array(packed_keys), lambda x: F.shiftright(x, 32)
    )
    trigrams = F.sort_array(F.transform(candidates, unpack_trigram))
    repeat_starts = find_duplicates(trigrams, lambda x: x["text"])["at"]
    covered_positions = F.flatten(
        F.transform(repeat_starts, lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    return F.when(
        F.array_size(words) > 3, F.array_size(F.array_distinct(covered_positions))
    ).otherwise(0)


def compute_document_metrics(docs: DataFrame, source_col: str = "source") -> DataFrame:
    """Return `doc_id`, `host` and the counts used by the quality rules for every row."""
    text = text_or_empty()
    parsed_docs = docs.select(
        "doc_id",
        extract_host(F.col(source_col)).alias("host"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        count_matches(text, SYMBOL_PATTERN).alias("symbols"),
    )
    counts = {
        "n_words": F.array_size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("symbols"),
        "n_lines": F.array_size("lines"),
        "n_dup_lines": F.array_size("lines") - F.array_size(F.array_distinct("lines")),
        "n_repeat_words": let(F.col("words"), repeated_words),
    }
    return parsed_docs.select(
        "doc_id", "host", *(c.cast("long").alias(n) for n, c in counts.items())
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate alpha and beta for host failure rates by the beta-binomial method of moments.

    Hosts are weighted equally so that one large host cannot dominate the prior. Sampling variance
    is subtracted, so hosts that differ only by chance produce a very strong prior.
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, mean_inverse_size = host_stats.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    if variance is None or mean in (0, 1) or mean_inverse_size == 1:
        return min_strength / 2, min_strength / 2
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    strength = max(1 / max(correlation, 1 / (max_strength + 1)) - 1, min_strength)
    return mean * strength, (1 - mean) * strength


def evaluate_hosts(
    doc_metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate by host: documents, total and per-rule failures, `host_failure_rate`, `host_rejected`."""
    failures = rules.failures()
    host_stats = materialize(
        doc_metrics.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(reduce(or_, failures.values())).alias("failures"),
            *(F.count_if(failed).alias(rule) for rule, failed in failures.items()),
        ),
        "host-failures",
    )
    alpha, beta = fit_beta_prior(host_stats)
    posterior_strength = F.col("documents") + alpha + beta
    rate = (F.col("failures") + alpha) / posterior_strength
    lower_bound = rate - rules.host_confidence * F.sqrt(
        rate * (1 - rate) / (posterior_strength + 1)
    )
    return host_stats.withColumns(
        {
            "host_failure_rate": rate,
            "host_rejected": lower_bound > rules.max_host_failure_rate,
        }
    )


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Return each row's metrics, `base_failed`, `host_failure_rate`, `host_rejected` and `kept`.

    `source_col` names the column of URLs or host names. Texts are read once and never shuffled.

    Null or empty text has no words and fails; long texts are not truncated. A row without a source
    has no host, so only the document rules apply. Rows with null or duplicate IDs are counted and
    evaluated individually. A count exactly at a threshold passes. Empty input gives empty output,
    and extra columns are ignored.
    """
    doc_metrics = materialize(
        compute_document_metrics(docs, source_col), "document-measures"
    )
    host_results = evaluate_hosts(doc_metrics, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    failures = rules.failures()
    base_failed = failures["too_short"] | failures["repetitive"]
    host_rejected = F.coalesce("host_rejected", F.lit(False))
    return lookup_join(doc_metrics, host_results, ["host"], ["doc_id"]).withColumns(
        {
            "host_rejected": host_rejected,
            "base_failed": base_failed,
            "kept": ~base_failed & ~host_rejected,
        }
    )
