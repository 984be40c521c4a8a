"""Detect benchmark text in training documents to prevent evaluation data leakage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.llm.documents import exclude_documents
from churnmart.llm.positional_index import PositionalIndex, tokenize_words
from churnmart.runtime import checkpoint
from churnmart.sources.scratch import work_folder


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if benchmark n-gram matches cover at least `min_percent` of its
    words, and at least one word.

    An n-gram is `window_words` consecutive words of an item, or the whole item if it is shorter. A
    match may have up to `slop` other words inserted.
    """

    window_words: int = 13
    min_percent: int = 5
    slop: int = 0


def build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return the word n-grams of all benchmark items as phrases labelled with their `item_id`."""
    last_start = F.greatest(F.array_size("words") - ngram_size + 1, F.lit(1))
    return (
        benchmark.select(
            F.col("item_id").alias("label"), tokenize_words("text").alias("words")
        )
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .select("label", F.slice("words", F.col("start"), ngram_size).alias("words"))
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span. Spans must be sorted by start."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc[0], span["end"])
        return F.array(max_end, acc[1] + max_end - F.greatest(acc[0], span["start"]))

    return F.aggregate(
        spans, F.array(F.lit(0), F.lit(0)).cast("array<long>"), add_span
    )[1]


def contamination_in(
    index: PositionalIndex,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Compute the `find_contamination` result for an already indexed corpus."""
    hits = (
        index.search(build_benchmark_ngrams(benchmark, rule.window_words), rule.slop)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("label")).alias("item_ids"),
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
        )
    )
    n_hit = F.col("n_hit")
    return (
        index.documents()
        .join(hits, "doc_id", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("item_ids", "spans")}
        )
        .withColumn("n_hit", _count_covered_positions(F.col("spans")))
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= rule.min_percent * F.col("n_words")),
        )
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_words`, `item_ids` (sorted strings), `spans`
    (matched word ranges), `n_hit` (number of words they cover) and `contaminated`.

    `benchmark` has `item_id` and `text`. In both inputs, null and empty texts have no words and
    long texts are not truncated. Documents are deduplicated with `deduplicate_documents`. Duplicate
    items count once; an item with a null id still matches but is omitted from `item_ids`. The
    threshold is inclusive. An empty corpus gives an empty result, an empty benchmark flags no
    documents, and other columns are ignored.
    """
    benchmark_words = benchmark.select(tokenize_words("text").alias("words"))
    with work_folder(docs.sparkSession, "positional-index") as folder:
        index = PositionalIndex.build(docs, f"{folder}/index", only_for=benchmark_words)
        return checkpoint(contamination_in(index, benchmark, rule))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, rule).filter("contaminated")
    )
