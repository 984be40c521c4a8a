"""Text scoring with a corpus-trained prediction by partial matching model (Cleary and Witten, 1984).

Each byte is encoded in the longest context in which it was observed. Every longer context first
emits an escape, whose count is the number of distinct bytes observed in it (method C; Moffat,
1990), and those bytes are then excluded from shorter contexts. The result is a true probability
distribution over texts that works for any language and needs no tokenizer.

The context trie grows with the corpus and is never pruned. It is partitioned into subtrees by the
last two context bytes; only the top two levels (at most 65,536 counts) are sent to every task.
An *n-gram* is a context plus the next byte, packed into a big-endian integer.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.llm import blocks
from churnmart.llm.documents import select_unique_texts
from churnmart.llm.term_statistics import TermExtractor
from churnmart.runtime import new_scratch_path
from churnmart.sources.scratch import write_and_read_back

# This byte never occurs in UTF-8. It pads the initial context and marks the end of a text.
BOUNDARY_BYTE = 0xFF

NGRAMS_PER_TASK = 500_000

TrieLevel = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class PpmModel:
    """A PPM model stored as n-gram counts (`term`, `count`) with contexts of `order` bytes."""

    grams: DataFrame
    order: int

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 4, path: str | None = None
    ) -> PpmModel:
        """Count n-grams in the deduplicated documents and write the model to a new directory."""
        if not 2 <= order <= 6:
            raise ValueError("the order must be from 2 to 6")
        counts = (
            _ngram_extractor(order)
            .count(select_unique_texts(docs))
            .withColumn("order", F.lit(order))
        )
        return cls(
            write_and_read_back(
                counts, path or new_scratch_path(docs.sparkSession, "ppm")
            ),
            order,
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PpmModel:
        ngrams = spark.read.parquet(path)
        return cls(ngrams, next((row["order"] for row in ngrams.head(1)), 2))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_bytes`, `log10_probability` and `bits_per_byte` for each document.

        The end-of-text marker is encoded like any byte, so null or empty text gets the probability
        of that marker alone. Long texts are not truncated, and identical texts get the same score.
        A model trained on no documents assigns 1/256 to every byte. Input is deduplicated as in
        `deduplicate_documents`, empty input gives empty output, and extra columns are ignored.
        """
        bits = -F.col("log10_probability") * math.log2(10)
        return (
            _ngram_extractor(self.order)
            .sum_weights(select_unique_texts(docs), self._with_probabilities)
            .select(
                "doc_id",
                (F.col("n_terms") - 1).alias("n_bytes"),
                "log10_probability",
                (bits / F.col("n_terms")).alias("bits_per_byte"),
            )
        )

    def _with_probabilities(self, query_terms: DataFrame) -> DataFrame:
        order, ngram = self.order, F.col("term")
        bigrams = self.grams.groupBy((ngram % 256**2).alias("term")).agg(
            F.sum("count").alias("count")
        )
        top_levels = _build_trie_levels(bigrams.toArrow(), range(2))
        parallelism = query_terms.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(self.grams.count() // NGRAMS_PER_TASK, 16 * parallelism)
        subtree = F.pmod(
            F.hash(F.shiftright(ngram, 8) % 256**2), F.lit(n_tasks)
        ).alias("subtree")

        def score_subtree(ngram_counts: pa.Table, queries: pa.Table) -> pa.Table:
            levels = top_levels + _build_trie_levels(ngram_counts, range(2, order + 1))
            log_probs = log10_probabilities(queries["term"].to_numpy(), levels)
            return pa.table({"term": queries["term"], "log10_probability": log_probs})

        term_scores = (
            self.grams.select(subtree, "term", "count")
            .groupBy("subtree")
            .cogroup(query_terms.select(subtree, "term").distinct().groupBy("subtree"))
            .applyInArrow(score_subtree, "term long, log10_probability double")
        )
        return query_terms.join(term_scores, "term")


def _ngram_extractor(order: int) -> TermExtractor:
    return TermExtractor(partial(byte_grams, order=order), "long")


def byte_grams(texts: pa.Array, order: int) -> blocks.EncodedTerms:
    """Extract one n-gram per byte of each text, plus one for its end-of-text marker."""
    data, offsets = blocks.to_byte_buffers(texts)
    padded = np.insert(
        data, np.repeat(offsets, order), BOUNDARY_BYTE
    ).tobytes() + bytes(8)
    ends = offsets[1:] + order * np.arange(len(texts))
    uint64_windows = np.ndarray(ends[-1] + order, ">u8", padded, strides=1)
    # The padding after a text is also the next text's context; only its first byte is encoded.
    is_encoded = np.ones(len(uint64_windows), bool)
    is_encoded[ends[:, None] + np.arange(1, order)] = False
    ngrams = (uint64_windows >> 8 * (7 - order))[is_encoded].view(np.int64)
    return blocks.encode_terms(pa.array(ngrams), offsets + np.arange(len(offsets)))


def _build_trie_levels(ngram_counts: pa.Table, orders: range) -> list[TrieLevel]:
    """Return the sorted n-grams and their counts for each order. Sibling nodes are contiguous."""
    ngrams = ngram_counts["term"].to_numpy()
    counts = ngram_counts["count"].to_numpy()
    levels = []
    for order in orders:
        keys, inverse_idx = np.unique(ngrams % 256 ** (order + 1), return_inverse=True)
        totals = np.zeros(len(keys), np.int64)
        np.add.at(totals, inverse_idx, counts)
        levels.append((keys, totals))
    return levels


def log10_probabilities(ngrams: np.ndarray, levels: list[TrieLevel]) -> np.ndarray:
    """Return log10 P(last byte | context) for each n-gram, including escape probabilities."""
    log_probs = np.zeros(len(ngrams))
    is_unresolved = np.ones(len(ngrams), bool)
    excluded_count = excluded_bytes = 0
    for order, (keys, counts) in reversed(list(enumerate(levels))):
        suffix = ngrams % 256 ** (order + 1)
        start, end = (
            np.searchsorted(keys, (suffix >> 8 << 8) + byte) for byte in (0, 256)
        )
        cumsum = blocks.sizes_to_offsets(counts)
        count = (
            cumsum[np.searchsorted(keys, suffix, "right")]
            - cumsum[np.searchsorted(keys, suffix)]
        )
        # A context with no bytes left after exclusion escapes with probability 1.
        escapes = np.maximum(end - start - excluded_bytes, 1)
        total = cumsum[end] - cumsum[start] - excluded_count + escapes
        log_probs += is_unresolved * np.log10(
            np.where(count > 0, count, escapes) / total
        )
        is_unresolved &= count == 0
        excluded_bytes = end - start
        if order:
            backoff_keys, backoff_counts = levels[order - 1]
            counts_to_exclude = backoff_counts[
                np.searchsorted(backoff_keys, keys % 256**order)
            ]
            cumsum = blocks.sizes_to_offsets(counts_to_exclude)
            excluded_count = cumsum[end] - cumsum[start]
    return log_probs - is_unresolved * np.log10(np.maximum(256 - excluded_bytes, 1))
