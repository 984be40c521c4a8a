"""Corpus-wide term counts and per-document sums of term weights.

The vocabulary grows with the corpus and cannot be broadcast, while joining on every occurrence
would shuffle many times the input size. Instead, documents are hash-partitioned into shards, and
each shard looks up its distinct terms once. This limits skew to one row per term per shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmart.llm import blocks
from churnmart.runtime import checkpoint
from churnmart.sources.scratch import work_tables

SHARD_BYTES = 24 * blocks.MEGABYTE
BLOCK_BYTES = 2 * blocks.MEGABYTE


@dataclass(frozen=True)
class TermExtractor:
    """A function that splits texts into terms, paired with the Spark type of those terms."""

    split: Callable[[pa.Array], blocks.EncodedTerms]
    spark_type: str

    def count(self, texts: DataFrame) -> DataFrame:
        """Return each `term` and its total `count` across all texts."""

        def count_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from self._tally([batch]).to_batches()

        partial_counts = texts.mapInArrow(
            count_batches, f"term {self.spark_type}, count long"
        )
        return partial_counts.groupBy("term").agg(F.sum("count").alias("count"))

    def sum_weights(
        self, texts: DataFrame, add_weights: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return `doc_id`, `n_terms` and the per-document sum of each term weight as a double.

        `add_weights` must add weight columns to a DataFrame with a `term` column and keep all rows.
        """
        spark = texts.sparkSession
        total_bytes = texts.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
        n_shards = max(
            total_bytes // SHARD_BYTES + 1, spark.sparkContext.defaultParallelism
        )
        sharded = texts.withColumn(
            "shard", F.pmod(F.xxhash64("doc_id"), F.lit(n_shards)).cast("int")
        )

        def group_by_shard(df: DataFrame):
            return df.repartitionById(n_shards, "shard").groupBy("shard")

        def get_distinct_terms(key: tuple, shard: pa.Table) -> pa.Table:
            terms = self._tally(shard.to_batches())["term"]
            return pa.table({"shard": pa.repeat(key[0], len(terms)), "term": terms})

        with work_tables(spark, "term-weights") as materialize:
            shard_terms = materialize(
                group_by_shard(sharded).applyInArrow(
                    get_distinct_terms, f"shard int, term {self.spark_type}"
                )
            )
            term_weights = materialize(add_weights(shard_terms))
            weight_cols = [
                name for name in term_weights.columns if name not in shard_terms.columns
            ]
            schema = ", ".join(
                [
                    "doc_id long, n_terms long",
                    *(f"{name} double" for name in weight_cols),
                ]
            )
            return checkpoint(
                materialize(
                    group_by_shard(sharded)
                    .cogroup(group_by_shard(term_weights))
                    .applyInArrow(
                        lambda shard, weights: self._total(shard, weights, weight_cols),
                        schema,
                    )
                )
            )

    def _tally(self, batches: Iterable[pa.RecordBatch]) -> pa.Table:
        parts = []
        for block in blocks.iter_blocks(batches, BLOCK_BYTES):
            terms = self.split(block["text"])
            parts.append(
                pa.table({"term": terms.vocabulary, "count": np.bincount(terms.codes)})
            )
        grouped = pa.concat_tables(parts).group_by("term", use_threads=False)
        return grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    def _total(
        self, shard: pa.Table, term_weights: pa.Table, weight_cols: list[str]
    ) -> pa.Table:
        weights = {
            name: term_weights[name].cast(pa.float64()).to_numpy()
            for name in weight_cols
        }
        parts = []
        for block in blocks.iter_blocks(shard.to_batches(), BLOCK_BYTES):
            terms = self.split(block["text"])
            indices = pc.index_in(terms.vocabulary, term_weights["term"]).to_numpy()
            totals = {
                name: terms.totals(weight[indices]) for name, weight in weights.items()
            }
            parts.append(
                pa.table({"doc_id": block["doc_id"], "n_terms": terms.sizes, **totals})
            )
        return pa.concat_tables(parts)
