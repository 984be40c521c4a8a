"""Deduplicate long substrings across the corpus using distributed prefix doubling.

Suffixes are ranked by increasingly long prefixes (Manber and Myers, 1993): a suffix's rank, paired
with the rank at a later offset, identifies a prefix of twice the length. Spark sorts these pairs,
suffixes that have become unique are discarded (Dementiev et al., 2008), and doubling stops at the
length threshold. Among the suffixes that still share a rank, all but the first start a repeat.

One row per byte would shuffle a hundred times the corpus size. To avoid this, a prefilter drops
whole runs of suffixes before doubling: those guaranteed to be unique, and those in exact copies of
a run that is already covered. The prefilter does not affect the result.

A *window* is the `min_length` bytes at a position. Bytes are compared by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnmart.llm import blocks
from churnmart.llm.arrays import let, replace_byte_spans
from churnmart.llm.documents import select_unique_texts
from churnmart.operators.joins import salted_lookup_join, union_all
from churnmart.runtime import checkpoint
from churnmart.sources.scratch import Materializer, work_tables

# Anchors that occur more often than this in one block of texts are salted to avoid skew.
HOT_KEY_THRESHOLD = 32


@dataclass(frozen=True)
class RepeatRule:
    """Settings for removing bytes covered by a `min_length`-byte window that also occurs earlier.

    The other settings only affect performance. Initial ranks cover at most `seed_length` bytes.
    Each of `anchor_shares` adds a prefilter pass, with anchors of that fraction of `min_length`.
    """

    min_length: int = 100
    seed_length: int = 25
    anchor_shares: tuple[float, ...] = (0.32, 0.9)

    def doubling_steps(self) -> tuple[int, list[int]]:
        """Return the initial prefix length and the number of bytes each pass adds to it."""
        length, offsets = self.min_length, []
        while length > self.seed_length or not offsets:
            offsets.insert(0, length // 2)
            length -= offsets[0]
        return length, offsets


def remove_repeats(docs: DataFrame, rule: RepeatRule = RepeatRule()) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed `spans` and the remaining bytes (`kept`) per document.

    The first occurrence, ordered by document ID and then byte offset, is kept. Repeats may overlap
    but never cross document boundaries, and spans may split a multi-byte character.

    Null text is treated as empty, texts shorter than `min_length` are unchanged, and long texts are
    searched in full. Among identical texts, the lowest ID is kept. Input is deduplicated as in
    `deduplicate_documents`, empty input gives empty output, and extra columns are ignored.
    """
    texts = select_unique_texts(docs)
    spans = F.coalesce("spans", F.array())
    return texts.join(
        _find_repeated_spans(texts, rule).hint("shuffle_hash"), "doc_id", "left"
    ).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        replace_byte_spans(F.col("text"), spans, lambda _: F.lit(""))
        .cast("binary")
        .alias("kept"),
    )


def _find_repeated_spans(texts: DataFrame, rule: RepeatRule) -> DataFrame:
    """Return `doc_id` and the maximal repeated `spans` for each document that has any."""
    window_length = rule.min_length
    passages = texts.filter(F.octet_length("text") >= window_length).select(
        "doc_id", F.lit(0).alias("start"), F.col("text").cast("binary")
    )
    with work_tables(texts.sparkSession, "repeated-substrings") as save:
        repeats = []
        for share in rule.anchor_shares:
            runs = save(
                _find_candidate_ranges(
                    passages, window_length, max(int(share * window_length), 1)
                )
            )
            repeats.append(runs.filter("is_copy").drop("is_copy"))
            passages = _extract_passages(
                texts, runs.filter(~F.col("is_copy")), window_length
            )
        repeats.append(_prefix_doubling(passages, rule, save))
        byte_ranges = union_all(repeats).withColumn(
            "end", F.col("end") + window_length - 1
        )
        span = F.struct(
            F.col("start").alias("byte_start"), F.col("end").alias("byte_end")
        )
        spans = F.sort_array(F.collect_list(span)).alias("spans")
        return checkpoint(
            _merge_ranges(byte_ranges, ["doc_id"]).groupBy("doc_id").agg(spans)
        )


def _prefix_doubling(
    passages: DataFrame, rule: RepeatRule, save: Materializer
) -> DataFrame:
    """Return the windows in `passages` that duplicate an earlier one, as single-position ranges.

    The rank of a prefix is the location of its first occurrence.
    """
    seed_length, (first_offset, *offsets) = rule.doubling_steps()
    required_shifts = {0}
    for offset in offsets:
        required_shifts |= {shift + offset for shift in required_shifts}

    def seed_hash(pos: Column) -> Column:
        return F.xxhash64(F.substring("text", pos + 1, seed_length))

    def initial_rank_pair(pos: Column) -> Column:
        location = F.struct("doc_id", (F.col("start") + pos).alias("start")).alias(
            "place"
        )
        return F.struct(
            location,
            seed_hash(pos).alias("rank"),
            seed_hash(pos + first_offset).alias("ahead"),
        )

    last_window = F.length("text") - rule.min_length
    starts = F.concat(
        *(F.sequence(F.lit(shift), last_window + shift) for shift in required_shifts)
    )
    pairs = passages.select(
        F.inline(F.transform(F.array_distinct(starts), initial_rank_pair))
    )
    ranks = _rerank(save(pairs), save)
    for offset in offsets:
        ranks = _rerank(save(_pair_ranks(ranks, offset)), save)
    duplicates = ranks.filter(F.col("place") != F.col("rank")).select("place.*")
    return duplicates.withColumn("end", F.col("start") + 1)


def _rerank(pairs: DataFrame, save: Materializer) -> DataFrame:
    """Assign the same new rank to suffixes with equal rank pairs, and drop unique suffixes."""
    pair_stats = pairs.groupBy("rank", "ahead").agg(
        F.min("place").alias("first"), F.count("*").alias("suffixes")
    )
    duplicates = save(pair_stats.filter(F.col("suffixes") > 1))
    ranked = salted_lookup_join(
        pairs, duplicates, ["rank", "ahead"], ["place"], "inner", size="suffixes"
    )
    return ranked.select("place", F.col("first").alias("rank"))


def _pair_ranks(ranks: DataFrame, offset: int) -> DataFrame:
    """Add the rank `offset` bytes ahead. If that suffix was dropped as unique, drop this one too."""
    start = F.col("place.start")
    window = Window.partitionBy("place.doc_id", start % offset).orderBy(start)
    next_rank = F.when(
        F.lead(start).over(window) == start + offset, F.lead("rank").over(window)
    )
    return ranks.withColumn("ahead", next_rank).filter(F.col("ahead").isNotNull())


def _find_candidate_ranges(
    passages: DataFrame, window_length: int, anchor_length: int
) -> DataFrame:
    """Return ranges of possibly repeated windows; `is_copy` flags copies of an earlier run.

    A window's anchor is its minimizer: the `anchor_length`-byte substring with the smallest hash.
    A run is a sequence of consecutive windows sharing an anchor. Equal windows have equal anchors,
    so if all runs of an anchor are identical, the windows of the first run are first occurrences.
    """

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks.iter_blocks(batches, blocks.MEGABYTE // 2):
            yield _anchored_runs(block, window_length, anchor_length)

    schema = "anchor long, salt int, crowded boolean, run long, doc_id long, start int, end int"
    # Salts depend on block boundaries, so row order must be deterministic across task retries.
    runs = passages.sortWithinPartitions("doc_id", "start").mapInArrow(
        extract_runs, schema
    )
    window = Window.partitionBy("anchor", "salt").orderBy("run", "doc_id", "start")
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    varies = (F.min("run").over(unbounded) != F.max("run").over(unbounded)) | F.max(
        "crowded"
    ).over(unbounded)
    is_copy = F.lag("run").over(window).eqNullSafe(F.col("run"))
    flagged_runs = runs.select(
        "doc_id", "start", "end", is_copy.alias("is_copy"), varies.alias("varies")
    )
    return _merge_ranges(
        flagged_runs.filter(F.col("is_copy") | F.col("varies")), ["doc_id", "is_copy"]
    )


def _anchored_runs(
    block: pa.RecordBatch, window_length: int, anchor_length: int
) -> pa.RecordBatch:
    """Split passages into fingerprinted runs. Each passage must contain at least one window."""
    data, offsets = blocks.to_byte_buffers(block["text"])
    rolling_hash = blocks.RollingHash(data)
    ngram_hashes = rolling_hash.of(
        slice(None, -anchor_length), slice(anchor_length, None)
    )
    # Pack the position into the low 32 bits so the sliding minimum breaks ties to the left.
    minimizers = (ngram_hashes >> 32 << 32) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    width = 1
    while step := min(width, window_length - anchor_length + 1 - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    window_ends = offsets[1:] - window_length + 1
    is_boundary = np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
    is_boundary[offsets[:-1]] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    passage_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_ends[passage_idx]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    passage_idx = passage_idx[in_bounds]
    anchors = ngram_hashes[minimizers[starts].astype(np.uint32)]

    # Salt hot anchors per block, leaving one run unsalted to flag the anchor as hot to other blocks.
    _, first_idx, inverse_idx, counts = np.unique(anchors, True, True, True)
    is_hot = counts[inverse_idx] > HOT_KEY_THRESHOLD
    salts = np.where(is_hot, np.int32(block["doc_id"][0].as_py() % (2**31 - 1) + 1), 0)
    salts[first_idx] = 0
    shift = (block["start"].to_numpy() - offsets[:-1])[passage_idx]
    return pa.record_batch(
        {
            "anchor": blocks.mix64(anchors).astype(np.int64),
            "salt": salts,
            "crowded": is_hot,
            "run": rolling_hash.of(starts, ends + window_length - 1).astype(np.int64),
            "doc_id": block["doc_id"].take(passage_idx),
            "start": (starts + shift).astype(np.int32),
            "end": (ends + shift).astype(np.int32),
        }
    )


def _extract_passages(
    texts: DataFrame, ranges: DataFrame, window_length: int
) -> DataFrame:
    """Extract the bytes covered by each window range as a passage: `doc_id`, `start` and `text`."""

    def slice_passages(text: Column) -> Column:
        def slice_range(window_range: Column) -> Column:
            start = window_range["start"]
            end = window_range["end"] + window_length - 1
            return F.struct(
                start.alias("start"), F.substring(text, start + 1, end - start)
            )

        return F.transform("ranges", slice_range)

    ranges_by_doc = ranges.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("ranges")
    )
    passage_cols = F.inline(let(F.col("text").cast("binary"), slice_passages)).alias(
        "start", "text"
    )
    return texts.join(ranges_by_doc.hint("shuffle_hash"), "doc_id").select(
        "doc_id", passage_cols
    )


def _merge_ranges(ranges: DataFrame, group_cols: list[str]) -> DataFrame:
    """Merge adjacent or overlapping (`start`, `end`) ranges within each group."""
    window = Window.partitionBy(*group_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    island_id = F.count_if("after_gap").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranges.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("island", island_id)
        .groupBy(*group_cols, "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("island")
    )
