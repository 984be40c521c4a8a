"""A positional inverted index over a corpus, with exact phrase and proximity search.

The index is partitioned by document, as in distributed search engines: each task indexes its own
texts in segments of a few megabytes. Building it requires no shuffle, and the postings of even the
most frequent word are distributed as evenly as the corpus itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.llm import blocks
from churnmart.llm.documents import text_or_empty, select_unique_texts
from churnmart.llm.shipping import ship_library
from churnmart.operators.joins import build_prefilter, salted_lookup_join
from churnmart.runtime import checkpoint
from churnmart.sources.scratch import write_and_read_back

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"

# Each row holds either a term's gap-encoded posting list within a segment, or the word offset at
# which a document starts in the segment. `size` is the posting count or the document's word count.
INDEX_SCHEMA = (
    "segment long, size long, term string, gaps binary, doc_id long, first_word long"
)

# Approximate per-task batch sizes for phrase lookups and candidate matches.
PHRASES_PER_BLOCK = 200_000
CANDIDATES_AT_ONCE = 1_000_000


def tokenize_words(text: Column | str) -> Column:
    """Tokenize text as the index does: lowercase A-Z and split on non-alphanumeric ASCII."""
    return F.regexp_extract_all(
        F.translate(text_or_empty(text), UPPER, LOWER), F.lit(WORD_PATTERN), 0
    )


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted index that can be built once and searched for any number of benchmarks."""

    rows: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        segment_bytes: int = 8 * blocks.MEGABYTE,
        only_for: DataFrame | None = None,
    ) -> PositionalIndex:
        """Index the deduplicated documents into a new directory. Null text has no words.

        `only_for` takes phrases in the same format as `search`. The index still covers every
        document, but may omit postings for other words, so it is only valid for those phrases.
        """

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks.iter_blocks(batches, segment_bytes):
                yield from _build_segment(block).to_batches()

        rows = select_unique_texts(docs).mapInArrow(index_partition, INDEX_SCHEMA)
        if only_for is not None:
            # Document rows have a null term and must also pass the prefilter.
            null_term = docs.sparkSession.range(1).select(F.lit(None).cast("string"))
            rows = build_prefilter(
                _distinct_terms(only_for).union(null_term), ["term"]
            )(rows)
        return cls(write_and_read_back(rows, path))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        ship_library(spark)
        return cls(spark.read.schema(INDEX_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return `doc_id` and `n_words` for every indexed document."""
        doc_rows = self.rows.filter(F.col("doc_id").isNotNull())
        return doc_rows.select("doc_id", F.col("size").alias("n_words"))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return all phrase matches: `label`, `doc_id` and the word range [`start`, `end`).

        `phrases` has a string `label` and a `words` array as produced by `tokenize_words`. Empty
        phrases match nothing. `slop` is the maximum total number of extra words allowed between
        the phrase's words. Only minimal spans, which contain no shorter match, are returned.

        Each phrase is routed only to the segments that contain its rarest word.
        """
        phrases = checkpoint(
            phrases.select(F.col("label").cast("string"), "words").distinct()
        )
        postings = build_prefilter(_distinct_terms(phrases), ["term"])(
            self.rows.filter(F.isnotnull("term"))
        )
        n_blocks = phrases.count() // PHRASES_PER_BLOCK + 1
        block_id = F.pmod(F.hash("words"), F.lit(n_blocks))
        routed_phrases = _route_phrases_to_segments(phrases, postings).withColumn(
            "block", block_id
        )
        segments = postings.unionByName(
            self.rows.filter(F.col("doc_id").isNotNull())
        ).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        return (
            segments.groupBy("segment", "block")
            .cogroup(routed_phrases.groupBy("segment", "block"))
            .applyInArrow(
                lambda segment, query_phrases: _search_segment(
                    segment, query_phrases, slop
                ),
                "label string, doc_id long, start long, end long",
            )
        )


def _distinct_terms(phrases: DataFrame) -> DataFrame:
    return phrases.select(F.explode("words").alias("term")).distinct()


def _route_phrases_to_segments(phrases: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each phrase's `label` and `words` once per `segment` containing its rarest word.

    Both joins on the term are salted to handle skew: one word may occur in most phrases, and even
    a phrase's rarest word may occur in every segment.
    """
    terms = phrases.withColumn("term", F.explode(F.array_distinct("words")))
    frequencies = postings.groupBy("term").agg(F.sum("size").alias("frequency"))
    anchored_phrases = checkpoint(
        salted_lookup_join(terms, frequencies, ["term"], ["label", "words"])
        .groupBy("label", "words")
        .agg(F.min(F.struct("frequency", "term")).alias("rarest"))
        .filter(F.col("rarest.frequency").isNotNull())
        .select("label", "words", "rarest.term")
    )
    term_segments = build_prefilter(anchored_phrases, ["term"])(
        postings.select("term", "segment")
    )
    routed_phrases = salted_lookup_join(
        term_segments, anchored_phrases, ["term"], ["segment"], "inner"
    )
    # The alias avoids an ambiguous segment column when cogrouping with the postings.
    return routed_phrases.select("label", "words", F.col("segment").alias("segment"))


def _build_segment(block: pa.RecordBatch) -> pa.Table:
    """Build one segment from a block of documents, using the first `doc_id` as the segment ID."""
    words = blocks.split_words(block["text"], blocks.BY_PUNCTUATION)
    posting_keys = np.sort(
        (words.codes.astype(np.int64) << 32) | np.arange(len(words.codes))
    )
    counts = np.bincount(words.codes, minlength=len(words.vocabulary))
    postings = {
        "size": counts,
        "term": words.vocabulary.cast(pa.string()),
        "gaps": _encode_gaps(
            posting_keys.astype(np.uint32), blocks.sizes_to_offsets(counts)
        ),
    }
    documents = {
        "size": words.sizes,
        "doc_id": block["doc_id"],
        "first_word": words.offsets[:-1],
    }
    rows = pa.concat_tables(
        [pa.table(postings), pa.table(documents)], promote_options="default"
    )
    return rows.add_column(0, "segment", pa.repeat(block["doc_id"][0], len(rows)))


def _encode_gaps(positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode each ascending list as varints (7 data bits and a continuation bit per byte)."""
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    widths = sum(
        ((gaps >= 1 << bits).view(np.uint8) for bits in (7, 14, 21, 28)), np.uint8(1)
    )
    byte_offsets = blocks.sizes_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    byte_idx = byte_offsets[:-1]
    while len(gaps):
        has_more = gaps > 127
        data[byte_idx] = gaps.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        pending = np.flatnonzero(has_more)
        gaps, byte_idx = gaps[pending] >> 7, byte_idx[pending] + 1
    return blocks.from_byte_buffers(data, byte_offsets[offsets]).cast(pa.binary())


def _decode_gaps(posting_lists: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Decode the output of `_encode_gaps` into the concatenated positions of all lists."""
    data, _ = blocks.to_byte_buffers(posting_lists)
    byte_idx = np.flatnonzero(data < 128)
    gaps = data[byte_idx].astype(np.int64)
    pending = np.flatnonzero(data[byte_idx - 1] > 127)
    while len(pending):
        byte_idx[pending] -= 1
        gaps[pending] = (gaps[pending] << 7) | (data[byte_idx[pending]] & 127)
        pending = pending[data[byte_idx[pending] - 1] > 127]
    prefix_sums = blocks.sizes_to_offsets(gaps)
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))


class _Postings:
    """A segment's posting lists, stored as one sorted array of (term ID, position) keys."""

    FAR = 2**31

    def __init__(self, posting_lists: pa.Table) -> None:
        self.sizes = posting_lists["size"].to_numpy()
        self.firsts = blocks.sizes_to_offsets(self.sizes)
        self.positions = _decode_gaps(
            posting_lists["gaps"].combine_chunks(), self.firsts
        )
        keys = (blocks.parent_indices(self.sizes) << 32) + self.positions
        self._keys = np.concatenate([[-(2**62)], keys, [2**62]])

    def after(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's next position, or the out-of-range sentinel `FAR` if there is none."""
        next_keys = self._keys[
            np.searchsorted(self._keys, (terms << 32) + positions, "right")
        ]
        return np.minimum(next_keys - (terms << 32), self.FAR)

    def before(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        prev_keys = self._keys[
            np.searchsorted(self._keys, (terms << 32) + positions) - 1
        ]
        return np.maximum(prev_keys - (terms << 32), -self.FAR)

    def matches(self, phrases: np.ndarray, slop: int) -> np.ndarray:
        """Match a matrix of equal-length phrases, returning (row, first position, last position)."""
        length = phrases.shape[1]
        rarest_first = np.argsort(self.sizes[phrases], axis=1)
        rarest_terms = phrases[np.arange(len(phrases)), rarest_first[:, 0]]
        row = blocks.parent_indices(self.sizes[rarest_terms])
        anchor = self.positions[
            blocks.concat_ranges(self.firsts[rarest_terms], self.sizes[rarest_terms])
        ]
        for step in range(1, length):
            offset = rarest_first[row, step]
            expected_pos = anchor + offset - rarest_first[row, 0]
            in_range = (
                self.after(phrases[row, offset], expected_pos - slop - 1)
                <= expected_pos + slop
            )
            row, anchor = row[in_range], anchor[in_range]
        if slop:
            return self._tightest(phrases, row, anchor, rarest_first[row, 0], slop)
        first = anchor - rarest_first[row, 0]
        return np.stack([row, first, first + length - 1])

    def _tightest(
        self,
        phrases: np.ndarray,
        row: np.ndarray,
        anchor: np.ndarray,
        anchor_idx: np.ndarray,
        slop: int,
    ) -> np.ndarray:
        """Return minimal spans with all words in order, given word `anchor_idx` is at `anchor`."""
        length = phrases.shape[1]

        def find_span_start(
            position: np.ndarray, word_idx: np.ndarray | int
        ) -> np.ndarray:
            for offset in reversed(range(length - 1)):
                prev_pos = self.before(phrases[row, offset], position)
                position = np.where(offset < word_idx, prev_pos, position)
            return position

        first = last = find_span_start(anchor, anchor_idx)
        for offset in range(1, length):
            last = self.after(phrases[row, offset], last)
        is_minimal_match = (last - first < length + slop) & (
            find_span_start(last, length - 1) == first
        )
        return np.unique(np.stack([row, first, last])[:, is_minimal_match], axis=1)


def _match_phrases(
    posting_lists: pa.Table, words: pa.ListArray, slop: int
) -> Iterator[np.ndarray]:
    """Yield (phrase index, first position, last position), skipping phrases with unindexed words."""
    postings = _Postings(posting_lists)
    terms = (
        pc.index_in(words.flatten(), posting_lists["term"])
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    lengths = words.value_lengths().to_numpy()
    offsets = blocks.sizes_to_offsets(lengths)
    has_all_terms = blocks.segment_sums(terms < 0, offsets) == 0
    for length in np.unique(lengths[has_all_terms]):
        phrase_idx = np.flatnonzero(has_all_terms & (lengths == length))
        phrases = terms[offsets[phrase_idx, None] + np.arange(length)]
        for batch in blocks.slice_by_size(
            postings.sizes[phrases].min(axis=1), CANDIDATES_AT_ONCE
        ):
            row, first, last = postings.matches(phrases[batch], slop)
            yield np.stack([phrase_idx[batch][row], first, last])


def _search_segment(segment: pa.Table, phrases: pa.Table, slop: int) -> pa.Table:
    documents = segment.filter(segment["doc_id"].is_valid()).sort_by(
        [("first_word", "ascending"), ("size", "ascending")]
    )
    posting_lists = segment.filter(segment["term"].is_valid())
    match_batches = (
        _match_phrases(posting_lists, phrases["words"].combine_chunks(), slop)
        if phrases
        else []
    )
    phrase_idx, first, last = np.concatenate(
        [np.empty((3, 0), np.int64), *match_batches], axis=1
    )
    doc_starts = documents["first_word"].to_numpy()
    doc_idx = np.searchsorted(doc_starts, first, "right") - 1
    end = last + 1 - doc_starts[doc_idx]
    matches = {
        "label": phrases["label"].take(phrase_idx),
        "doc_id": documents["doc_id"].take(doc_idx),
        "start": first - doc_starts[doc_idx],
        "end": end,
    }
    return pa.table(matches).filter(end <= documents["size"].to_numpy()[doc_idx])
