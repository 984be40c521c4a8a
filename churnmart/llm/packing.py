"""Pack tokenized documents into fixed-length training sequences.

Each document fills as many full sequences as it can. The remainder, its tail, is kept in one piece
where possible. Only the histogram of tail lengths is collected to the driver: `cutting_stock` turns
it into patterns, and the k-th tail of each length is assigned the k-th position for that length.
"""

from __future__ import annotations

import os
import struct
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from churnmart.llm import blocks
from churnmart.llm.cutting_stock import Pattern, solve_cutting_stock
from churnmart.llm.documents import select_unique_texts
from churnmart.llm.tokenizing import ChunkCache, split_chunks, read_tokenizer
from churnmart.sources.scratch import materialize

# Token ids are little-endian unsigned 32-bit integers in a binary column.
ID_BYTES = 4

# Target shard size for ranking documents, which avoids skew when many have the same length.
DOCUMENTS_PER_SHARD = 1_000_000
MIN_SHARDS = 64


class Slot(NamedTuple):
    """Positions allocated to the tails of one length with a rank in [`first_rank`, `end_rank`).

    Positions are global token offsets across all sequences. Starting at `origin`, `per_step` tails
    are placed contiguously, and that layout repeats every `stride` tokens.
    """

    tail: int
    first_rank: int
    end_rank: int
    origin: int
    per_step: int
    stride: int


class DocumentEncoder:
    """Encodes full texts as token ids, appending a separator to each."""

    def __init__(self, tokenizer_json: str, separator_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._separator = struct.pack("<I", separator_id)

    def encode(self, texts: pa.Array) -> pa.Array:
        chunks = split_chunks(texts)
        ids = pa.array(
            [*self._memo.results(chunks.vocabulary), self._separator], pa.binary()
        )
        codes = np.insert(chunks.codes, chunks.offsets[1:], len(chunks.vocabulary))
        data, offsets = blocks.to_byte_buffers(ids.take(codes))
        return blocks.from_byte_buffers(
            data, offsets[blocks.sizes_to_offsets(chunks.sizes + 1)]
        ).cast(pa.binary())

    @cached_property
    def _memo(self) -> ChunkCache:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return ChunkCache(self._encode_each)

    @cached_property
    def _token_bytes(self) -> np.ndarray | None:
        """The byte length of each token's text, by id; None if the tokenizer alters the text."""
        tokenizer = self._tokenizer
        if tokenizer.normalizer or not isinstance(tokenizer.pre_tokenizer, ByteLevel):
            return None
        if (
            tokenizer.model.end_of_word_suffix
            or tokenizer.model.continuing_subword_prefix
        ):
            return None
        sizes = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        added_tokens = tokenizer.get_added_tokens_decoder()
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")

    def _encode_each(self, texts: list[str]) -> Iterator[bytes]:
        """Encode each text, batching words into a single tokenizer call where possible.

        Per-call overhead costs as much as a word's BPE merges, so words are concatenated whenever
        the resulting ids can be split at the word boundaries.
        """
        ids_by_word = {}
        if self._token_bytes is not None:
            words = [
                text for text in texts if text[0] in " \n" and not text[-1].isspace()
            ]
            ids = self._ids("".join(words))
            byte_offsets = blocks.sizes_to_offsets(
                [len(word.encode()) for word in words]
            )
            token_offsets = np.searchsorted(
                blocks.sizes_to_offsets(self._token_bytes[ids]), byte_offsets
            )
            ids_by_word = dict(
                zip(
                    words,
                    blocks.from_byte_buffers(ids, ID_BYTES * token_offsets).to_numpy(
                        False
                    ),
                )
            )
        return (ids_by_word.get(text) or self._ids(text).tobytes() for text in texts)


def tokenize(docs: DataFrame, tokenizer_file: str, separator_id: int = 0) -> DataFrame:
    """Return `doc_id`, `doc_tokens` and `ids` for each document, including the separator token.

    Input is deduplicated as in `deduplicate_documents`.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_encoder = sc.broadcast(
        DocumentEncoder(read_tokenizer(tokenizer_file), separator_id)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks.iter_blocks(batches, 4 * blocks.MEGABYTE):
            ids = broadcast_encoder.value.encode(block["text"])
            yield pa.record_batch({"doc_id": block["doc_id"], "ids": ids})

    encoded = select_unique_texts(docs).mapInArrow(
        encode_batches, "doc_id long, ids binary"
    )
    return encoded.select(
        "doc_id", _integer_divide(F.length("ids"), ID_BYTES).alias("doc_tokens"), "ids"
    )


def allocate_slots(
    plan: Counter[Pattern], capacity: int, max_padding: float
) -> tuple[list[Slot], int]:
    """Return the slots for a cutting plan and the number of sequences that they fill.

    Some histograms cannot be packed efficiently, such as tails that all fill 60% of a sequence.
    While padding exceeds `max_padding`, the patterns with the most padding are discarded, and their
    tails are concatenated and split at sequence boundaries.
    """
    slots: list[Slot] = []
    next_rank: Counter[int] = Counter()
    unpacked_counts: Counter[int] = Counter()
    position = 0
    padding_budget = max_padding * capacity * plan.total()

    def add_slot(
        tail: int, count: int, origin: int, per_step: int, stride: int
    ) -> None:
        slots.append(
            Slot(
                tail, next_rank[tail], next_rank[tail] + count, origin, per_step, stride
            )
        )
        next_rank[tail] += count

    for pattern in sorted(plan, key=lambda lengths: (-sum(lengths), lengths)):
        n_sequences, origin = plan[pattern], position
        padding_budget -= n_sequences * (capacity - sum(pattern))
        for tail, per_sequence in Counter(pattern).items():
            if padding_budget < 0:
                unpacked_counts[tail] += per_sequence * n_sequences
            else:
                add_slot(
                    tail, per_sequence * n_sequences, origin, per_sequence, capacity
                )
                origin += per_sequence * tail
        position += capacity * n_sequences if padding_budget >= 0 else 0
    for tail, count in unpacked_counts.items():
        add_slot(tail, count, position, 1, tail)
        position += tail * count
    return slots, -(-position // capacity)


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _with_prefix_sum(
    df: DataFrame, group_cols: list[str], value: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of `value` per group, ordered by `shard` and `doc_id`."""

    def preceding_window(partition_cols: list[str], order_col: str):
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    shard_totals = df.groupBy(*group_cols, "shard").agg(F.sum(value).alias("amount"))
    shard_offset = F.zeroifnull(
        F.sum("amount").over(preceding_window(group_cols, "shard"))
    )
    local_prefix_sum = F.zeroifnull(
        F.sum(value).over(preceding_window([*group_cols, "shard"], "doc_id"))
    )
    offsets = shard_totals.select(*group_cols, "shard", shard_offset.alias(output_col))
    return df.join(offsets, [*group_cols, "shard"]).withColumn(
        output_col, F.col(output_col) + local_prefix_sum
    )


def place_documents(
    doc_sizes: DataFrame, capacity: int, max_padding: float, tolerance: float
) -> DataFrame:
    """Assign documents to sequence positions based on their `doc_tokens`.

    Returns `doc_id` and `pieces` (start, length, sequence_id, offset).
    """
    tail, n_full = F.col("tail"), F.col("whole")
    doc_sizes = doc_sizes.select(
        "doc_id",
        (F.col("doc_tokens") % capacity).alias("tail"),
        _integer_divide(F.col("doc_tokens"), capacity).alias("whole"),
    )
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in doc_sizes.groupBy("tail").count().collect():
        demand[length] = count
    n_shards = max(MIN_SHARDS, int(demand.sum()) // DOCUMENTS_PER_SHARD)
    demand[0] = 0
    slots, n_tail_sequences = allocate_slots(
        solve_cutting_stock(demand, tolerance), capacity, max_padding
    )
    columns = np.array(slots, np.int64).reshape(-1, len(Slot._fields)).T
    slot_table = doc_sizes.sparkSession.createDataFrame(
        pa.table(list(columns), Slot._fields)
    )

    ranked = doc_sizes.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), F.lit(n_shards))
    )
    ranked = _with_prefix_sum(ranked, [], n_full, "whole_before")
    ranked = _with_prefix_sum(ranked, ["tail"], F.lit(1), "rank")
    in_slot = F.col("rank").between(F.col("first_rank"), F.col("end_rank") - 1)
    slot_table = F.broadcast(slot_table.withColumnRenamed("tail", "slot_tail"))
    with_slots = ranked.join(slot_table, (tail == F.col("slot_tail")) & in_slot, "left")

    def build_piece(start: Column, length: Column, position: Column) -> Column:
        return F.struct(
            start.alias("start"),
            length.cast("long").alias("length"),
            _integer_divide(position, capacity).alias("sequence_id"),
            (position % capacity).alias("offset"),
        )

    rank_in_slot = F.col("rank") - F.col("first_rank")
    per_step = F.col("per_step")
    tail_position = (
        F.col("origin")
        + _integer_divide(rank_in_slot, per_step) * F.col("stride")
        + rank_in_slot % per_step * tail
    )
    first_length = F.least(tail, capacity - tail_position % capacity)
    tail_pieces = F.array(
        build_piece(n_full * capacity, first_length, tail_position),
        build_piece(
            n_full * capacity + first_length,
            tail - first_length,
            tail_position + first_length,
        ),
    )
    first_full_id = n_tail_sequences + F.col("whole_before")
    full_pieces = F.transform(
        F.filter(F.sequence(F.lit(0), n_full), lambda i: i < n_full),
        lambda i: build_piece(
            i * capacity, F.lit(capacity), (first_full_id + i) * capacity
        ),
    )
    pieces = F.concat(
        full_pieces, F.filter(tail_pieces, lambda piece: piece["length"] > 0)
    )
    return with_slots.select("doc_id", pieces.alias("pieces"))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    separator_id: int = 0,
    max_padding: float = 0.01,
    tolerance: float = 0.001,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The columns are `doc_id`, `doc_tokens`, `start`, `length`, `sequence_id`, `offset` and `ids`.

    Every token belongs to exactly one piece. Sequences are numbered from 0 and filled from offset 0
    without gaps, and the layout does not depend on how the input is partitioned. `tolerance` is
    the optimality gap at which the linear program may stop.

    Input is deduplicated as in `deduplicate_documents`. A null or empty text yields only the
    separator, a long one spans multiple sequences, and tails of equal length are ranked by a hash
    of `doc_id`. Empty input gives empty output, and other columns are ignored.
    """
    tokens = materialize(tokenize(docs, tokenizer_file, separator_id), "token-ids")
    placements = place_documents(tokens, capacity, max_padding, tolerance)
    ids = F.substring("ids", F.col("start") * ID_BYTES + 1, F.col("length") * ID_BYTES)
    return (
        tokens.join(placements.hint("shuffle_hash"), "doc_id")
        .select("doc_id", "doc_tokens", F.inline("pieces"), "ids")
        .withColumn("ids", ids)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence.

    Returns `sequence_id`, `n_tokens`, `doc_ids`, their `offsets`, and `ids`. The ids are padded to
    `capacity` unless the token count is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    n_tokens = F.col("n_tokens")
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_ids = F.rpad(ids, capacity * ID_BYTES, F.lit(struct.pack("<I", pad_id)))
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.when(F.bit_count(n_tokens) == 1, ids).otherwise(padded_ids).alias("ids"),
        )
    )
