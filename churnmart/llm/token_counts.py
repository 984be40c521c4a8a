"""Exact token counting that skips BPE merges for known single-token words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from churnmart.llm.blocks import MEGABYTE, iter_blocks
from churnmart.llm.documents import select_texts
from churnmart.llm.tokenizing import ChunkCache, split_chunks, read_tokenizer


def find_single_token_words(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens that encode to exactly one token.

    Vocabulary membership is not sufficient, because the merge order can make an entry unreachable.
    Each entry is therefore encoded once on its own, before any text is read.
    """
    model = tokenizer.model
    suffix = model.end_of_word_suffix or ""
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    words = (entry.removesuffix(suffix) for entry in vocab if entry.endswith(suffix))
    return frozenset(word for word in words if len(model.tokenize(word)) == 1)


class TokenCounter:
    """Counts single-token words directly and runs BPE merges only on the remaining pre-tokens."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._whole = find_single_token_words(self._tokenizer)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._markers = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def count(self, texts: pa.Array) -> np.ndarray:
        chunks = split_chunks(texts)
        return chunks.totals(np.array(self._memo.results(chunks.vocabulary), np.int64))

    @cached_property
    def _memo(self) -> ChunkCache:
        return ChunkCache(self._count_each)

    def _count_each(self, texts: list[str]) -> Iterator[int]:
        tokenizer = self._tokenizer
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = tokenizer.model.tokenize
        for text in texts:
            segments = self._markers.split(text)
            n_tokens = len(segments) - 1
            for segment in segments:
                for pre_token, _ in pre_tokenize(normalize(segment)):
                    n_tokens += (
                        1 if pre_token in self._whole else len(tokenize(pre_token))
                    )
            yield n_tokens


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row, without a shuffle.

    Counts match the `tokenizers` library with no special tokens added; a special token already in
    the text counts as one. Null and empty texts have 0 bytes and 0 tokens, and long texts are not
    truncated. Rows with null or duplicate IDs are processed independently, empty input yields
    empty output, and extra columns are ignored.
    """
    # The broadcast size is bounded by the vocabulary. Workers reuse the counter and its cache
    # across tasks.
    counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(read_tokenizer(tokenizer_file))
    )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, 4 * MEGABYTE):
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()),
                    "n_tokens": counter.value.count(block["text"]),
                }
            )

    return select_texts(docs).mapInArrow(
        count_batches, "doc_id long, n_bytes long, n_tokens long"
    )
