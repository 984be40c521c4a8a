"""Helpers for vectorized processing of text batches as flat arrays.

A ragged array is stored as a values array and an offsets array: item `i` contains the values from
`offsets[i]` up to, but excluding, `offsets[i + 1]`.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEGABYTE = 2**20

# Byte translation tables that lowercase A-Z and map word delimiters to whitespace.
BY_WHITESPACE = bytes(range(256)).lower()
BY_PUNCTUATION = bytes(
    b if b > 127 or bytes([b]).isalnum() else 32 for b in BY_WHITESPACE
)

# 2**64 divided by the golden ratio: an odd multiplier that spreads low bits over the high ones.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class EncodedTerms(NamedTuple):
    """The ordered terms of a batch of texts, dictionary-encoded as indices into `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the values of each text's terms, given one value per vocabulary entry."""
        return segment_sums(values[self.codes], self.offsets)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent item's index for each value in a ragged array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each item of a ragged array; empty items sum to 0."""
    non_empty = np.diff(offsets) > 0
    result = np.zeros(len(non_empty), np.result_type(values, np.int64))
    result[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=result.dtype
    )
    return result


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices, each exceeding the target by at most its last item."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_blocks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks with about `target_bytes` of text to bound memory use. Texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        yield from (batch[rows] for rows in slice_by_size(sizes, target_bytes))
    release_memory()


def release_memory() -> None:
    """Release freed memory to the operating system.

    Python workers outlive their tasks, and their allocators retain freed memory. In a chain of
    operators, each worker would stay at its peak usage while the executor needs that memory.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the data. This is the inverse of `to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def encode_terms(terms: pa.Array, offsets: np.ndarray) -> EncodedTerms:
    encoded = terms.dictionary_encode()
    return EncodedTerms(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_words(texts: pa.Array, translation: bytes) -> EncodedTerms:
    """Tokenize texts using the `BY_WHITESPACE` or `BY_PUNCTUATION` translation table."""
    data, offsets = to_byte_buffers(texts)
    normalized = from_byte_buffers(data.tobytes().translate(translation), offsets).view(
        pa.large_string()
    )
    tokens = pc.ascii_split_whitespace(normalized)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return encode_terms(
        tokens.values.filter(is_word),
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every input bit affects all output bits."""
    for shift in (32, 29):
        values = (values ^ (values >> shift)) * GOLDEN_RATIO_64
    return values ^ (values >> 32)


class RollingHash:
    """Computes the 64-bit polynomial hash of any slice of a byte array in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
        symbols = mix64(np.arange(1, 257, dtype=np.uint64))[data]
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            symbols * np.cumprod(np.full(len(data), GOLDEN_RATIO_64)),
            out=self._prefixes[1:],
        )
        self._unshift = np.cumprod(np.full(len(data) + 1, inverse))

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return (self._prefixes[ends] - self._prefixes[starts]) * self._unshift[starts]
