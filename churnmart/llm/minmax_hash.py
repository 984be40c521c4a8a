"""Word shingles and their min-max hash signatures (Ji et al., 2013).

A random permutation of shingles gives two samples of a set, its minimum and its maximum. Each
matches between two sets with probability equal to their Jaccard similarity, so a signature needs
half as many permutations as plain MinHash. The two are negatively correlated, which also slightly
reduces the variance of the estimate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from churnmart.llm import blocks
from churnmart.llm.blocks import EncodedTerms


def _shingle_counts(words: EncodedTerms, shingle_size: int) -> np.ndarray:
    return np.where(words.sizes > 0, np.maximum(words.sizes - shingle_size + 1, 1), 0)


def _shingle_columns(words: EncodedTerms, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield one array per word position, holding every shingle's word code at that position.

    A text shorter than `shingle_size` is one shingle, padded with an out-of-vocabulary code.
    """
    counts = _shingle_counts(words, shingle_size)
    starts = blocks.concat_ranges(words.offsets[:-1], counts)
    ends = np.repeat(words.offsets[1:], counts)
    codes = np.append(words.codes, len(words.vocabulary))
    for position in range(shingle_size):
        yield codes[np.where(starts + position < ends, starts + position, -1)]


def shingle_sets(
    words: EncodedTerms, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle ids and their offsets.

    Shingles are dictionary-encoded, not hashed, so ids are collision-free but only comparable
    among these texts.
    """
    columns = _shingle_columns(words, shingle_size)
    shingle_ids = next(columns)
    for column in columns:
        pairs = pa.array((shingle_ids.astype(np.int64) << 32) | column)
        shingle_ids = pairs.dictionary_encode().indices.to_numpy()
    packed_keys = np.sort(
        (blocks.parent_indices(_shingle_counts(words, shingle_size)) << 32)
        | shingle_ids
    )
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
    return packed_keys & (2**32 - 1), np.searchsorted(
        packed_keys, np.arange(len(words.offsets)) << 32
    )


def shingle_hashes(
    words: EncodedTerms, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's 64-bit hash (stable across tasks) and the shingle count per text."""
    vocab_bytes, offsets = blocks.to_byte_buffers(words.vocabulary)
    word_hashes = blocks.RollingHash(vocab_bytes).of(offsets[:-1], offsets[1:])
    word_hashes = np.append(blocks.mix64(word_hashes), np.uint64(0))
    counts = _shingle_counts(words, shingle_size)
    hashes = np.zeros(counts.sum(), np.uint64)
    for column in _shingle_columns(words, shingle_size):
        hashes = hashes * blocks.GOLDEN_RATIO_64 + word_hashes[column]
    return blocks.mix64(hashes), counts


def compute_signatures(
    words: EncodedTerms, shingle_size: int, n_permutations: int
) -> np.ndarray:
    """Return one signature per text: the minimum hash under each permutation, then the maxima.

    A text with no words gets an all-zero signature.
    """
    hashes, counts = shingle_hashes(words, shingle_size)
    hashes = hashes.astype(np.uint32)
    # The hashes are already well mixed, so multiplying by an odd number is an adequate permutation.
    multipliers = (
        blocks.mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    starts = blocks.sizes_to_offsets(counts)[:-1][counts > 0]
    extrema = np.empty((2, n_permutations, len(starts)), np.uint32)
    permuted = np.empty_like(hashes)
    for i, multiplier in enumerate(multipliers):
        np.multiply(hashes, multiplier, out=permuted)
        np.minimum.reduceat(permuted, starts, out=extrema[0, i])
        np.maximum.reduceat(permuted, starts, out=extrema[1, i])
    signatures = np.zeros((len(counts), 2 * n_permutations), np.uint32)
    signatures[counts > 0] = extrema.reshape(2 * n_permutations, len(starts)).T
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int, rows_per_band: int) -> np.ndarray:
    """Return one 64-bit LSH bucket key per band for each signature."""
    banded = signatures[:, : n_bands * rows_per_band].reshape(
        len(signatures), n_bands, rows_per_band
    )
    keys = np.arange(n_bands, dtype=np.uint64) << 32
    for row in range(rows_per_band):
        keys = blocks.mix64(keys + banded[:, :, row])
    return keys.astype(np.int64)
