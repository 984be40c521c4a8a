"""Utilities for running a BPE tokenizer once per distinct word instead of once per occurrence."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa

from churnmart.llm.blocks import (
    EncodedTerms,
    from_byte_buffers,
    encode_terms,
    to_byte_buffers,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Chunk cache capacity per Python worker, at about 150 bytes per entry.
REMEMBERED_CHUNKS = 600_000

# Pre-tokenizer regex for BPE with an end-of-word suffix. As with byte-level BPE, a match never
# extends from a visible character into whitespace.
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name))


def read_tokenizer(path: str) -> str:
    """Read a `tokenizers` file and return its JSON with truncation and padding disabled.

    Raises ValueError unless it is a BPE tokenizer whose output is unaffected by splitting the text
    with `split_chunks` first.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    pre_tokenizers = _pipeline_steps(spec["pre_tokenizer"], "pretokenizers")
    if not (
        spec["model"]["type"] == "BPE"
        and not spec["model"].get("dropout")
        and any(
            step["type"] == "Split" or step.get("use_regex") for step in pre_tokenizers
        )
        and all(
            map(
                _preserves_word_boundaries,
                _pipeline_steps(spec["normalizer"], "normalizers") + pre_tokenizers,
            )
        )
        and all(map(_is_plain_added_token, spec["added_tokens"]))
    ):
        raise ValueError(f"{path} is neither a byte-level BPE nor a BPE with word ends")
    return json.dumps(spec | {"truncation": None, "padding": None})


def _pipeline_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _preserves_word_boundaries(step: dict) -> bool:
    match step:
        case {"type": "NFC" | "Lowercase"} | {
            "type": "ByteLevel",
            "add_prefix_space": False,
        }:
            return True
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return True
        case {
            "type": "Split",
            "pattern": {"Regex": regex},
            "behavior": "Removed",
            "invert": True,
        }:
            return regex == WORD_END_PATTERN
    return False


def _is_plain_added_token(token: dict) -> bool:
    options = ("lstrip", "rstrip", "single_word", "normalized")
    return token["content"].split() == [token["content"]] and not any(
        map(token.get, options)
    )


def split_chunks(texts: pa.Array) -> EncodedTerms:
    """Split texts where ASCII whitespace follows a visible character; tokens never span chunks."""
    data, offsets = to_byte_buffers(texts)
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    splits = np.flatnonzero(is_space[1:] & (data[:-1] > 32)) + 1
    after_unicode_space = (data[splits - 1] > 127) & np.isin(
        data[splits - 2], UNICODE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[splits[~after_unicode_space]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return encode_terms(
        from_byte_buffers(data, boundaries), np.searchsorted(boundaries, offsets)
    )


class ChunkCache:
    """A bounded cache of per-chunk results that computes cache misses in batches."""

    def __init__(self, compute: Callable[[list[str]], Iterable]) -> None:
        self._compute = compute
        self._known: dict = {}

    def results(self, distinct_chunks: pa.Array) -> list:
        cache = self._known
        if len(cache) > REMEMBERED_CHUNKS:
            # Evict the newest entries, since frequent words tend to be cached first.
            for _ in range(len(cache) - REMEMBERED_CHUNKS * 3 // 4):
                cache.popitem()
        keys = distinct_chunks.to_numpy(zero_copy_only=False)
        values = list(map(cache.get, keys))
        for miss_indices in batched(
            [i for i, result in enumerate(values) if result is None], 2048
        ):
            texts = [keys[i].decode(errors="replace") for i in miss_indices]
            for i, result in zip(miss_indices, self._compute(texts), strict=True):
                values[i] = cache[keys[i]] = result
        return values
