"""Lexicon and regex labelling functions for weakly supervised toxicity detection.

A *term* is a lower-case word, or a stem of 3 to 7 characters followed by `*`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from churnmart.llm import blocks

STEM_LENGTHS = range(3, 8)


class TextBlock:
    """A batch of texts, tokenised once and shared by all labelling functions."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts
        self.words = blocks.split_words(texts, blocks.BY_PUNCTUATION)

    @cached_property
    def forms(self) -> list[pa.Array]:
        """The lower-cased vocabulary, then one array per stem length (null for shorter words)."""
        lower = pc.utf8_lower(self.words.vocabulary).cast(pa.string())
        lengths, forms = pc.utf8_length(lower), [lower]
        for length in STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(lower, 0, length), "*", ""
            )
            forms.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
        return forms

    def occurrences(self, terms: Sequence[str] | pa.Array) -> tuple[np.ndarray, ...]:
        """Return the text indices, term indices and counts of all matching (text, term) pairs."""
        term_array = pa.array(terms, pa.string())
        term_ids = (
            pc.index_in(pa.concat_arrays(self.forms), term_array)
            .fill_null(-1)
            .to_numpy()
        )
        term_ids = term_ids.reshape(len(self.forms), len(self.words.vocabulary))
        positions = np.flatnonzero((term_ids >= 0).any(axis=0)[self.words.codes])
        text_ids = np.searchsorted(self.words.offsets, positions, "right") - 1
        term_ids = term_ids[:, self.words.codes[positions]]
        pairs, counts = np.unique(
            ((text_ids << 32) | term_ids)[term_ids >= 0], return_counts=True
        )
        return pairs >> 32, pairs & (2**32 - 1), counts


@dataclass(frozen=True)
class Lexicon:
    """A labelling function that fires when its terms reach both `min_hits` and `min_share`.

    `min_hits` counts matches, and `min_share` is a fraction of the text's words. `trust` is only
    the initial estimate of the function's accuracy.
    """

    name: str
    terms: Sequence[str]
    trust: float
    min_hits: int = 1
    min_share: float = 0.0


@dataclass(frozen=True)
class Pattern:
    """A labelling function that fires when its RE2 pattern matches anywhere in the text."""

    name: str
    pattern: str
    trust: float


LabellingFunction = Lexicon | Pattern

# Seed lexicons of common abusive terms. Corpus-specific lexicons are mined from the corpus labels.
INSULTS = "idiot* moron* imbecil* cretin* stupid dumbass loser losers jerk clown clowns".split()
CONTEMPT = (
    "worthless pathetic disgusting scum scumbag trash vermin filth subhuman".split()
)
PROFANITY = "fuck* shit shitty bitch* asshole* bastard* cunt* dickhead wanker*".split()
FOREIGN_INSULTS = (
    "arschloch dummkopf abschaum connard* salope* crétin* gilipollas pendejo*".split()
)

DEFAULT_LABELLING_FUNCTIONS: tuple[LabellingFunction, ...] = (
    Lexicon("insults", INSULTS, 0.6),
    Lexicon("contempt", CONTEMPT, 0.5),
    Lexicon("profanity", PROFANITY, 0.6),
    Lexicon("foreign_insults", FOREIGN_INSULTS, 0.6),
    Lexicon(
        "dense_abuse", INSULTS + CONTEMPT + PROFANITY + FOREIGN_INSULTS, 0.9, 2, 0.005
    ),
    Pattern(
        "name_calling",
        r"(?i)\byou(?:'re| are)? (?:an? |so )?(?:idiot|moron|stupid|ugly)",
        0.9,
    ),
    Pattern(
        "threat",
        r"(?i)\b(?:kill|hurt|strangle|destroy) (?:you|yourself)\b|\bgo die\b",
        0.8,
    ),
    Pattern(
        "dismissal", r"(?i)\b(?:shut up|get lost|go to hell|nobody likes you)\b", 0.5
    ),
    Pattern(
        "masked_word",
        r"(?i)\b(?:f[*#]+c?k|sh[*#1]t|b[*#1]tch|[i1]d[i1]0t|m0r[o0]n)",
        0.7,
    ),
)


def apply_labelling_functions(
    block: TextBlock, lfs: Sequence[LabellingFunction]
) -> np.ndarray:
    """Return one bitmask per text, with bit j set if labelling function j fires."""
    terms = sorted({term for lf in lfs if isinstance(lf, Lexicon) for term in lf.terms})
    text_ids, term_ids, counts = block.occurrences(terms)
    bitmasks = np.zeros(len(block.texts), np.int64)
    for bit, lf in enumerate(lfs):
        if isinstance(lf, Lexicon):
            hits = np.bincount(
                text_ids, counts * np.isin(terms, lf.terms)[term_ids], len(bitmasks)
            )
            fires = hits >= np.maximum(lf.min_hits, lf.min_share * block.words.sizes)
        else:
            fires = pc.match_substring_regex(block.texts, lf.pattern)
        bitmasks |= np.asarray(fires, np.int64) << bit
    return bitmasks
