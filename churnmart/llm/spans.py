"""Per-row, linear-time extraction of regex matches with their offsets and context."""

from __future__ import annotations

from collections.abc import Iterable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnmart.llm.arrays import let, scan

CONTEXT_CHARACTERS = 48
DIGIT_PATTERN = "[0-9]"


class CandidateGenerator(NamedTuple):
    """A Java regex that finds candidate spans of one kind. It runs only on texts that match `hint`,
    a cheaper prefilter regex that must match every text containing such a span.
    """

    kind: str
    pattern: str
    hint: str = DIGIT_PATTERN


def find_spans(text: Column, generators: Iterable[CandidateGenerator]) -> Column:
    """Return the leftmost non-overlapping matches of each generator.

    Spans from different generators may overlap. Each has `kind`, `value`, `start` and `end` (in
    code points, end exclusive), `byte_start`, `byte_end`, and the context `before` and `after` it.
    """
    generators = list(generators)
    hints = list(dict.fromkeys(generator.hint for generator in generators))

    def extract_matches(generator: CandidateGenerator, hint_matches: Column) -> Column:
        def with_gaps(values: Column) -> Column:
            gaps = F.split(text, generator.pattern).alias("gaps")
            matches = F.struct(
                F.lit(generator.kind).alias("kind"), values.alias("values"), gaps
            )
            return F.when(F.array_size(values) > 0, matches)

        values = F.regexp_extract_all(text, F.lit(generator.pattern), 0)
        return F.when(hint_matches[hints.index(generator.hint)], let(values, with_gaps))

    matches_by_generator = let(
        F.array(*(text.rlike(hint) for hint in hints)),
        lambda hint_matches: F.array(
            *(extract_matches(generator, hint_matches) for generator in generators)
        ),
    )
    return F.flatten(
        F.transform(F.filter(matches_by_generator, F.isnotnull), _with_offsets)
    )


def _with_offsets(found: Column) -> Column:
    """Build spans, deriving offsets from match and gap lengths since Spark does not report them."""
    values, gaps = found["values"], found["gaps"]

    def compute_end_offsets(length_fn) -> Column:
        return scan(
            F.transform(values, lambda v, i: length_fn(F.get(gaps, i)) + length_fn(v)),
            add,
        )

    def build_span(value: Column, index: Column, end_offsets: Column) -> Column:
        end = F.get(end_offsets[0], index)
        byte_end = F.get(end_offsets[1], index)
        before = F.concat_ws("", F.get(values, index - 1), F.get(gaps, index))
        after = F.concat_ws("", F.get(gaps, index + 1), F.get(values, index + 1))
        return F.struct(
            found["kind"].alias("kind"),
            value.alias("value"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            (byte_end - F.octet_length(value)).alias("byte_start"),
            byte_end.alias("byte_end"),
            F.right(before, F.lit(CONTEXT_CHARACTERS)).alias("before"),
            F.left(after, F.lit(CONTEXT_CHARACTERS)).alias("after"),
        )

    return let(
        F.array(compute_end_offsets(F.length), compute_end_offsets(F.octet_length)),
        lambda end_offsets: F.transform(
            values, lambda value, index: build_span(value, index, end_offsets)
        ),
    )


def finding(span: Column, probability: Column) -> Column:
    """Build a finding from a span's offsets, kind and probability, omitting all of its text."""
    offsets = (
        span[name].alias(name) for name in ("start", "end", "byte_start", "byte_end")
    )
    return F.struct(
        *offsets, span["kind"].alias("kind"), probability.alias("probability")
    )


def drop_nested_spans(findings: Column) -> Column:
    """Drop findings contained in another finding and sort the rest by start offset.

    Among findings with identical offsets, keep the one with the highest probability.
    """

    def sort_key(found: Column) -> Column:
        keys = (found["start"], -found["end"], -found["probability"])
        return F.struct(
            *(key.alias(f"by_{n}") for n, key in enumerate(keys)), found.alias("it")
        )

    def drop_contained(sorted_findings: Column) -> Column:
        def filter_by_end(running_max_end: Column) -> Column:
            return F.filter(
                sorted_findings,
                lambda f, i: (i == 0) | (f["end"] > F.get(running_max_end, i - 1)),
            )

        return let(scan(sorted_findings["end"], F.greatest), filter_by_end)

    return let(F.sort_array(F.transform(findings, sort_key))["it"], drop_contained)


def keyword_distance(before: Column, keywords: str) -> Column:
    """Count the words between the nearest preceding keyword and the span, or return 9 if none."""
    parts = F.split(
        F.lower(before), rf"(?<![a-z])(?:{'|'.join(keywords.split())})s?(?![a-z])"
    )
    return let(
        parts,
        lambda p: F.when(
            F.array_size(p) > 1,
            F.regexp_count(F.element_at(p, -1), F.lit(r"[\p{L}\p{N}]+")),
        ).otherwise(9),
    )
