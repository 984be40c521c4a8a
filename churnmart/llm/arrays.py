"""Array and text expressions for row-level operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark re-evaluates an expression inside a lambda for each element, even a column aliased in an
    earlier `select`. On long texts that makes linear work quadratic.
    """
    return F.transform(F.array(value), body)[0]


def filter_with_neighbours(
    values: Column, predicate: Callable[[Column, Column, Column], Column]
) -> Column:
    """Filter an array by `predicate(previous, element, next)`; neighbours may be null."""
    return let(
        values,
        lambda xs: F.filter(
            xs, lambda x, i: predicate(F.get(xs, i - 1), x, F.get(xs, i + 1))
        ),
    )


def scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of integers. `combine` must be associative with identity 0.

    Each pass doubles the stride, so the cost is n log n; appending to an array would be quadratic.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def run_scan(xs: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.array_size(xs) + 1).cast("int"))
        return F.aggregate(levels, xs, scan_step)

    return let(values, run_scan)


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def replace_byte_spans(
    text: Column, spans: Column, replacer: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text with `replacer(span)`.

    Spans have the fields `byte_start` and `byte_end` and must be sorted by start. Overlapping
    spans are merged and use the first span's replacement.
    """

    def rebuild_text(context: Column) -> Column:
        def previous_end(index: Column) -> Column:
            return F.coalesce(F.get(context["ends"], index - 1), F.lit(0))

        def slice_text(start: Column, end: Column) -> Column:
            return F.substring(context["bytes"], start + 1, end - start).cast("string")

        def build_segment(span: Column, index: Column) -> Column:
            gap = slice_text(previous_end(index), span["byte_start"])
            return F.when(
                span["byte_start"] >= previous_end(index), F.concat(gap, replacer(span))
            )

        suffix = slice_text(
            previous_end(F.array_size(context["spans"])), F.length(context["bytes"])
        )
        return F.concat(
            F.array_join(F.transform(context["spans"], build_segment), ""), suffix
        )

    def replace(matches: Column) -> Column:
        ends = scan(matches["byte_end"], F.greatest).alias("ends")
        context = F.struct(
            text.cast("binary").alias("bytes"), matches.alias("spans"), ends
        )
        return F.when(F.array_size(matches) > 0, let(context, rebuild_text)).otherwise(
            text
        )

    return let(spans, replace)
