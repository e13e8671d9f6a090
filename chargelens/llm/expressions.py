"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargelens.functions.binding import bind_once

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(column, F.lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping regex matches, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def words(column: Column | str = "text") -> Column:
    """Split text on ASCII whitespace. Null text returns an empty array."""
    return extract_matches(text_or_empty(column), WORD_PATTERN)


def join_token_range(tokens: Column, start: Column, length: int) -> Column:
    """Join up to ``length`` tokens with spaces, beginning at the zero-based index ``start``.

    This and the helpers below use ``get`` because ``slice`` copies the whole array inside a lambda.
    """
    return F.concat_ws(
        " ", *(F.get(tokens, start + offset) for offset in range(length))
    )


def tokens_outside_spans(tokens: Column, spans: Column) -> Column:
    """Concatenate tokens before each span and after the last. Spans must be sorted and disjoint."""

    def build_segments(bound_tokens: Column) -> Column:
        def build_segment(span_idx: Column) -> Column:
            start = F.coalesce(F.get(spans, span_idx - 1)["end"], F.lit(0))
            end = F.coalesce(F.get(spans, span_idx)["start"], F.size(bound_tokens))
            indices = F.when(start < end, F.sequence(start, end - 1))
            return F.concat_ws(
                "", F.transform(indices, lambda i: F.get(bound_tokens, i))
            )

        return F.transform(F.sequence(F.lit(0), F.size(spans)), build_segment)

    return bind_once(tokens, build_segments)


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def running_totals(numbers: Column) -> Column:
    """Compute prefix sums of a non-empty array. Recursive doubling avoids quadratic appends."""
    steps = F.sequence(F.lit(0), F.floor(F.log2(F.size(numbers))).cast("int"))

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - stride)))

    return F.aggregate(steps, numbers, add_shifted)


def merged_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans in an array of structs sorted by ``start``.

    A merged span takes its other fields from its first span. The ends are sorted independently, so
    there is a gap exactly where a start exceeds the previous end.
    """

    def merge(pairs: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            has_gap = F.get(pairs, i)["span"]["start"] > F.get(pairs, i - 1)["end"]
            return F.coalesce(has_gap, F.lit(True))

        return F.zip_with(
            F.filter(pairs, lambda _, i: has_gap_before(i)),
            F.filter(pairs, lambda _, i: has_gap_before(i + 1)),
            lambda first, last: first["span"].withField("end", last["end"]),
        )

    return bind_once(
        F.arrays_zip(spans.alias("span"), F.sort_array(spans["end"]).alias("end")),
        merge,
    )
