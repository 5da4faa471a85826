"""Native Spark expressions for finding, formatting and redacting text spans.

Offsets are zero-based code point indices with exclusive ends. All operations work within a row and
run in near-linear time in the text length, regardless of the number of spans.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

CONTEXT_CHARACTERS = 40


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once even if `body` uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def run_scan(initial: Column) -> Column:
        last_step = log2(size(initial) + 1).cast("int")
        return aggregate(sequence(lit(0), last_step), initial, scan_step)

    return let(values, run_scan)


def matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of `pattern`, which must not match an empty string.

    Each match has a `value`, `start` and `end`, plus `before` and `after` context that stops at
    adjacent matches. Offsets are cumulative sums of the match and gap lengths.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        strides = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            prefix_scan(strides, add),
            lambda end, i: struct(
                values[i].alias("value"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                right(gaps[i], lit(CONTEXT_CHARACTERS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        match_structs = let(
            split(text, pattern), lambda gaps: build_matches(values, gaps)
        )
        return array_or_empty(size(values) > 0, match_structs)

    return let(regexp_extract_all(text, lit(pattern), 0), build_matches_or_empty)


def array_or_empty(condition: Column, elements: Column) -> Column:
    """Return `elements` if `condition` is true, otherwise an empty array without evaluating it."""
    return when(condition, elements).otherwise(array())


def span(kind: Column, match: Column) -> Column:
    return struct(
        kind.alias("kind"), match["start"].alias("start"), match["end"].alias("end")
    )


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start offset, breaking ties by the order of `kinds`."""
    kind_order = lit(list(kinds))
    keyed_spans = transform(
        spans,
        lambda s: struct(
            s["start"], array_position(kind_order, s["kind"]), s.alias("span")
        ),
    )
    return sort_array(keyed_spans)["span"]


def filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with `[KIND]`. Spans must be sorted; overlapping spans share one marker."""

    def build_redacted_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so slicing does not need to scan from the start of the text.
            segment = substr(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit("\ufeff".encode("utf-32-be")), segment), "UTF-32")

        def redact_span(s: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            marker = concat(lit("["), upper(s["kind"]), lit("]"))
            return when(
                s["start"] >= prev_end, concat(slice_text(prev_end, s["start"]), marker)
            )

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, redact_span), ""), suffix)

    redacted = let(
        encode(text, "UTF-32"),
        lambda utf32: let(
            prefix_scan(spans["end"], greatest),
            lambda ends: build_redacted_text(utf32, ends),
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)
