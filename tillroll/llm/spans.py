"""Finding and replacing spans of a text with built-in functions, within the row.

Offsets are code points from 0, and ends are exclusive. The work grows with the text plus its
spans rather than with their product, so a very long text full of matches is safe.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

CONTEXT_CHARS = 40


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often and in whatever loop `body` uses it."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine each integer with all before it, doubling the reach per step. 0 must be neutral."""

    def doubled(totals: Column, step: Column) -> Column:
        reach = F.pow(2, step).cast("int")
        return transform(
            totals,
            lambda total, i: combine(total, coalesce(get(totals, i - reach), lit(0))),
        )

    def scanned(values: Column) -> Column:
        steps = sequence(lit(0), length(F.bin(size(values))) - 1)
        return aggregate(steps, values, doubled)

    return let(values, scanned)


def find_matches(text: Column, pattern: str) -> Column:
    """A pattern's leftmost matches that don't overlap, or null if there are none.

    Each has its `start`, `end` and `value`, and the context `before` and `after` it, which
    reaches no further than the neighbouring matches.
    """

    def located(values: Column, gaps: Column) -> Column:
        def match(end: Column, i: Column) -> Column:
            value = get(values, i)
            return struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
                right(get(gaps, i), lit(CONTEXT_CHARS)).alias("before"),
                left(get(gaps, i + 1), lit(CONTEXT_CHARS)).alias("after"),
            )

        strides = transform(
            values, lambda value, i: length(get(gaps, i)) + length(value)
        )
        return transform(prefix_scan(strides, lambda a, b: a + b), match)

    def if_any(values: Column) -> Column:
        found = let(split(text, pattern), lambda gaps: located(values, gaps))
        return when(size(values) > 0, found)

    return let(regexp_extract_all(text, lit(pattern), 0), if_any)


def sort_spans(spans: Column) -> Column:
    """Spans by start, longer ones first, each as `span` beside the `reach` of those before it."""

    def keyed(span: Column) -> Column:
        return struct(span["start"].alias("start"), -span["end"], span.alias("span"))

    def with_reach(ordered: Column, reaches: Column) -> Column:
        def placed(span: Column, i: Column) -> Column:
            reach = coalesce(get(reaches, i - 1), lit(0))
            return struct(span.alias("span"), reach.alias("reach"))

        return transform(ordered, placed)

    return let(
        sort_array(transform(spans, keyed))["span"],
        lambda ordered: let(
            prefix_scan(ordered["end"], greatest), lambda r: with_reach(ordered, r)
        ),
    )


def replace_spans(
    text: Column, spans: Column, tag: Callable[[Column], Column]
) -> Column:
    """Replace each span by its `tag`. Overlapping spans all go, and nested ones get no tag."""

    def spliced(placed: Column, wide: Column) -> Column:
        # With four bytes to a character, a cut takes no scan from the start of the text.
        def between(start: Column, end: Column) -> Column:
            part = substr(wide, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), part), "UTF-32")

        outer = F.filter(placed, lambda one: one["span"]["end"] > one["reach"])
        pieces = transform(
            outer,
            lambda one: concat(
                between(one["reach"], one["span"]["start"]), tag(one["span"])
            ),
        )
        rest = between(array_max(placed["span"]["end"]), shiftright(length(wide), 2))
        return concat(array_join(pieces, ""), rest)

    def replaced(placed: Column) -> Column:
        changed = let(encode(text, "UTF-32"), lambda wide: spliced(placed, wide))
        return when(size(placed) > 0, changed).otherwise(text)

    return let(sort_spans(spans), replaced)
