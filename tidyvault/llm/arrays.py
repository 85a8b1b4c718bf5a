"""Array expressions that scale near-linearly with array length."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Spark re-evaluates an expression at every reference, and once per element inside a lambda.
    Binding it to a lambda variable avoids the recomputation.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def slice_padded(items: Column, start: Column, length: Column | int) -> Column:
    """Return ``length`` items from the 0-based index ``start``, padded with nulls past the end.

    Inside a lambda, ``slice`` would copy the whole array on every call.
    """
    return F.transform(
        F.array_repeat(F.lit(0), length), lambda _, i: F.get(items, start + i)
    )


def array_sum(values: Column) -> Column:
    """Sum an array of integers, returning 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def running(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute prefix sums, or another associative scan, over an array without nulls.

    Each step doubles the range that an element covers, for O(n log n) operations in total.
    Appending to an accumulator would copy it for each element.
    """

    def scan_step(totals: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            totals,
            lambda total, i: F.coalesce(
                combine(total, F.get(totals, i - stride)), total
            ),
        )

    def prefix_scan(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(levels, array, scan_step)

    return let(values, prefix_scan)


def filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the items whose ``key`` occurs more than once. Equal keys must be adjacent."""

    def keep_adjacent_duplicates(array: Column) -> Column:
        return F.filter(
            array,
            lambda item, i: key(item).isin(
                key(F.get(array, i - 1)), key(F.get(array, i + 1))
            ),
        )

    return let(items, keep_adjacent_duplicates)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping spans into sorted, disjoint ``start, end`` spans.

    Ends are exclusive. Adjacent spans that do not overlap are not merged.
    """

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        def is_group_start(span: Column, i: Column) -> Column:
            return (i == 0) | (span["start"] >= F.get(max_ends, i - 1))

        def is_group_end(end: Column, i: Column) -> Column:
            return F.coalesce(F.get(sorted_spans, i + 1)["start"] >= end, F.lit(True))

        return F.zip_with(
            F.filter(sorted_spans, is_group_start),
            F.filter(max_ends, is_group_end),
            lambda span, end: F.struct(span["start"].alias("start"), end.alias("end")),
        )

    return let(
        F.sort_array(spans),
        lambda ordered: let(
            running(ordered["end"], F.greatest), lambda ends: merge(ordered, ends)
        ),
    )
