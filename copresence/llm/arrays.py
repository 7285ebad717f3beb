"""Expressions over long arrays whose time grows little more than with their length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Items that are worked on together.
BLOCK = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def blocks(items: Column) -> Column:
    """An array cut into arrays of :data:`BLOCK` items; the last one is shorter or empty."""
    numbers = F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK).cast("int"))
    return F.transform(numbers, lambda b: F.slice(items, b * BLOCK + 1, F.lit(BLOCK)))


def earlier(values: Column, first: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each value, ``first`` merged with all values before it."""

    def fold(items: Column, start: Column) -> Column:
        return F.aggregate(items, start, lambda a, b: merge(a, b))

    def within(block: Column, start: Column) -> Column:
        return F.transform(block, lambda _, i: fold(F.slice(block, F.lit(1), i), start))

    def over(parts: Column) -> Column:
        def with_totals(totals: Column) -> Column:
            def place(block: Column, k: Column) -> Column:
                return let(fold(F.slice(totals, F.lit(1), k), first), lambda start: within(block, start))

            return F.flatten(F.transform(parts, place))

        return let(F.transform(parts, lambda block: fold(block, first)), with_totals)

    return let(let(values, blocks), over)
