"""Small expressions over event kinds, times and closed intervals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from copresence.schema import ENTER, EXIT


def enter_time(kind: str = "kind", ts: str = "ts") -> Column:
    """The event time when the event is an enter, else null."""
    return F.when(F.col(kind) == ENTER, F.col(ts))


def exit_time(kind: str = "kind", ts: str = "ts") -> Column:
    """The event time when the event is an exit, else null."""
    return F.when(F.col(kind) == EXIT, F.col(ts))


def overlaps(lo: Column, hi: Column, entry: Column, exit_: Column) -> Column:
    """Closed-interval overlap of a window and a visit; touching counts.

    The window's ends may come in either order: an exit paired with a later
    enter still spans the time between them.
    """
    return (F.least(lo, hi) <= exit_) & (F.greatest(lo, hi) >= entry)


def drop_first(values: Column, k: Column) -> Column:
    """The array without its first ``k`` items; a negative ``k`` drops none."""
    start = F.greatest(k, F.lit(0)) + 1
    return F.slice(values, start, F.greatest(F.size(values) - start + 1, F.lit(0)))
