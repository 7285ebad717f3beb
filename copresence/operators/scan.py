"""Ordered scans over groups of any size, and expansion of counted rows.

Pairing times into visits, pairing enters with exits and sweeping windows over
visits all need, per group, an aggregate over the rows that come *before* a
row in time or position order: a prefix sum, a running maximum, the last value
seen.  A plain ``Window.partitionBy(group).orderBy(order)`` puts a whole group
into one task, so one busy station or one phone with a third of all rows
would stall the job.

:func:`prefix_scan` splits every group into buckets of at most ``2**bits``
distinct order values (``order >> bits``), scans each bucket with a window,
summarises each bucket into one row, scans the summaries (a group of ``n``
distinct values has ``n / 2**bits`` of them) and joins the carried prefix
back.  No task ever holds more than one bucket of one group,
whatever the skew.  Callers collapse repeated order values first (a count
column), which also removes any skew from exact copies.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BUCKET = "_scan_bucket"

DEFAULT_BUCKET_BITS = 16


@dataclass(frozen=True)
class Agg:
    """One prefix aggregate.

    ``fn`` is ``"sum"``, ``"max"`` or ``"last"`` (last non-null value in
    order).  ``inclusive`` includes the rows whose order value equals the
    current row's; otherwise only strictly smaller order values count.
    A ``sum`` over no rows is 0; ``max`` and ``last`` over no rows are null.
    """

    out: str
    fn: str
    col: str
    inclusive: bool = True


def _frame(window: Window, inclusive: bool) -> Window:
    return window.rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def _window_agg(fn: str, col: Column) -> Column:
    if fn == "sum":
        return F.sum(col)
    if fn == "max":
        return F.max(col)
    if fn == "last":
        return F.last(col, ignorenulls=True)
    raise ValueError(f"unknown scan aggregate {fn!r}")


def _bucket_agg(fn: str, col: Column, order: Column) -> Column:
    if fn == "sum":
        return F.sum(col)
    if fn == "max":
        return F.max(col)
    return F.max_by(col, F.when(col.isNotNull(), order))


def _combine(fn: str, within: Column, carried: Column) -> Column:
    if fn == "sum":
        return F.coalesce(within, F.lit(0)) + F.coalesce(carried, F.lit(0))
    if fn == "max":
        return F.greatest(within, carried)
    return F.coalesce(within, carried)


_DEFAULTS = {
    T.StringType: "",
    T.BooleanType: False,
}


def _group_columns(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Null-free copies of the key columns, plus a null flag per key.

    Joins and partitioning on plain non-null columns treat a null key as one
    ordinary value, keep sort prefixes usable, and let the summary join reuse
    the window's partitioning.
    """
    if not keys:
        return df.withColumn("_g", F.lit(0)), ["_g"]
    names = []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        default = _DEFAULTS.get(type(dtype), 0)
        df = df.withColumn(f"_g{i}", F.coalesce(F.col(k), F.lit(default).cast(dtype)))
        df = df.withColumn(f"_n{i}", F.col(k).isNull())
        names += [f"_g{i}", f"_n{i}"]
    return df, names


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    aggs: Sequence[Agg],
    *,
    bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Add one column per :class:`Agg`: its value over the group's earlier rows.

    ``keys`` name the group (nulls are ordinary key values); ``order`` is an
    integral column.  For ``"last"`` aggregates the order values should be
    distinct within a group, since the last of several equal values is not
    defined.  Rows with a null order value get nulls.
    """
    order_col = F.col(order)
    staged, group = _group_columns(df, keys)
    staged = staged.withColumn(_BUCKET, F.shiftright(order_col.cast("bigint"), bits))

    inner = Window.partitionBy(*group, _BUCKET).orderBy(order_col)
    for i, a in enumerate(aggs):
        staged = staged.withColumn(
            f"_in{i}", _window_agg(a.fn, F.col(a.col)).over(_frame(inner, a.inclusive))
        )

    # One row per (group, bucket): the bucket's own aggregate (partially
    # aggregated before its shuffle, so the shuffle is one row per bucket and
    # task), then the aggregate of all earlier buckets of the group.
    summary = staged.groupBy(*group, _BUCKET).agg(
        *[_bucket_agg(a.fn, F.col(a.col), order_col).alias(f"_b{i}") for i, a in enumerate(aggs)]
    )
    outer = Window.partitionBy(*group).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *group,
        _BUCKET,
        *[_window_agg(a.fn, F.col(f"_b{i}")).over(outer).alias(f"_c{i}") for i, a in enumerate(aggs)],
    )

    joined = staged.join(summary, [*group, _BUCKET], "left")
    null_order = order_col.isNull()
    for i, a in enumerate(aggs):
        value = _combine(a.fn, F.col(f"_in{i}"), F.col(f"_c{i}"))
        joined = joined.withColumn(a.out, F.when(~null_order, value))
    drop = [*group, _BUCKET] + [f"_in{i}" for i in range(len(aggs))] + [f"_c{i}" for i in range(len(aggs))]
    return joined.drop(*drop)


def group_scan(df: DataFrame, keys: Sequence[str], order: str, aggs: Sequence[Agg]) -> DataFrame:
    """:func:`prefix_scan` for groups that one task can order, such as one phone's times.

    Rows that are already partitioned by ``keys``, or by some of them, are not shuffled.
    """
    window = Window.partitionBy(*keys).orderBy(order)
    found = {a.out: _window_agg(a.fn, F.col(a.col)).over(_frame(window, a.inclusive)) for a in aggs}
    return df.withColumns({a.out: F.coalesce(found[a.out], F.lit(0)) if a.fn == "sum" else found[a.out] for a in aggs})


_CHUNK = 1 << 20


def expand_counts(df: DataFrame, count: str) -> DataFrame:
    """Repeat each row ``count`` times and drop the count column.

    Counts are split into chunks of at most 2**20 first, so no single array
    of repeats is ever built for a huge count.
    """
    n = F.col(count)
    chunks = df.filter(n >= 1).withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / _CHUNK).cast("bigint"))))
    size = F.least(n - F.col("_chunk") * _CHUNK, F.lit(_CHUNK))
    return (
        chunks.withColumn("_rep", F.explode(F.array_repeat(F.lit(True), size.cast("int"))))
        .drop("_chunk", "_rep", count)
    )
