"""Pairing events into intervals: visits, exposure windows, unpaired timelines.

Both pairings work on *runs*: the distinct times of a group with how often
each occurs.  So a flood of identical rows costs one run before anything is
sorted.  For visits, the log is shuffled once, by station and person: one phone
has at most one run a second at a station.  Exposure windows pool many phones,
so their ordered scans never hold more than one bucket of one group in a task
(:mod:`copresence.operators.scan`).

Visits pair a person's sorted times at a station 1-2, 3-4, ... whatever the
event kind; an odd last time forms no visit.  Exposure windows pair a
station's i-th smallest watchlisted enter with its i-th smallest watchlisted
exit, pooled over people.  Both are returned with a count ``n`` of identical
intervals; :func:`copresence.operators.scan.expand_counts` turns a count into
repeated rows where a caller wants them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copresence.operators.joins import null_safe
from copresence.operators.scan import Agg, group_scan, prefix_scan
from copresence.schema import ENTER, EXIT, PERSON, STATION

STRICT = "strict"
TOLERANT = "tolerant"
MODES = (STRICT, TOLERANT)


def visitor_times(rows: DataFrame, together: Sequence[str] = (STATION, PERSON)) -> DataFrame:
    """Non-null times with station and person, those with equal ``together`` in one partition.

    What groups or orders these by more columns than ``together`` needs no other
    shuffle, and queries that use them twice shuffle the log once.
    """
    return rows.filter(F.col("ts").isNotNull()).select(STATION, PERSON, "ts").repartition(*together)


def counted_visits(rows: DataFrame, together: Sequence[str] = (STATION, PERSON)) -> DataFrame:
    """Visits per (station, person) as ``(station_id, person_id, entry_ts, exit_ts, n)``.

    A run of ``m`` equal times at positions ``before+1 .. before+m`` gives:
    when ``before`` is odd, one visit from the previous time to this one
    (positions ``before`` and ``before+1``); and ``(m - that one) div 2``
    visits that start and end at this time.  Visits with equal ``together`` (the
    station and the person, or one of them) are in one partition.
    """
    runs = visitor_times(rows, together).groupBy(STATION, PERSON, "ts").agg(F.count(F.lit(1)).alias("m"))
    return run_visits(runs, [STATION, PERSON])


def run_visits(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """:func:`counted_visits` from runs: distinct ``ts`` of each group of ``keys`` with their count ``m``."""
    ordered = Window.partitionBy(*keys).orderBy("ts")
    upto = F.sum("m").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    pos = runs.withColumns({"before": upto - F.col("m"), "prev_ts": F.lag("ts").over(ordered)})
    odd = (F.col("before") % 2) == 1
    crossing = F.struct(
        F.col("prev_ts").alias("entry_ts"),
        F.col("ts").alias("exit_ts"),
        F.when(odd, 1).otherwise(0).cast("bigint").alias("n"),
    )
    inner = F.struct(
        F.col("ts").alias("entry_ts"),
        F.col("ts").alias("exit_ts"),
        F.floor((F.col("m") - F.when(odd, 1).otherwise(0)) / 2).cast("bigint").alias("n"),
    )
    # Both kinds of visit come out of one pass over the runs.
    return (
        pos.select(*keys, F.inline(F.array(crossing, inner)))
        .filter(F.col("n") > 0)
    )


def unpaired_timelines(rows: DataFrame) -> DataFrame:
    """(station, person) pairs whose count of non-null times is odd.

    Repeated rows count each time; rows with a null time do not count; the
    kind plays no part.
    """
    # Counting alone would drop the times before the shuffle, and the log would be
    # shuffled once more than for the visits, which need them.
    return (
        visitor_times(rows)
        .groupBy(STATION, PERSON)
        .agg(F.count("ts").alias("_k"), F.max("ts").alias("_last"))
        .filter(((F.col("_k") % 2) == 1) & F.col("_last").isNotNull())
        .select(STATION, PERSON)
    )


def _kind_runs(events: DataFrame, keys: list[str]) -> DataFrame:
    ev = events.filter(F.col("ts").isNotNull() & F.col("kind").isin(ENTER, EXIT))
    return ev.groupBy(*keys, "kind", "ts").agg(F.count(F.lit(1)).alias("m"))


def counted_windows(events: DataFrame, mode: str = STRICT, keys: Sequence[str] = (STATION,)) -> DataFrame:
    """Exposure windows per station as ``(station_id, lo, hi, n)``.

    ``events`` are the watchlisted log rows.  Enters and exits (kind 1 and 2,
    non-null time) are pooled per station and sorted; the i-th enter pairs with
    the i-th exit for i up to the smaller count, so surplus enters or exits go
    unused.  In tolerant mode, when a station has ``k`` more exits than enters,
    its ``k`` smallest exits are removed before pairing.  ``lo`` and ``hi`` are
    the smaller and larger time of a pair.  With ``keys`` of station and person,
    each person's enters and exits pair on their own instead of pooled; then the
    events are shuffled once.

    Pairing works on position ranges: each run of equal times covers a range
    of positions in its list; the positions where an enter run or an exit run
    starts cut ``1 .. pairs`` into pieces on which both values are constant.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    keys = list(keys)
    own = PERSON in keys
    scan = group_scan if own else prefix_scan
    runs = _kind_runs(events.select(*keys, "kind", "ts").repartition(*keys) if own else events, keys)
    ranked = scan(runs, [*keys, "kind"], "ts", [Agg("before", "sum", "m", inclusive=False)])

    counts = {
        "n_e": F.sum(F.when(F.col("kind") == ENTER, F.col("m")).otherwise(0)),
        "n_x": F.sum(F.when(F.col("kind") == EXIT, F.col("m")).otherwise(0)),
    }
    shift = F.greatest(F.col("n_x") - F.col("n_e"), F.lit(0)) if mode == TOLERANT else F.lit(0)
    sizes = {"_shift": shift, "_pairs": F.least(F.col("n_e"), F.col("n_x") - shift)}
    if own:
        group = Window.partitionBy(*keys)
        r = ranked.withColumns({name: count.over(group) for name, count in counts.items()}).withColumns(sizes)
    else:
        totals = runs.groupBy(*keys).agg(*[count.alias(name) for name, count in counts.items()])
        totals = totals.select(*[F.col(k).alias(f"_t_{k}") for k in keys], *[size.alias(name) for name, size in sizes.items()])
        totals = totals.filter(F.col("_pairs") > 0)
        r = ranked.join(totals, null_safe(ranked, totals, keys, "_t_"), "inner")
    is_exit = F.col("kind") == EXIT
    offset = F.when(is_exit, F.col("_shift")).otherwise(0)
    start = F.col("before") + 1 - offset
    end = F.least(F.col("before") + F.col("m") - offset, F.col("_pairs"))
    r = r.select(
        *keys, "kind", "ts", F.greatest(start, F.lit(1)).alias("start"), end.alias("end"), "_pairs"
    ).filter((F.col("end") >= F.col("start")))

    run = F.struct(F.col("ts").alias("t"), F.col("end").alias("end"))
    cuts = r.groupBy(*keys, "start").agg(
        F.max(F.when(~is_exit, run)).alias("e_run"),
        F.max(F.when(is_exit, run)).alias("x_run"),
        F.max("_pairs").alias("_pairs"),
    )
    cuts = scan(
        cuts, keys, "start", [Agg("e_cur", "last", "e_run"), Agg("x_cur", "last", "x_run")]
    )
    piece_end = F.least(F.col("e_cur.end"), F.col("x_cur.end"), F.col("_pairs"))
    return cuts.select(
        *keys,
        F.least(F.col("e_cur.t"), F.col("x_cur.t")).alias("lo"),
        F.greatest(F.col("e_cur.t"), F.col("x_cur.t")).alias("hi"),
        (piece_end - F.col("start") + 1).cast("bigint").alias("n"),
    ).filter(F.col("n") > 0)


def open_window_stations(events: DataFrame) -> DataFrame:
    """Stations where watchlisted enters outnumber watchlisted exits."""
    ev = events.filter(F.col("ts").isNotNull())
    return (
        ev.groupBy(STATION)
        .agg(
            F.count(F.when(F.col("kind") == ENTER, 1)).alias("n_enters"),
            F.count(F.when(F.col("kind") == EXIT, 1)).alias("n_exits"),
        )
        .filter(F.col("n_enters") > F.col("n_exits"))
    )
