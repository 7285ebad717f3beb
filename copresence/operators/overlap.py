"""Which visits overlap an exposure window at the same station.

A visit ``[entry, exit]`` overlaps some window ``[lo, hi]`` of its station
exactly when the largest ``hi`` among windows with ``lo <= exit`` is at least
``entry`` (closed intervals: touching counts).  Joining every visit to every
window of its station would cost visits x windows at a busy station, so the
test is a sweep instead: per station, windows (keyed by ``lo``) and the
distinct exit times of visits are merged in time order and a running maximum
of ``hi`` is carried along (:func:`copresence.operators.scan.prefix_scan`).
Visits then pick up the running maximum at their exit time with an equi-join
on ``(station, exit time)``.

A visit overlaps a window exactly when it overlaps the union of all windows, and
that union has few pieces: at a busy station the windows run into each other.
When the pieces are few — their total within the broadcast bound and at most
:data:`MAX_WINDOWS_PER_STATION` at any station, both counted first —
:func:`overlapping` broadcasts them and tests each visit against those of its
station: at most that many comparisons per visit, and no shuffle of the visits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copresence.operators.joins import materialise, null_safe
from copresence.operators.scan import Agg, prefix_scan
from copresence.schema import STATION
from copresence.session import broadcast_max_bytes, broadcast_max_rows

#: Most disjoint windows a station may have for the broadcast test to be used.
MAX_WINDOWS_PER_STATION = 256


def reach_at_exits(visits: DataFrame, windows: DataFrame, keys: Sequence[str] = (STATION,)) -> DataFrame:
    """``keys``, ``exit_ts`` and ``reach``: largest window end starting by each exit time."""
    marks = windows.groupBy(*keys, F.col("lo").alias("t")).agg(
        F.max("hi").alias("hi"), F.lit(False).alias("probe")
    )
    probes = visits.select(*keys, F.col("exit_ts").alias("t")).distinct().select(
        *keys, "t", F.lit(None).cast("bigint").alias("hi"), F.lit(True).alias("probe")
    )
    points = marks.unionByName(probes).groupBy(*keys, "t").agg(
        F.max("hi").alias("hi"), F.max("probe").alias("probe")
    )
    swept = prefix_scan(points, keys, "t", [Agg("reach", "max", "hi", inclusive=True)])
    return swept.filter(F.col("probe")).select(*keys, F.col("t").alias("exit_ts"), "reach")


def merged_windows(windows: DataFrame, keys: Sequence[str] = (STATION,)) -> DataFrame:
    """The union of each group's windows as disjoint intervals: ``keys``, ``lo``, ``hi``, ``previous_hi``.

    Windows that overlap or share an endpoint become one.  A window opens a new
    interval when it starts after every earlier window's end; the running number
    of such openings names the interval.  ``previous_hi`` is the end of the
    interval before, null for the first.
    """
    keys = list(keys)
    longest = windows.groupBy(*keys, "lo").agg(F.max("hi").alias("hi"))
    ends = materialise(prefix_scan(longest, keys, "lo", [Agg("reached", "max", "hi", inclusive=False)]))
    opens = F.when(F.col("reached").isNull() | (F.col("lo") > F.col("reached")), 1).otherwise(0)
    named = prefix_scan(ends.withColumn("opens", opens), keys, "lo", [Agg("interval", "sum", "opens")])
    merged = named.groupBy(*keys, "interval").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.min(F.when(F.col("opens") == 1, F.col("reached"))).alias("previous_hi")
    )
    return merged.drop("interval")


def overlapping(visits: DataFrame, windows: DataFrame) -> DataFrame:
    """Visits (any columns, with ``station_id``, ``entry_ts``, ``exit_ts``) overlapping a window.

    Each visit row is kept once however many windows it overlaps.
    """
    merged = materialise(merged_windows(windows))
    return overlapping_broadcast(visits, merged) if few_windows(merged) else overlapping_sweep(visits, merged)


def few_windows(merged: DataFrame) -> bool:
    """Whether stored :func:`merged_windows` are few enough to meet visits by broadcast."""
    stats = merged.groupBy(STATION).count().agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("total"),
        F.coalesce(F.max("count"), F.lit(0)).alias("widest"),
        F.coalesce(F.sum(F.col("count") * F.octet_length(STATION)), F.lit(0)).alias("bytes"),
    ).first()
    spark = merged.sparkSession
    few = stats["total"] <= broadcast_max_rows(spark) and stats["bytes"] <= broadcast_max_bytes(spark)
    return few and stats["widest"] <= MAX_WINDOWS_PER_STATION


def overlapping_broadcast(visits: DataFrame, windows: DataFrame) -> DataFrame:
    """The overlap test against broadcast windows; for few windows per station only."""
    w = F.broadcast(windows.select(F.col(STATION).alias("_w_station"), "lo", "hi"))
    cond = visits[STATION].eqNullSafe(w["_w_station"]) & (w["lo"] <= visits["exit_ts"]) & (w["hi"] >= visits["entry_ts"])
    return visits.join(w, cond, "left_semi")


def overlapping_sweep(visits: DataFrame, windows: DataFrame, keys: Sequence[str] = (STATION,)) -> DataFrame:
    """The overlap test by a sweep over each group of ``keys``; any number of windows.

    The visits are stored first: the sweep reads their exit times and then joins
    its result back to them.
    """
    visits = materialise(visits)
    reach = reach_at_exits(visits, windows, keys).select(
        *[F.col(k).alias(f"_r_{k}") for k in keys], F.col("exit_ts").alias("_r_exit"), "reach"
    )
    cond = (
        null_safe(visits, reach, keys, "_r_")
        & (visits["exit_ts"] == reach["_r_exit"])
        & (reach["reach"] >= visits["entry_ts"])
    )
    return visits.join(reach, cond, "left_semi")
