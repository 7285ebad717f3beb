"""Which visits overlap whose windows: an interval join that returns both sides.

Time is cut into slices, and a visit meets a window only in a slice that both
reach.  So a busy station is spread over as many tasks as there are slices, and a
visit is compared with the windows of its own hours instead of all of the station's.

No pair is found twice.  Two intervals that overlap begin to do so at the later of
their starts, which lies in one slice.  And each person's windows at a station are
merged first: of the disjoint ones that a visit overlaps, only the first has its
predecessor end before the visit's entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copresence.operators.overlap import merged_windows
from copresence.schema import PERSON, STATION

#: Seconds in a slice: longer than most stays, so that few reach into a second one.
SLICE_SECONDS = 4 * 3600


def _slice(time: Column, seconds: int) -> Column:
    return F.floor(time / seconds)


def _sliced(df: DataFrame, first: str, last: str, seconds: int) -> DataFrame:
    """A copy of each row for every slice from column ``first`` to column ``last``."""
    return df.withColumn("slice", F.explode(F.sequence(_slice(F.col(first), seconds), _slice(F.col(last), seconds))))


def visits_in_windows(visits: DataFrame, windows: DataFrame, owner: str, seconds: int = SLICE_SECONDS) -> DataFrame:
    """Each visit with each ``owner`` of windows that it overlaps, endpoints included.

    ``windows`` has ``station_id``, ``person_id``, ``lo`` and ``hi``; ``person_id`` is
    returned as ``owner`` beside the columns of ``visits``.  A visit and an owner meet
    once, however many windows they share.  Nobody meets their own windows.  Null
    stations and people are ordinary values.
    """
    merged = merged_windows(windows, [STATION, PERSON])
    # Visits are cut to the time that has windows at their station.
    spans = merged.groupBy(F.col(STATION).alias("_station")).agg(F.min("lo").alias("_first"), F.max("hi").alias("_last"))
    near = visits.join(spans, visits[STATION].eqNullSafe(F.col("_station"))).filter("exit_ts >= _first AND entry_ts <= _last")
    near = near.withColumn("_from", F.greatest("entry_ts", "_first")).withColumn("_to", F.least("exit_ts", "_last"))
    left = _sliced(near, "_from", "_to", seconds)
    right = _sliced(merged.select(F.col(STATION).alias("_w_station"), F.col(PERSON).alias(owner), "lo", "hi", "previous_hi"), "lo", "hi", seconds)
    right = right.withColumnRenamed("slice", "_w_slice")
    met = (
        left[STATION].eqNullSafe(right["_w_station"])
        & (left["slice"] == right["_w_slice"])
        & (right["lo"] <= left["exit_ts"])
        & (right["hi"] >= left["entry_ts"])
        & (_slice(F.greatest(left["entry_ts"], right["lo"]), seconds) == left["slice"])
        & (right["previous_hi"].isNull() | (right["previous_hi"] < left["entry_ts"]))
        & ~left[PERSON].eqNullSafe(right[owner])
    )
    return left.join(right, met).select(owner, *[left[c] for c in visits.columns])
