"""Exposure passed on from person to person, forward in time.

A person who was exposed at some time exposes others from then on: whoever is in a
visit at a station while the person's own enters and exits there span a window.
:func:`earliest_exposures` follows such chains from a set of starting people to
everyone at their ends.

Each round extends all chains by one exposure.  What a round needs of a chain is only
when its last person was exposed, and an earlier time is never worse, so each person
has one time that can only fall.  A round looks at people whose time fell in the round
before, and merges their windows by station.  Few merged windows are broadcast, so that
the visits stay where they are.  Otherwise, the first time that a window covers a visit
is the later of its entry and the smallest start among the windows that end at or after
the entry: one running minimum over the station's times.  The rounds end when no time
falls, and each deletes the tables that only it needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copresence.operators.joins import materialise, temporary_tables
from copresence.operators.overlap import few_windows, merged_windows
from copresence.operators.scan import Agg, prefix_scan
from copresence.schema import PERSON, STATION
from copresence.session import work_folder

#: The exposure time of people whom chains start from: before any other.
ALWAYS = -(2**62)


def first_covered(visits: DataFrame, windows: DataFrame) -> DataFrame:
    """The first time of each visit that lies in a window of its station.

    ``visits`` has ``station_id``, ``person_id``, ``entry_ts`` and ``exit_ts``,
    ``windows`` has ``station_id``, ``lo`` and ``hi``; stations are not null.
    Returns ``person_id`` and ``ts`` for visits with such a time.
    """
    windows = materialise(merged_windows(windows))
    if few_windows(windows):
        near = F.broadcast(windows.select(STATION, "lo", "hi"))
        met = visits.join(near, STATION).filter("lo <= exit_ts AND hi >= entry_ts")
        # A later window of the same visit only gives a later time.
        return met.select(PERSON, F.greatest("entry_ts", "lo").alias("ts"))
    spans = windows.groupBy(STATION).agg(F.min("lo").alias("first_lo"), F.max("hi").alias("last_hi"))
    near = visits.join(spans, STATION).filter("exit_ts >= first_lo AND entry_ts <= last_hi").drop("first_lo", "last_hi")
    # Times run backwards, so that "at or after the entry" becomes a prefix.
    ends = windows.select(STATION, (-F.col("hi")).alias("back"), (-F.col("lo")).alias("start"))
    entries = near.select(STATION, (-F.col("entry_ts")).alias("back"), F.lit(None).cast("bigint").alias("start"))
    points = ends.union(entries).groupBy(STATION, "back").agg(F.max("start").alias("start"))
    swept = prefix_scan(points, [STATION], "back", [Agg("first", "max", "start")]).filter(F.col("first").isNotNull())
    begins = swept.select(STATION, (-F.col("back")).alias("entry_ts"), (-F.col("first")).alias("begin"))
    covered = near.join(begins, [STATION, "entry_ts"]).select(PERSON, "exit_ts", F.greatest("entry_ts", "begin").alias("ts"))
    return covered.filter("ts <= exit_ts").select(PERSON, "ts")


def earliest_exposures(visits: DataFrame, windows: DataFrame, starts: DataFrame) -> DataFrame:
    """Everyone at the end of a chain: ``person_id``, ``generation``, ``exposed_ts``.

    ``visits`` as in :func:`first_covered`; ``windows`` has ``station_id``,
    ``person_id``, ``lo`` and ``hi``; ``starts`` has the distinct ``person_id`` that
    chains start from.  None of these is null.  ``generation`` is the fewest
    exposures in any chain to the person, 0 for a start; ``exposed_ts`` the earliest
    last exposure of any chain, null for a start.  ``visits`` and ``windows`` are
    read in every round and should be stored.
    """
    fell = materialise(starts.select(PERSON, F.lit(ALWAYS).alias("ts"), F.lit(None).cast("bigint").alias("old_ts"), F.lit(0).alias("generation")))
    rounds = [fell]
    while True:
        path = work_folder(visits.sparkSession, "round")
        with temporary_tables():
            # Windows that began to count in an earlier round have done their work
            # from the old time on.
            active = windows.join(fell, PERSON).filter("hi >= ts AND (old_ts IS NULL OR lo < old_ts)")
            active = active.select(STATION, F.greatest("lo", "ts").alias("lo"), "hi")
            found = first_covered(visits, active).groupBy(PERSON).agg(F.min("ts").alias("ts"))
            known = reduce(DataFrame.union, rounds).groupBy(PERSON).agg(F.min("ts").alias("old_ts"))
            fell = found.join(known, PERSON, "left").filter("old_ts IS NULL OR ts < old_ts")
            fell.select(PERSON, "ts", "old_ts", F.lit(len(rounds)).alias("generation")).write.parquet(path)
        fell = visits.sparkSession.read.parquet(path)
        if fell.isEmpty():
            break
        rounds.append(fell)
    reached = reduce(DataFrame.union, rounds).groupBy(PERSON).agg(F.min("generation").alias("generation"), F.min("ts").alias("ts"))
    exposed = F.when(F.col("generation") > 0, F.col("ts"))
    return reached.select(PERSON, F.col("generation").cast("bigint"), exposed.alias("exposed_ts"))
