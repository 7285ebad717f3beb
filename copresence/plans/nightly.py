"""Nightly tracing of a live feed: each new contact is notified once.

Nights that are run together share one trace.  A phone's visits at a station change
only on nights on which rows of it arrived there, and the exposure windows of a station
only when rows of listed phones did.  So each is paired once for every such change, and
holds from that night until the next change.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copresence.operators.joins import bounded_side, materialise, temporary_tables
from copresence.operators.membership import exposed_station_events, watchlist_events
from copresence.operators.overlap import few_windows, merged_windows, overlapping_sweep
from copresence.operators.pairing import counted_windows, run_visits
from copresence.schema import PERSON, STATION
from copresence.sources.sinks import output_exists

DAY_SECONDS = 86_400

#: The end of what still holds after the last night.
_OPEN = 2**31 - 1


def _number(night: date) -> int:
    return (night - date(1970, 1, 1)).days


def versioned_visits(rows: DataFrame) -> DataFrame:
    """Visits as they were from ``night`` until before ``until``.

    ``rows`` are log rows with the night ``known`` from which each one counts.
    """
    keys = [STATION, PERSON]
    times = rows.filter(F.col("ts").isNotNull()).select(*keys, "ts", "known").repartition(*keys)
    runs = times.groupBy(*keys, "known", "ts").agg(F.count(F.lit(1)).alias("m"))
    runs = runs.withColumn("nights", F.sort_array(F.collect_set("known").over(Window.partitionBy(*keys))))
    until = F.coalesce(F.get("nights", F.col("at") + 1), F.lit(_OPEN)).alias("until")
    runs = runs.select("*", F.posexplode("nights").alias("at", "night")).filter("known <= night").select(*keys, "night", until, "ts", "m")
    return run_visits(runs.groupBy(*keys, "night", "until", "ts").agg(F.sum("m").alias("m")), [*keys, "night", "until"])


def versioned_windows(listed: DataFrame) -> DataFrame:
    """Merged exposure windows as they were from ``night`` until before ``until``.

    ``listed`` are the watchlisted rows with the night ``known`` from which each one counts.
    """
    nights = listed.select(F.col(STATION).alias("_station"), F.col("known").alias("night")).distinct()
    following = F.lead("night", 1, _OPEN).over(Window.partitionBy("_station").orderBy("night"))
    nights = nights.withColumn("until", following)
    events = listed.join(nights, F.col(STATION).eqNullSafe(F.col("_station")) & (F.col("known") <= F.col("night")))
    keys = [STATION, "night", "until"]
    merged = merged_windows(counted_windows(events, keys=keys), keys)
    # Most windows outlast a change; their versions become one row.
    same = Window.partitionBy(STATION, "lo", "hi").orderBy("night")
    merged = merged.withColumn("new", F.when(F.lag("until").over(same) == F.col("night"), 0).otherwise(1))
    merged = merged.withColumn("stretch", F.sum("new").over(same))
    return merged.groupBy(STATION, "lo", "hi", "stretch").agg(F.min("night").alias("night"), F.max("until").alias("until")).drop("stretch")


def _during(nights: Column) -> Column:
    """Those of ``nights`` on which a version holds."""
    return F.filter(nights, lambda n: (n >= F.col("night")) & (n < F.col("until")))


def listed_nights(feed: DataFrame, watchlist: DataFrame, nights: Sequence[date]) -> DataFrame:
    """``person_id`` and the number of each ``night`` (days since 1970) whose time-level list has them.

    The list of a night comes from the rows received up to its end.
    """
    numbers = F.array(*[F.lit(_number(n)) for n in nights])
    received = F.floor(F.col("received_ts") / DAY_SECONDS).cast("int")
    known = F.greatest(received, F.lit(_number(nights[0]))).alias("known")
    rows = feed.filter(received <= _number(nights[-1])).select(STATION, "ts", "kind", PERSON, known)
    listed = materialise(watchlist_events(rows, watchlist))
    visits = versioned_visits(exposed_station_events(rows, bounded_side(listed.select(STATION).distinct())))
    windows = materialise(versioned_windows(listed))
    if few_windows(windows):
        near = F.broadcast(windows.select(*[F.col(c).alias(f"_{c}") for c in windows.columns]))
        met = F.col(STATION).eqNullSafe(F.col(f"_{STATION}")) & F.expr("_lo <= exit_ts AND _hi >= entry_ts AND _night < until AND night < _until")
        spans = visits.join(near, met).select(PERSON, F.greatest("night", "_night").alias("night"), F.least("until", "_until").alias("until"))
        return spans.distinct().select(PERSON, F.explode(_during(numbers)).alias("night")).distinct()
    nightly = [df.withColumn("night", F.explode(_during(numbers))).drop("until") for df in (visits, windows)]
    return overlapping_sweep(*nightly, [STATION, "night"]).select(PERSON, "night").distinct()


def run_together(feed: DataFrame, watchlist: DataFrame, nights: Sequence[date], earlier: DataFrame | None, out: str) -> None:
    """Store the people of each of the ``nights``, which follow on ``earlier``; see :func:`run_night`."""
    with temporary_tables():
        found = listed_nights(feed, watchlist, nights).groupBy(PERSON).agg(F.collect_set("night").alias("nights"))
        known = found.select(PERSON, F.date_from_unix_date(F.array_min("nights")).alias("notified_day"), "nights")
        if earlier is not None:
            before = earlier.select(PERSON, "notified_day", F.array().cast("array<int>").alias("nights"))
            known = known.unionByName(before).groupBy(PERSON).agg(F.min("notified_day").alias("notified_day"), F.flatten(F.collect_list("nights")).alias("nights"))
        known = materialise(known)
        for night in nights:
            people = known.filter(F.col("notified_day") <= F.lit(night))
            people = people.select(PERSON, "notified_day", F.array_contains("nights", _number(night)).alias("still_listed"))
            people.write.mode("ignore").parquet(f"{out}/people/night={night}")


def notify(people: DataFrame, night: date, out: str) -> None:
    """Store those of a night's ``people`` who are notified for the first time."""
    new = people.filter(F.col("notified_day") == F.lit(night)).select(PERSON)
    new.write.mode("ignore").parquet(f"{out}/notifications/night={night}")


def run_night(feed: DataFrame, watchlist: DataFrame, night: date, earlier: DataFrame | None, out: str) -> DataFrame:
    """Trace everything received up to the end of the UTC day ``night``.

    ``earlier`` is the result of the night before, if there was one.  Returns everyone
    ever notified: ``person_id``, ``notified_day`` (their first night on the list) and
    ``still_listed`` (whether this night's list has them); later data can clear a
    person.  That table is stored in ``out``/people, and the people notified for the
    first time in ``out``/notifications.  A night that is already stored there keeps its
    rows, so running it again notifies nobody twice.  Where a run was cut short while
    writing, delete that night's folders before the next one.
    """
    run_together(feed, watchlist, [night], earlier, out)
    people = feed.sparkSession.read.parquet(f"{out}/people/night={night}")
    notify(people, night, out)
    return people


def run_nights(feed: DataFrame, watchlist: DataFrame, out: str) -> DataFrame:
    """:func:`run_night` for every night on which rows of ``feed`` were received, in order; the last result.

    Nights in a row that are not stored yet are traced together.
    """
    spark = feed.sparkSession
    day = F.date_from_unix_date(F.floor(F.col("received_ts") / DAY_SECONDS).cast("int"))
    nights = sorted(r["night"] for r in feed.select(day.alias("night")).distinct().collect() if r["night"])
    people = None
    for stored, group in groupby(nights or [date(1970, 1, 1)], lambda n: output_exists(spark, f"{out}/people/night={n}")):
        run = list(group)
        if not stored:
            run_together(feed, watchlist, run, people, out)
        for night in run:
            people = spark.read.parquet(f"{out}/people/night={night}")
            notify(people, night, out)
    return people
