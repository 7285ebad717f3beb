"""How exposure spreads: chains of contacts, who exposed whom, and its daily course."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copresence.operators.attribution import visits_in_windows
from copresence.operators.chains import earliest_exposures
from copresence.operators.joins import materialise, semi_join
from copresence.operators.overlap import overlapping
from copresence.operators.pairing import counted_visits, counted_windows
from copresence.operators.scan import expand_counts
from copresence.plans.tracing import Trace
from copresence.schema import PERSON, STATION

DAY_SECONDS = 86_400


def onward_exposure(trace: Trace) -> DataFrame:
    """Everyone whom exposure can have reached from the watchlist, directly or through others.

    ``generation`` is the least number of exposures between the watchlist and the
    person, ``exposed_ts`` the earliest time of the last one.  Listed people who
    occur in the log have generation 0.  Rows without a station or person count for
    nobody.
    """
    log = trace.log.filter(F.col(PERSON).isNotNull())
    starts = semi_join(log, trace.watch, [PERSON]).select(PERSON).distinct()
    placed = log.filter(F.col(STATION).isNotNull())
    visits = materialise(counted_visits(placed).drop("n"))
    windows = materialise(counted_windows(placed, keys=[STATION, PERSON]).drop("n"))
    return earliest_exposures(visits, windows, starts)


def contact_sites_per_watchlisted_phone(trace: Trace) -> DataFrame:
    """For each listed phone, the visits of others that overlapped its own windows.

    A phone's windows pair its own enters and exits at a station.  A visit that
    several listed phones exposed appears under each; repeated visits repeat.
    """
    windows = counted_windows(trace.listed_events, keys=[STATION, PERSON])
    met = visits_in_windows(trace.counted_visits, windows, f"watchlist_{PERSON}")
    return expand_counts(met, "n").select(f"watchlist_{PERSON}", STATION, PERSON, "entry_ts", "exit_ts")


def exposed_days(trace: Trace) -> DataFrame:
    """Distinct ``day``, ``station_id``, ``person_id`` with an exposure on that UTC day.

    Visits are cut at midnight, and each piece is tested against the station's
    exposure windows, so visits never meet windows pairwise.
    """
    windows = materialise(trace.counted_windows())
    spans = windows.groupBy(F.col(STATION).alias("_station")).agg(F.min("lo").alias("_first"), F.max("hi").alias("_last"))
    visits = trace.counted_visits.join(spans, F.col(STATION).eqNullSafe(F.col("_station")))
    entry, exit_ = F.greatest("entry_ts", "_first"), F.least("exit_ts", "_last")
    clipped = visits.select(STATION, PERSON, entry.alias("entry"), exit_.alias("exit")).filter("entry <= exit")
    days = F.sequence(F.floor(F.col("entry") / DAY_SECONDS), F.floor(F.col("exit") / DAY_SECONDS))
    pieces = clipped.withColumn("day", F.explode(days)).select(
        STATION,
        PERSON,
        "day",
        F.greatest("entry", F.col("day") * DAY_SECONDS).alias("entry_ts"),
        F.least("exit", F.col("day") * DAY_SECONDS + DAY_SECONDS - 1).alias("exit_ts"),
    )
    return overlapping(pieces, windows).select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), STATION, PERSON).distinct()


def daily_exposure_report(trace: Trace) -> DataFrame:
    """Per UTC day: people exposed, those exposed for the first time, and stations with exposures."""
    exposed = materialise(exposed_days(trace))
    first_day = F.min("day").over(Window.partitionBy(PERSON))
    people = exposed.select("day", PERSON).distinct().withColumn("first_day", first_day)
    people = people.groupBy("day").agg(F.count(F.lit(1)).alias("n_exposed"), F.count_if(F.col("day") == F.col("first_day")).alias("n_new"))
    stations = exposed.select("day", STATION).distinct().groupBy("day").agg(F.count(F.lit(1)).alias("n_stations"))
    return people.join(stations, "day").select("day", "n_exposed", "n_new", "n_stations")
