"""Who is listed, where listed phones were seen, and everything seen there.

These are the two membership tests of contact tracing: the log rows of
watchlisted phones, and the log rows at stations such a phone used.  Both are
null-safe semi-joins, so a null phone or station is an ordinary value, and
repeats on the small side never multiply log rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copresence.operators.joins import BoundedSide, bounded_side, semi_join
from copresence.schema import PERSON, STATION


def distinct_people(df: DataFrame) -> DataFrame:
    """One row per distinct ``person_id`` (null once, if present)."""
    return df.select(PERSON).distinct()


def watchlist_side(watchlist: DataFrame) -> BoundedSide:
    """The distinct watchlist, materialised and counted for the join."""
    return bounded_side(distinct_people(watchlist))


def watchlist_events(log: DataFrame, watchlist: DataFrame | BoundedSide) -> DataFrame:
    """Every log row whose phone is on the watchlist, exact text, null matching null."""
    side = watchlist if isinstance(watchlist, BoundedSide) else watchlist_side(watchlist)
    return semi_join(log, side, [PERSON])


def exposed_stations(log: DataFrame, watchlist: DataFrame | BoundedSide) -> DataFrame:
    """Distinct stations of the watchlisted rows, whatever their time or kind."""
    return watchlist_events(log.select(STATION, PERSON), watchlist).select(STATION).distinct()


def exposed_station_side(log: DataFrame, watchlist: DataFrame | BoundedSide) -> BoundedSide:
    """The exposed stations, materialised and counted for the join."""
    return bounded_side(exposed_stations(log, watchlist))


def exposed_station_events(log: DataFrame, stations: BoundedSide | DataFrame) -> DataFrame:
    """Every log row at an exposed station, of anyone at any time, repeats kept."""
    return semi_join(log, stations, [STATION])


def exposed_station_count(stations: DataFrame) -> DataFrame:
    """Number of exposed stations; a null station counts as one."""
    return stations.agg(F.count(F.lit(1)).cast("bigint").alias("n_stations"))
