"""Contact tracing over a presence log and a watchlist.

Two contact lists come out of one log:

* **station level** — everyone seen, at any time, at a station a watchlisted
  phone used;
* **time level** — everyone whose visit at a station overlapped an exposure
  window of watchlisted phones there.

Visits pair each person's sorted times at a station two by two, whatever the
event kind.  Exposure windows pair a station's pooled watchlisted enters and
exits in time order.  Two rules exist for events that do not pair up:

* ``strict`` drops surplus enters and exits (the last ones) and an odd last
  time of a visitor;
* ``tolerant`` first removes a station's surplus *earliest* exits before
  pairing, and lists outright anyone with an odd number of times at an exposed
  station.

``on_open_window="error"`` refuses to drop surplus enters: the time-level
list fails when a station has more watchlisted enters than exits.

:class:`Trace` derives the shared steps once per log and watchlist: the
distinct watchlist and the exposed stations are materialised, counted, and
broadcast only when within the configured bound.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copresence.operators.joins import BoundedSide, bounded_side, materialise
from copresence.operators.membership import (
    distinct_people,
    exposed_station_events,
    watchlist_events,
    watchlist_side,
)
from copresence.operators.overlap import overlapping
from copresence.operators.pairing import (
    MODES,
    STRICT,
    TOLERANT,
    counted_visits,
    counted_windows,
    open_window_stations,
    unpaired_timelines,
)
from copresence.operators.scan import expand_counts
from copresence.operators.sequences import station_event_lists, timelines
from copresence.schema import PERSON, STATION

ON_OPEN_WINDOW = ("drop", "error")


class Trace:
    """The tracing steps over one presence log and one watchlist."""

    def __init__(self, log: DataFrame, watchlist: DataFrame):
        self.log = log.select(STATION, "ts", "kind", PERSON)
        self.watchlist = watchlist.select(PERSON)

    # -- membership -----------------------------------------------------
    @cached_property
    def watch(self) -> BoundedSide:
        """The distinct watchlist, materialised and counted."""
        return watchlist_side(self.watchlist)

    @cached_property
    def listed_events(self) -> DataFrame:
        """Log rows of watchlisted phones.

        Materialised once (they are a small share of the log): the exposed
        stations and the exposure windows both come from them, so the log is
        scanned once for them and once more for the rows at exposed stations.
        """
        return materialise(watchlist_events(self.log, self.watch))

    @cached_property
    def station_side(self) -> BoundedSide:
        """Exposed stations, materialised and counted."""
        return bounded_side(self.listed_events.select(STATION).distinct())

    @property
    def exposed_stations(self) -> DataFrame:
        return self.station_side.df

    @cached_property
    def station_events(self) -> DataFrame:
        """Every log row at an exposed station."""
        return exposed_station_events(self.log, self.station_side)

    def station_contacts(self) -> DataFrame:
        """Station-level contact list."""
        return distinct_people(self.station_events)

    def station_contact_sites(self) -> DataFrame:
        """Distinct (station, person) pairs at exposed stations."""
        return self.station_events.select(STATION, PERSON).distinct()

    # -- lists and timelines ---------------------------------------------
    def station_event_lists(self) -> DataFrame:
        return station_event_lists(self.listed_events, self.exposed_stations)

    def timelines(self) -> DataFrame:
        return timelines(self.station_events)

    # -- pairing ---------------------------------------------------------
    @cached_property
    def counted_visits(self) -> DataFrame:
        """Visits at exposed stations, with a count of identical visits."""
        return counted_visits(self.station_events)

    def counted_windows(self, mode: str = STRICT) -> DataFrame:
        return counted_windows(self.listed_events, mode)

    def exposure_windows(self, mode: str = STRICT) -> DataFrame:
        """Exposure windows, one row per pair (identical pairs repeat)."""
        return expand_counts(self.counted_windows(mode), "n")

    def unpaired_timelines(self) -> DataFrame:
        return unpaired_timelines(self.station_events)

    def counted_overlapping_visits(self, mode: str = STRICT) -> DataFrame:
        return overlapping(self.counted_visits, self.counted_windows(mode))

    def overlapping_visits(self, mode: str = STRICT) -> DataFrame:
        """Visits at exposed stations overlapping a window, repeats kept."""
        return expand_counts(self.counted_overlapping_visits(mode), "n")

    def time_contact_sites(self, mode: str = STRICT) -> DataFrame:
        """Distinct (station, person) pairs with an overlapping visit."""
        return self.counted_overlapping_visits(mode).select(STATION, PERSON).distinct()

    # -- lists -----------------------------------------------------------
    def time_contacts(self, mode: str = STRICT, on_open_window: str = "drop") -> DataFrame:
        """Time-level contact list under ``mode``."""
        if mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
        if on_open_window not in ON_OPEN_WINDOW:
            raise ValueError(f"on_open_window must be one of {ON_OPEN_WINDOW}")
        if on_open_window == "error":
            self.refuse_open_windows()
        people = self.counted_overlapping_visits(mode).select(PERSON)
        if mode == TOLERANT:
            # Under a name of its own, the column leaves both sides' plans alike up to
            # the shuffle, which Spark then does once.
            people = people.select(F.col(PERSON).alias(PERSON)).unionByName(self.unpaired_timelines().select(PERSON))
        return people.distinct()

    def refuse_open_windows(self) -> None:
        """Fail if an exposed station has a watchlisted enter without an exit.

        The check runs at once, so that no later use of the list, however few
        rows or columns it reads, can pass it by.
        """
        open_ = open_window_stations(self.listed_events)
        found = open_.agg(F.count(F.lit(1)).alias("n"), F.first(STATION, ignorenulls=False).alias("station")).first()
        if found["n"]:
            raise ValueError(
                f"open exposure window: {found['n']} exposed station(s) have more watchlisted enters"
                f" than exits, e.g. station {found['station']}"
            )

    def contact_lists(self, mode: str = STRICT) -> DataFrame:
        """Both lists as ``(list, person_id)`` rows: ``'station'`` and ``'time'``."""
        return (
            self.station_contacts()
            .select(F.lit("station").alias("list"), PERSON)
            .unionByName(self.time_contacts(mode).select(F.lit("time").alias("list"), PERSON))
        )


def station_contacts(log: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Everyone seen, at any time, at a station a watchlisted phone used."""
    return Trace(log, watchlist).station_contacts()


def time_contacts(
    log: DataFrame, watchlist: DataFrame, mode: str = STRICT, on_open_window: str = "drop"
) -> DataFrame:
    """Everyone whose visit overlapped an exposure window at the same station."""
    return Trace(log, watchlist).time_contacts(mode, on_open_window)
