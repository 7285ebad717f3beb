"""The exploratory route: identifiers compared as numbers.

Here ``'0755'``, ``' 755'`` and ``'755'`` are one phone.  Conversion fails the
job on any identifier that is not integer text, rather than turning it into a
null that would then match other nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from copresence.plans.reports import numbered
from copresence.plans.tracing import Trace
from copresence.schema import STATION
from copresence.sources.text import numeric_log, numeric_watchlist


def numeric_trace(log: DataFrame, watchlist: DataFrame) -> Trace:
    """A trace whose log and watchlist identifiers are numbers."""
    return Trace(numeric_log(log), numeric_watchlist(watchlist))


def station_contacts_numeric(log: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Station-level contacts on numeric identifiers."""
    return numeric_trace(log, watchlist).station_contacts()


def exposed_stations_sorted(log: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Exposed station numbers with their position in ascending order, null last."""
    return numbered(numeric_trace(log, watchlist).exposed_stations, STATION)
