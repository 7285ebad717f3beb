"""Per-group time lists: watchlisted enters and exits per station, and timelines.

These return arrays because inspecting a station or a phone's times is their
purpose.  The work under them is an ordinary aggregation with partial
aggregation before the shuffle; only the output row of a group holds the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copresence.functions.intervals import enter_time, exit_time
from copresence.schema import PERSON, STATION


def station_event_lists(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Per exposed station, the sorted enter and exit times of watchlisted phones.

    ``events`` are the watchlisted rows, ``stations`` the exposed stations.
    Rows of other kinds or with a null time add to neither list, so a station
    exposed only by such rows keeps its row with two empty arrays.
    """
    lists = events.groupBy(STATION).agg(
        F.sort_array(F.collect_list(enter_time())).alias("enters"),
        F.sort_array(F.collect_list(exit_time())).alias("exits"),
    )
    return (
        stations.alias("s")
        .join(lists.alias("l"), F.col(f"s.{STATION}").eqNullSafe(F.col(f"l.{STATION}")), "left")
        .select(
            F.col(f"s.{STATION}").alias(STATION),
            F.coalesce(F.col("l.enters"), F.array().cast("array<bigint>")).alias("enters"),
            F.coalesce(F.col("l.exits"), F.array().cast("array<bigint>")).alias("exits"),
        )
    )


def timelines(rows: DataFrame) -> DataFrame:
    """Per (station, person), all non-null times ascending, repeats kept.

    A pair whose rows all have null times gets an empty array.
    """
    return rows.groupBy(STATION, PERSON).agg(F.sort_array(F.collect_list("ts")).alias("times"))
