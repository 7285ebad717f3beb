"""How phones move between stations: impossible double presence, and travel times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copresence.operators.pairing import counted_visits
from copresence.operators.scan import expand_counts
from copresence.schema import ENTER, EXIT, PERSON, STATION

#: Rank error of the travel-time quantiles is at most one in so many.
QUANTILE_ACCURACY = 1_000


def phones_in_two_places(log: DataFrame) -> DataFrame:
    """Visits that overlap one of the same person at another station for more than an instant.

    The visits that overlap a given one are those that start before its end, less those
    that end by its start.  Both numbers are running sums over the person's times, and
    so are those of the same station alone; where they differ, another station is
    involved.  No two visits are compared, and all sums run where the person's rows
    were brought together once.  Null stations and people take no part.
    """
    log = log.filter(F.col(STATION).isNotNull() & F.col(PERSON).isNotNull())
    count, none = F.col("n"), F.lit(0).cast("bigint")
    instant = F.col("entry_ts") == F.col("exit_ts")

    def point(t: str, started: Column, ended: Column, instants: Column) -> Column:
        return F.struct(F.col(t).alias("t"), started.alias("started"), ended.alias("ended"), instants.alias("instants"))

    ends = F.array(point("entry_ts", count, none, F.when(instant, count).otherwise(0)), point("exit_ts", none, count, none))
    points = counted_visits(log, [PERSON]).select("*", F.inline(ends))

    def share(*keys: str) -> Column:
        """What an end of a visit adds to the number of visits that overlap it."""
        times = Window.partitionBy(*keys).orderBy("t")
        earlier = times.rangeBetween(Window.unboundedPreceding, -1)
        upto = times.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        now = times.rangeBetween(Window.currentRow, Window.currentRow)
        # An instant that coincides with another one does not come after it.
        coinciding = F.when(instant, F.sum("instants").over(now)).otherwise(0)
        return F.when(F.col("ended") > 0, F.coalesce(F.sum("started").over(earlier), none)).otherwise(coinciding - F.sum("ended").over(upto))

    points = points.withColumn("own", share(PERSON, STATION)).withColumn("all", share(PERSON))
    met = points.groupBy(STATION, PERSON, "entry_ts", "exit_ts", "n").agg(F.sum(F.col("all") - F.col("own")).alias("elsewhere"))
    return expand_counts(met.filter("elsewhere > 0").drop("elsewhere"), "n")


def moves(log: DataFrame) -> DataFrame:
    """Moves between stations: ``from_station``, ``to_station``, ``seconds``.

    A move is an exit at one station and the same person's enter at another, with no
    row of theirs in between.  Repeated rows don't repeat a move.
    """
    known = log.filter(F.col(STATION).isNotNull() & F.col(PERSON).isNotNull() & F.col("ts").isNotNull())
    times = Window.partitionBy(PERSON).orderBy("ts")

    def stations(kind: int) -> Column:
        """The stations of the person's rows of one kind at the same time."""
        return F.collect_set(F.when(F.col("kind") == kind, F.col(STATION))).over(times.rangeBetween(Window.currentRow, Window.currentRow))

    # One sort serves all: the first row of each time has the last one of the time before ahead of it.
    met = known.withColumns({"entered": stations(ENTER), "left": stations(EXIT)})
    scanned = met.withColumn("before", F.lag(F.struct("ts", "left")).over(times)).filter(F.col("before.ts") < F.col("ts"))
    pairs = scanned.select("before", "ts", F.explode("entered").alias("to_station"))
    pairs = pairs.select(F.explode("before.left").alias("from_station"), "to_station", (F.col("ts") - F.col("before.ts")).alias("seconds"))
    return pairs.filter("from_station <> to_station")


def travel_time_quantiles(log: DataFrame) -> DataFrame:
    """Per pair of stations: the number of moves, and the usual and slow travel times.

    The quantiles come from summaries that merge across tasks, so a busy pair never
    gathers its moves in one place.
    """
    times = F.percentile_approx("seconds", [0.5, 0.9], QUANTILE_ACCURACY)
    found = moves(log).groupBy("from_station", "to_station").agg(F.count(F.lit(1)).alias("n_moves"), times.alias("q"))
    return found.select("from_station", "to_station", "n_moves", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("median_seconds", "p90_seconds"))])
