"""Exact visitor counts per station for any range of days, from stored daily summaries.

The summary of a day lists who was seen at each station that day, once each.  It is
stored apart from those of other days, so a new day is added from its own rows alone,
and the log is not needed afterwards.

To count someone once in a period, only the first of their days in it counts: the one
whose predecessor lies before the period.  So each visitor's day is reduced to the day
itself and the one before it, and these pairs are counted; every period is a sum over
the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from copresence.schema import PERSON, STATION

DAY_SECONDS = 86_400

#: Columns of the stored summaries; ``day`` is in days since 1970.
SUMMARIES = f"{STATION} string, {PERSON} string, day bigint"


def store_daily_visitors(log: DataFrame, path: str) -> None:
    """Add the visitors of each day in ``log`` to the summaries in ``path``, one folder a day.

    Late rows of a stored day may come in a later call.
    """
    known = log.filter(F.col("ts").isNotNull() & F.col(PERSON).isNotNull())
    day = F.floor(F.col("ts") / DAY_SECONDS).alias("day")
    known.select(day, STATION, PERSON).distinct().write.mode("append").partitionBy("day").parquet(path)


def stored_visitors(spark: SparkSession, path: str) -> DataFrame:
    """The summaries in ``path``; none if no day had visitors."""
    return spark.read.schema(SUMMARIES).parquet(path)


def visitors_by_period(visitors: DataFrame) -> DataFrame:
    """``station_id``, ``first_day``, ``last_day`` and the distinct visitors of that period.

    ``visitors`` are the stored summaries.  Periods start and end on days when the station had visitors.
    """
    own_days = Window.partitionBy(STATION, PERSON).orderBy("day")
    days = visitors.select("day", STATION, PERSON).distinct()
    seen = days.withColumn("before", F.coalesce(F.lag("day").over(own_days), F.lit(-(2**62))))
    counts = seen.groupBy(STATION, "day", F.col("before").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    open_days = counts.groupBy(STATION).agg(F.collect_set("day").alias("days"))
    firsts = open_days.select(STATION, "days", F.explode("days").alias("day"))
    periods = firsts.select(STATION, "day", F.explode(F.filter("days", lambda d: d <= F.col("day"))).alias("at"))
    # New on a day, for a period that starts at `at`: those not seen since then.
    earlier = Window.partitionBy(STATION, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    marked = counts.withColumn("asked", F.lit(False)).unionByName(periods.withColumns({"n": F.lit(0).cast("bigint"), "asked": F.lit(True)}))
    new = marked.withColumn("new", F.sum("n").over(earlier)).filter("asked")
    so_far = Window.partitionBy(STATION, "at").orderBy("day")

    def date(day: str, name: str) -> Column:
        return F.date_from_unix_date(F.col(day).cast("int")).alias(name)

    return new.select(STATION, date("at", "first_day"), date("day", "last_day"), F.sum("new").over(so_far).alias("n_visitors"))
