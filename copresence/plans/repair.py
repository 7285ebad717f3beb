"""Repairing lost events: stays from enters and exits, with missing times filled in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copresence.plans.cleaning import is_valid
from copresence.schema import ENTER, EXIT, PERSON, STATION

def _stay(entry: Column, exit_: Column, lost: str | None = None) -> Column:
    return F.struct(
        entry.alias("entry_ts"), exit_.alias("exit_ts"), F.lit(lost == "entry").alias("entry_lost"), F.lit(lost == "exit").alias("exit_lost")
    )


def found_stays(times: DataFrame) -> DataFrame:
    """Stays of every person at every station, lost times filled in.

    ``times`` has one row per station, person and time, with ``only``: the kind
    logged then, or null for an enter and an exit at once.  Such a pair leaves
    things as they were: a person inside leaves and enters again, one outside
    enters and leaves.  So the last time with a single kind tells whether the
    person was inside, and every time ends at most one stay.

    A lost exit becomes the person's next time at any station, a lost enter their
    last one before; null if there is none.  Each person's rows should be in one
    partition, since they are ordered both as a whole and by station.
    """
    now = F.col("ts")
    anywhere = Window.partitionBy(PERSON)
    # Times run backwards for the next one, so that it lies in a growing frame too.
    earlier = F.max("ts").over(anywhere.orderBy("ts").rangeBetween(Window.unboundedPreceding, -1))
    later = F.min("ts").over(anywhere.orderBy("back").rangeBetween(Window.unboundedPreceding, -1))
    known = times.withColumn("back", -now).withColumn("later", later).withColumn("earlier", earlier)

    here = Window.partitionBy(PERSON, STATION).orderBy("ts")
    last = F.last("only", ignorenulls=True)
    scanned = known.withColumns({
        "previous": F.lag(F.struct("ts", "later")).over(here),
        "before": last.over(here.rowsBetween(Window.unboundedPreceding, -1)),
        "after": last.over(here.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "final": F.lead("ts").over(here).isNull(),
    })
    inside = F.coalesce(F.col("before") == ENTER, F.lit(False))
    entered = F.col("previous.ts")
    ended = (
        F.when(inside & (F.col("only") == ENTER), _stay(entered, F.col("previous.later"), "exit"))
        .when(inside, _stay(entered, now))
        .when(F.col("only").isNull(), _stay(now, now))
        .when(F.col("only") == EXIT, _stay(F.col("earlier"), now, "entry"))
    )
    still_inside = F.when(F.col("final") & (F.col("after") == ENTER), _stay(now, F.col("later"), "exit"))
    stays = F.filter(F.array(ended, still_inside), lambda stay: stay.isNotNull())
    return scanned.select(STATION, PERSON, F.inline(stays))


def repair_log(log: DataFrame, out: str) -> DataFrame:
    """Turn the valid events of a presence log into stays, and store a log without gaps.

    An enter directly followed by an exit at the same station is a stay.  An enter
    without its exit, or an exit without its enter, is one too, and takes its lost
    time from the person's nearest event on that side.  Two Parquet tables are
    written under ``out``: ``stays``, which is returned, and ``log``, one enter and
    one exit for every stay with both times, on which visits pair exactly as the stays.
    """
    kind = F.when(F.min("kind") == F.max("kind"), F.min("kind"))
    valid = log.filter(is_valid()).select(STATION, PERSON, "ts", "kind").repartition(PERSON)
    found_stays(valid.groupBy(STATION, PERSON, "ts").agg(kind.alias("only"))).write.parquet(f"{out}/stays")
    stays = log.sparkSession.read.parquet(f"{out}/stays")
    ends = F.array(*[F.struct(F.col(t).alias("ts"), F.lit(k).alias("kind")) for t, k in (("entry_ts", ENTER), ("exit_ts", EXIT))])
    events = stays.filter("entry_ts IS NOT NULL AND exit_ts IS NOT NULL").select(STATION, PERSON, F.inline(ends))
    events.select(STATION, "ts", "kind", PERSON).write.parquet(f"{out}/log")
    return stays
