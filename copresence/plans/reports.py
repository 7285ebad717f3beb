"""Reports around a trace: profiles, per-station counts, previews and audits.

All of them are aggregations with partial aggregation before the shuffle, or
joins of small per-station summaries.  Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copresence.operators.overlap import few_windows, merged_windows
from copresence.operators.scan import Agg, prefix_scan
from copresence.operators.sequences import timelines
from copresence.operators.joins import flag_members, materialise, semi_join
from copresence.plans.tracing import STRICT, TOLERANT, Trace
from copresence.schema import ENTER, EXIT, PERSON, STATION


def time_range(log: DataFrame) -> DataFrame:
    """Earliest and latest non-null event time of the whole log."""
    return log.agg(F.min("ts").cast("bigint").alias("min_ts"), F.max("ts").cast("bigint").alias("max_ts"))


def exposure_profile(trace: Trace) -> DataFrame:
    """One row: time range, exposed-station count, rows at exposed stations, watchlisted rows.

    One scan of the log: watchlisted rows are flagged, each station is summed up,
    and the stations' sums are folded into one row.
    """
    rows = flag_members(trace.log.select(STATION, PERSON, "ts"), trace.watch, [PERSON], "listed")
    stations = rows.groupBy(STATION).agg(
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
        F.count(F.lit(1)).alias("n"),
        F.count_if("listed").alias("n_listed"),
    )
    exposed = F.col("n_listed") > 0
    return stations.agg(
        F.min("min_ts").cast("bigint").alias("min_ts"),
        F.max("max_ts").cast("bigint").alias("max_ts"),
        F.count_if(exposed).alias("n_exposed_stations"),
        F.coalesce(F.sum(F.when(exposed, F.col("n"))), F.lit(0)).cast("bigint").alias("n_exposed_rows"),
        F.coalesce(F.sum("n_listed"), F.lit(0)).cast("bigint").alias("n_watchlisted_rows"),
    )


def profile(trace: Trace, numeric: Trace) -> dict[str, DataFrame]:
    """The exploratory profile as three DataFrames; nothing is collected.

    ``summary`` is :func:`exposure_profile`; ``exposed_stations`` the exposed
    stations of ``numeric`` (the same log and watchlist with numeric
    identifiers) numbered in ascending order, null last; ``exposed_rows``
    every log row at an exposed station.
    """
    return {
        "summary": exposure_profile(trace),
        "exposed_stations": numbered(numeric.exposed_stations, STATION),
        "exposed_rows": trace.station_events,
    }


def exposure_balance(trace: Trace) -> DataFrame:
    """Per exposed station: watchlisted enters, exits, other rows, and the number of windows."""
    is_enter = (F.col("kind") == ENTER) & F.col("ts").isNotNull()
    is_exit = (F.col("kind") == EXIT) & F.col("ts").isNotNull()
    counts = trace.listed_events.groupBy(STATION).agg(
        F.count(F.when(is_enter, 1)).alias("n_enters"),
        F.count(F.when(is_exit, 1)).alias("n_exits"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return counts.select(
        STATION,
        F.col("n_enters").cast("bigint"),
        F.col("n_exits").cast("bigint"),
        (F.col("n_rows") - F.col("n_enters") - F.col("n_exits")).cast("bigint").alias("n_other"),
        F.least("n_enters", "n_exits").cast("bigint").alias("n_windows"),
    )


def contacts_per_exposed_station(trace: Trace) -> DataFrame:
    """Per exposed station: distinct people seen there, and distinct people with an overlapping visit."""
    seen = trace.station_contact_sites().groupBy(STATION).agg(F.count(F.lit(1)).alias("n_station_contacts"))
    timed = trace.time_contact_sites(STRICT).groupBy(STATION).agg(F.count(F.lit(1)).alias("n_time_contacts"))
    t = timed.select(F.col(STATION).alias("_t_station"), "n_time_contacts")
    return seen.join(t, seen[STATION].eqNullSafe(t["_t_station"]), "left").select(
        STATION,
        F.col("n_station_contacts").cast("bigint"),
        F.coalesce(F.col("n_time_contacts"), F.lit(0)).cast("bigint").alias("n_time_contacts"),
    )


def station_contact_count_approx(trace: Trace, log_buckets: int = 14) -> DataFrame:
    """Per exposed station, a HyperLogLog estimate of distinct non-null people seen there.

    Sketches merge across partitions, so a busy station never gathers its
    people in one place.  With 2**14 buckets the relative standard deviation
    is below 1%, and small stations are counted exactly.  Sketches ignore empty
    text, which is a person like any other, so each id gets a letter before it.
    """
    people = F.concat(F.lit("p"), PERSON)
    return trace.station_events.groupBy(STATION).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(people, F.lit(log_buckets))), F.lit(0)).cast("double").alias("approx_people")
    )


def watchlist_footprint(trace: Trace) -> DataFrame:
    """Per watchlisted phone and station: rows logged there and first and last time."""
    return trace.listed_events.groupBy(PERSON, STATION).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.min("ts").cast("bigint").alias("first_ts"),
        F.max("ts").cast("bigint").alias("last_ts"),
    )


def time_contact_summary(trace: Trace, mode: str = STRICT) -> DataFrame:
    """Per time-level contact and station: overlapping visits, and when they began and ended.

    Repeated identical visits count each time.  One partially aggregated
    pass over the overlapping visits, which are already counted per interval.
    """
    visits = trace.counted_overlapping_visits(mode)
    return visits.groupBy(PERSON, STATION).agg(
        F.sum("n").cast("bigint").alias("n_visits"),
        F.min("entry_ts").cast("bigint").alias("first_entry_ts"),
        F.max("exit_ts").cast("bigint").alias("last_exit_ts"),
    )


def matched_timelines(trace: Trace) -> DataFrame:
    """Timelines of (station, person) pairs that have a visit overlapping a strict window."""
    sites = trace.time_contact_sites(STRICT)
    rows = semi_join(trace.station_events, sites, [STATION, PERSON])
    return timelines(rows)


def timeline_preview(trace: Trace, n: int = 20) -> DataFrame:
    """The first ``n`` timelines at exposed stations by (station, person), nulls first.

    Only the keys are ordered and cut (a top-``n`` per partition, then one
    merge of at most ``n`` rows per partition); times are gathered for those
    ``n`` keys alone.
    """
    order = [F.col(STATION).asc_nulls_first(), F.col(PERSON).asc_nulls_first()]
    first = trace.station_contact_sites().orderBy(*order).limit(n)
    rows = semi_join(trace.station_events, first, [STATION, PERSON])
    lines = timelines(rows)
    ranked = lines.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select("position", STATION, PERSON, "times")


def preview(df: DataFrame, order: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows of ``df`` by ``order`` (ascending, nulls first), numbered from 1.

    A top-``n`` per partition and one merge of at most ``n`` rows per
    partition; the cut is the purpose, so nothing else is sampled.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    first = df.orderBy(*keys).limit(n)
    return first.withColumn("position", F.row_number().over(Window.orderBy(*keys)).cast("bigint")).select(
        "position", *df.columns
    )


def mode_difference(trace: Trace) -> DataFrame:
    """People on exactly one of the strict and tolerant time-level lists.

    Both lists come from the same times by station and person, which are shuffled once.
    """
    strict = trace.time_contacts(STRICT).select(PERSON, F.lit(True).alias("s"))
    tolerant = trace.time_contacts(TOLERANT).select(F.col(PERSON).alias("_p"), F.lit(True).alias("t"))
    both = strict.join(tolerant, strict[PERSON].eqNullSafe(tolerant["_p"]), "full_outer")
    return (
        both.select(
            F.when(F.col("s").isNotNull(), F.col(PERSON)).otherwise(F.col("_p")).alias(PERSON),
            F.coalesce(F.col("s"), F.lit(False)).alias("in_strict"),
            F.coalesce(F.col("t"), F.lit(False)).alias("in_tolerant"),
        )
        .filter(F.col("in_strict") != F.col("in_tolerant"))
    )


def numbered(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of an integral ``column`` numbered 1, 2, ... ascending, null last.

    Positions come from a bucketed prefix count, so numbering does not put
    all values in one task.
    """
    values = df.select(column).distinct()
    known = values.filter(F.col(column).isNotNull()).withColumn("_one", F.lit(1))
    ranked = prefix_scan(known, [], column, [Agg("_before", "sum", "_one", inclusive=False)])
    positions = ranked.select((F.col("_before") + 1).cast("bigint").alias("position"), column)
    # The null value, if present, comes last: one global aggregate finds both facts.
    tail = values.agg(
        (F.count(column) + 1).cast("bigint").alias("position"),
        F.max(F.col(column).isNull().cast("int")).alias("_has_null"),
    )
    null_row = tail.filter(F.col("_has_null") == 1).select("position", F.lit(None).cast(df.schema[column].dataType).alias(column))
    return positions.unionByName(null_row)


def exposure_overlap_seconds(trace: Trace) -> DataFrame:
    """Per time-level contact and station: seconds of their visits inside exposure windows.

    Time that several windows cover counts once, so the windows are merged.  A few
    merged windows are broadcast to the visits and their common seconds added up.
    """
    windows = materialise(merged_exposure_windows(trace))
    if not few_windows(windows):
        return overlap_seconds_sweep(trace, windows)
    near = F.broadcast(windows.select(F.col(STATION).alias("_station"), "lo", "hi"))
    met = F.col(STATION).eqNullSafe(F.col("_station")) & (F.col("lo") <= F.col("exit_ts")) & (F.col("hi") >= F.col("entry_ts"))
    seconds = F.col("n") * (F.least("exit_ts", "hi") - F.greatest("entry_ts", "lo"))
    return trace.counted_visits.join(near, met).groupBy(STATION, PERSON).agg(F.sum(seconds).cast("bigint").alias("overlap_seconds"))


def overlap_seconds_sweep(trace: Trace, windows: DataFrame) -> DataFrame:
    """:func:`exposure_overlap_seconds` for any number of merged windows.

    A running sum gives the covered seconds up to any time; a visit's share is the
    difference between its exit and its entry.  Visits never meet windows pairwise.
    """
    visits = trace.counted_overlapping_visits(STRICT)
    ends = F.array(
        F.struct(F.col("exit_ts").alias("t"), F.col("n").cast("bigint").alias("weight")),
        F.struct(F.col("entry_ts").alias("t"), (-F.col("n")).cast("bigint").alias("weight")),
    )
    ends = materialise(visits.select(STATION, PERSON, F.inline(ends)).groupBy(STATION, PERSON, "t").agg(F.sum("weight").alias("weight")))
    windows = windows.select(STATION, F.col("lo").alias("t"), (F.col("hi") - F.col("lo")).alias("length"), "hi")
    points = windows.unionByName(ends.select(STATION, "t").distinct(), allowMissingColumns=True)
    points = points.groupBy(STATION, "t").agg(F.sum("length").alias("length"), F.max("hi").alias("hi"))
    swept = prefix_scan(points, [STATION], "t", [Agg("begun", "sum", "length"), Agg("reached", "max", "hi")])
    ahead = F.greatest(F.coalesce(F.col("reached") - F.col("t"), F.lit(0)), F.lit(0))
    covered = swept.select(F.col(STATION).alias("_station"), F.col("t").alias("_t"), (F.col("begun") - ahead).alias("covered"))
    joined = ends.join(covered, ends[STATION].eqNullSafe(covered["_station"]) & (ends["t"] == covered["_t"]))
    return joined.groupBy(STATION, PERSON).agg(F.sum(F.col("weight") * F.col("covered")).cast("bigint").alias("overlap_seconds"))


def merged_exposure_windows(trace: Trace) -> DataFrame:
    """Per exposed station, the union of its exposure windows as disjoint intervals."""
    return merged_windows(trace.counted_windows()).drop("previous_hi")
