"""Tracing queries over stored tables.

Every function here takes a session and a folder holding the stored tables
``presence_log``, ``watchlist`` and ``presence_lines`` (Parquet, one folder or
file each, named ``<table>.parquet``) and returns one result DataFrame with
fixed column names and types.  They are thin: reading is here, the work is in
:mod:`copresence.plans.tracing`, :mod:`copresence.plans.reports` and the
operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copresence.operators import membership
from copresence.operators.pairing import STRICT, TOLERANT, counted_visits
from copresence.operators.scan import expand_counts
from copresence.plans import cleaning, companions, jobs, movement, nightly, numeric, pseudonyms, repair, reports, spread, visitors
from copresence.plans.tracing import Trace
from copresence.schema import PERSON, STATION
from copresence.session import private_folder, work_folder
from copresence.sources.text import numeric_log, parse_presence_lines

LOG_COLUMNS = [STATION, "ts", "kind", PERSON]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def presence_log(spark: SparkSession, folder: str) -> DataFrame:
    """The stored presence log, four typed columns."""
    return spark.read.parquet(table_path(folder, "presence_log")).select(
        F.col(STATION).cast("string"), F.col("ts").cast("bigint"), F.col("kind").cast("int"), F.col(PERSON).cast("string")
    )


def watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """The stored watchlist, one phone per row."""
    return spark.read.parquet(table_path(folder, "watchlist")).select(F.col(PERSON).cast("string"))


def presence_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The stored raw log lines: ``line_no``, ``line``."""
    return spark.read.parquet(table_path(folder, "presence_lines")).select("line_no", "line")


def presence_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The live feed: the log's columns and ``received_ts``."""
    return spark.read.parquet(table_path(folder, "presence_feed"))


def trace(spark: SparkSession, folder: str) -> Trace:
    return Trace(presence_log(spark, folder), watchlist(spark, folder))


# -- membership -------------------------------------------------------------
def watchlist_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return watchlist(spark, folder).distinct()


def watchlist_events(spark: SparkSession, folder: str) -> DataFrame:
    return membership.watchlist_events(presence_log(spark, folder), watchlist(spark, folder)).select(*LOG_COLUMNS)


def exposed_stations(spark: SparkSession, folder: str) -> DataFrame:
    return trace(spark, folder).exposed_stations.select(STATION)


def exposed_station_count(spark: SparkSession, folder: str) -> DataFrame:
    return trace(spark, folder).exposed_stations.agg(F.count(F.lit(1)).cast("bigint").alias("n_stations"))


def exposed_station_events(spark: SparkSession, folder: str) -> DataFrame:
    return trace(spark, folder).station_events.select(*LOG_COLUMNS)


def station_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return trace(spark, folder).station_contacts()


def station_contact_sites(spark: SparkSession, folder: str) -> DataFrame:
    return trace(spark, folder).station_contact_sites()


# -- lists, pairing, overlap --------------------------------------------------
def station_event_lists(spark: SparkSession, folder: str) -> DataFrame:
    return trace(spark, folder).station_event_lists()


def timelines(spark: SparkSession, folder: str) -> DataFrame:
    return trace(spark, folder).timelines()


def exposure_windows(spark: SparkSession, folder: str) -> DataFrame:
    return trace(spark, folder).exposure_windows(STRICT)


def exposure_windows_tolerant(spark: SparkSession, folder: str) -> DataFrame:
    return trace(spark, folder).exposure_windows(TOLERANT)


def visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of everyone at every station (not only exposed ones)."""
    return expand_counts(counted_visits(presence_log(spark, folder)), "n")


def unpaired_timelines(spark: SparkSession, folder: str) -> DataFrame:
    return trace(spark, folder).unpaired_timelines()


def overlapping_visits(spark: SparkSession, folder: str) -> DataFrame:
    return trace(spark, folder).overlapping_visits(STRICT)


def overlapping_visits_tolerant(spark: SparkSession, folder: str) -> DataFrame:
    return trace(spark, folder).overlapping_visits(TOLERANT)


def time_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return trace(spark, folder).time_contacts(STRICT)


def time_contacts_tolerant(spark: SparkSession, folder: str) -> DataFrame:
    return trace(spark, folder).time_contacts(TOLERANT)


def time_contacts_open_window_error(spark: SparkSession, folder: str) -> DataFrame:
    return trace(spark, folder).time_contacts(STRICT, on_open_window="error")


def time_contact_sites(spark: SparkSession, folder: str) -> DataFrame:
    return trace(spark, folder).time_contact_sites(STRICT)


def time_contact_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.time_contact_summary(trace(spark, folder))


def exposure_overlap_seconds(spark: SparkSession, folder: str) -> DataFrame:
    return reports.exposure_overlap_seconds(trace(spark, folder))


def matched_timelines(spark: SparkSession, folder: str) -> DataFrame:
    return reports.matched_timelines(trace(spark, folder))


# -- reports ------------------------------------------------------------------
def time_range(spark: SparkSession, folder: str) -> DataFrame:
    return reports.time_range(presence_log(spark, folder))


def exposure_profile(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The profile's summary; its parts are stored as the Parquet tables
    ``exposed_stations`` and ``exposed_rows`` in ``out``, or in a new work folder."""
    parts = profile(spark, folder)
    out = out or work_folder(spark, "profile")
    for name in ("exposed_stations", "exposed_rows"):
        parts[name].write.parquet(f"{out}/{name}")
    return parts["summary"]


def station_exposure_windows_merged(spark: SparkSession, folder: str) -> DataFrame:
    return reports.merged_exposure_windows(trace(spark, folder)).select(STATION, "lo", "hi")


def profile(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The profile's summary, sorted numeric exposed stations and rows at exposed stations."""
    return reports.profile(trace(spark, folder), numeric.numeric_trace(presence_log(spark, folder), watchlist(spark, folder)))


def exposure_balance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.exposure_balance(trace(spark, folder))


def contacts_per_exposed_station(spark: SparkSession, folder: str) -> DataFrame:
    return reports.contacts_per_exposed_station(trace(spark, folder))


def station_contact_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.station_contact_count_approx(trace(spark, folder))


def watchlist_footprint(spark: SparkSession, folder: str) -> DataFrame:
    return reports.watchlist_footprint(trace(spark, folder))


def timeline_preview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.timeline_preview(trace(spark, folder))


def mode_difference(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mode_difference(trace(spark, folder))


# -- spread and movement --------------------------------------------------------
def onward_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return spread.onward_exposure(trace(spark, folder))


def contact_sites_per_watchlisted_phone(spark: SparkSession, folder: str) -> DataFrame:
    return spread.contact_sites_per_watchlisted_phone(trace(spark, folder))


def daily_exposure_report(spark: SparkSession, folder: str) -> DataFrame:
    return spread.daily_exposure_report(trace(spark, folder))


def phones_in_two_places(spark: SparkSession, folder: str) -> DataFrame:
    return movement.phones_in_two_places(presence_log(spark, folder))


def travel_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return movement.travel_time_quantiles(presence_log(spark, folder))


def distinct_visitors_by_period(spark: SparkSession, folder: str, summaries: str | None = None) -> DataFrame:
    """Visitors of every station in every range of days; the daily summaries that
    they come from are stored in ``summaries``, or in a new work folder."""
    summaries = summaries or work_folder(spark, "visitors")
    visitors.store_daily_visitors(presence_log(spark, folder), summaries)
    return visitors.visitors_by_period(visitors.stored_visitors(spark, summaries))


def travelling_companions(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of phones in the live feed that move together."""
    return companions.travelling_companions(presence_feed(spark, folder))


def nightly_notification_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Trace the live feed night by night: who was notified when, and who is still listed."""
    return nightly.run_nights(presence_feed(spark, folder), watchlist(spark, folder), out or work_folder(spark, "nights"))


# -- raw lines and numeric identifiers ---------------------------------------
def parse_presence_lines_table(spark: SparkSession, folder: str) -> DataFrame:
    """The landed raw lines parsed into typed rows, with their line numbers."""
    return parse_presence_lines(presence_lines(spark, folder))


def clean_log_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every valid event of the stored log and the raw lines once; rejected records
    are stored beside it in ``out``, or in a new work folder."""
    return cleaning.clean_log(presence_log(spark, folder), presence_lines(spark, folder), out or work_folder(spark, "clean"))


def repair_log_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stays from enters and exits, lost times filled in; a log without gaps is stored
    beside them in ``out``, or in a new work folder."""
    return repair.repair_log(presence_log(spark, folder), out or work_folder(spark, "repaired"))


def pseudonymous_log_job(spark: SparkSession, folder: str, out: str | None = None, private: str | None = None) -> DataFrame:
    """The log with pseudonyms for phones, stored beside the watchlist's in ``out``, or in
    a new work folder.  The key stays in ``private``, or in the session's private folder."""
    tables = presence_log(spark, folder), watchlist(spark, folder)
    return pseudonyms.share_log(*tables, private or private_folder(spark), out or work_folder(spark, "shared"))


def numeric_id_log(spark: SparkSession, folder: str) -> DataFrame:
    return numeric_log(presence_log(spark, folder))


def exposed_stations_sorted(spark: SparkSession, folder: str) -> DataFrame:
    return numeric.exposed_stations_sorted(presence_log(spark, folder), watchlist(spark, folder))


def station_contacts_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return numeric.station_contacts_numeric(presence_log(spark, folder), watchlist(spark, folder))


# -- jobs that write both lists ----------------------------------------------
def _outputs(spark: SparkSession) -> tuple[str, str]:
    base = work_folder(spark, "lists")
    return f"{base}/station", f"{base}/time"


def trace_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both lists (strict) from the stored tables, written to a new work folder."""
    station_out, time_out = _outputs(spark)
    return jobs.run_trace(presence_log(spark, folder), watchlist(spark, folder), station_out, time_out, STRICT)


def trace_tables_job_tolerant(spark: SparkSession, folder: str) -> DataFrame:
    """Both lists (tolerant) from the stored tables, written to a new work folder."""
    station_out, time_out = _outputs(spark)
    return jobs.run_trace(presence_log(spark, folder), watchlist(spark, folder), station_out, time_out, TOLERANT)


def trace_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both lists (strict) from the landed raw lines and the stored watchlist."""
    station_out, time_out = _outputs(spark)
    return jobs.trace_lines(presence_lines(spark, folder), watchlist(spark, folder), station_out, time_out, STRICT)
