"""Streaming tracing queries over a folder of stored tables.

The stored ``presence_log`` or ``presence_feed`` is read as a file stream (every file
under it is one arrival); the ``watchlist`` is read once.  Each function runs its stream
until all available files are processed (``availableNow``), then returns the
result table.  State and checkpoints go to a new folder under the session's
checkpoint folder, so a run can be resumed from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from copresence.plans.tables import table_path, watchlist
from copresence.schema import PRESENCE_LOG
from copresence.session import work_folder
from copresence.streaming import alerts, incremental


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: folders as they are, a single file as a glob of itself."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def _log_stream(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.read_log_stream(spark, stream_path(spark, table_path(folder, "presence_log")))


def watchlist_events_stream(spark: SparkSession, folder: str) -> DataFrame:
    base = work_folder(spark, "watchlist-events-stream")
    q = incremental.watchlist_events_stream(
        _log_stream(spark, folder), watchlist(spark, folder), f"{base}/out", f"{base}/checkpoint"
    )
    q.awaitTermination()
    return spark.read.schema(PRESENCE_LOG).parquet(f"{base}/out")


def exposed_stations_stream(spark: SparkSession, folder: str) -> DataFrame:
    base = work_folder(spark, "exposed-stations-stream")
    q = incremental.exposed_stations_stream(
        _log_stream(spark, folder), watchlist(spark, folder), f"{base}/out", f"{base}/checkpoint"
    )
    q.awaitTermination()
    return spark.read.schema("station_id string").parquet(f"{base}/out")


def station_contacts_stream(spark: SparkSession, folder: str) -> DataFrame:
    base = work_folder(spark, "station-contacts-stream")
    q = incremental.station_contacts_stream(
        _log_stream(spark, folder), watchlist(spark, folder), f"{base}/state", f"{base}/checkpoint"
    )
    q.awaitTermination()
    return incremental.station_contacts_result(spark, f"{base}/state")


def time_contacts_stream(spark: SparkSession, folder: str) -> DataFrame:
    base = work_folder(spark, "time-contacts-stream")
    q = incremental.time_contacts_stream(
        _log_stream(spark, folder), watchlist(spark, folder), f"{base}/state", f"{base}/checkpoint"
    )
    q.awaitTermination()
    return incremental.time_contacts_result(spark, f"{base}/state")


def open_stay_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    base = work_folder(spark, "open-stay-alerts-stream")
    feed = alerts.read_feed_stream(spark, stream_path(spark, table_path(folder, "presence_feed")))
    alerts.open_stay_alerts_stream(feed, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return spark.read.schema(alerts.ALERTS).parquet(f"{base}/out")
