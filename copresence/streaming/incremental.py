"""Keeping the tracing results current while the presence log arrives.

The log is a stream (any order, any batching); the watchlist is a fixed
table.  Four results are kept:

* :func:`watchlist_events_stream` — an append-only table of watchlisted rows:
  a stream-static semi-join into a file sink (exactly once through the
  checkpoint).
* :func:`exposed_stations_stream` — the set of exposed stations: streaming
  de-duplication on the station, so each station is appended once.
* :func:`station_contacts_stream` — the station-level list.  A station can
  become exposed after people were seen there, so each micro-batch keeps the
  (station, person) pairs seen so far and adds, besides the batch's own
  contacts, the earlier visitors of newly exposed stations.
* :func:`time_contacts_stream` — the strict time-level list.  A late event can
  re-pair windows and visits, so each micro-batch stores its rows, pairs the
  stored times of its people anew (those of everyone at stations where
  watchlisted rows arrived), replaces them in the current set of contact sites,
  and writes a new snapshot of the list plus the people added and removed.

State lives in Parquet tables under the query's state folder, partitioned by
station bucket.  A batch first fetches the bucket numbers of its stations and
filters the state by them, so it reads only those folders.
Every state row carries its batch id and each batch reads only earlier
batches, so a batch that is re-run after a failure sees exactly what it saw
the first time; writes that must not repeat overwrite their own batch's folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from copresence.operators.joins import flag_members, materialise, semi_join, temporary_tables
from copresence.operators.membership import distinct_people
from copresence.plans.tracing import STRICT, Trace
from copresence.schema import PERSON, PRESENCE_LOG, STATION

#: Number of station buckets the state tables are partitioned by.
STATE_BUCKETS = 64

_LOG_COLUMNS = [STATION, "ts", "kind", PERSON]


def station_bucket(col: str = STATION):
    """A stable bucket of a station id (null stations share one bucket)."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(STATE_BUCKETS)).cast("int")


def touched_buckets(stations: DataFrame) -> list[int]:
    """The buckets of some stations: at most :data:`STATE_BUCKETS` numbers, which as
    literals let a scan of the state skip all other folders."""
    return [r["bucket"] for r in stations.select(station_bucket().alias("bucket")).distinct().collect()]


def read_log_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A presence log arriving as Parquet files under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(PRESENCE_LOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path).select(*_LOG_COLUMNS)


def _writer(df: DataFrame, checkpoint: str, available_now: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w


def watchlist_events_stream(
    log_stream: DataFrame, watchlist: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each arriving watchlisted row, unchanged, to a Parquet table at ``output``."""
    listed = semi_join(log_stream, distinct_people(watchlist), [PERSON])
    return _writer(listed, checkpoint, available_now).format("parquet").outputMode("append").start(output)


def exposed_stations_stream(
    log_stream: DataFrame, watchlist: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each station the first time a watchlisted row is seen there."""
    listed = semi_join(log_stream.select(STATION, PERSON), distinct_people(watchlist), [PERSON])
    stations = listed.select(STATION).dropDuplicates([STATION])
    return _writer(stations, checkpoint, available_now).format("parquet").outputMode("append").start(output)


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows of a state table written by batches before ``batch_id``, or None if it is empty."""
    try:
        table = spark.read.parquet(path)
    except AnalysisException as exc:
        # A state table does not exist before the first batch writes it.
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    return table.filter(F.col("batch") < batch_id)


class StationContactsUpdater:
    """``foreachBatch`` function keeping the station-level list under ``state``.

    Tables: ``exposed`` (stations, by batch), ``sites`` (distinct station and
    person pairs seen, by bucket) and ``contacts`` (people added, by batch).
    The list is the distinct people of ``contacts``.
    """

    def __init__(self, watchlist: DataFrame, state: str):
        self.watchlist = distinct_people(watchlist)
        self.state = state.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pairs = batch.select(STATION, PERSON).distinct()
        listed_stations = semi_join(pairs, self.watchlist, [PERSON]).select(STATION).distinct()

        earlier_exposed = _earlier(spark, f"{self.state}/exposed", batch_id)
        earlier_sites = _earlier(spark, f"{self.state}/sites", batch_id)
        earlier_contacts = _earlier(spark, f"{self.state}/contacts", batch_id)

        exposed_now = listed_stations
        if earlier_exposed is not None:
            exposed_now = exposed_now.unionByName(earlier_exposed.select(STATION)).distinct()
            newly = listed_stations.join(
                earlier_exposed.select(F.col(STATION).alias("_s")),
                listed_stations[STATION].eqNullSafe(F.col("_s")),
                "left_anti",
            )
        else:
            newly = listed_stations

        found = semi_join(pairs, exposed_now, [STATION]).select(PERSON)
        if earlier_sites is not None:
            old = earlier_sites.filter(F.col("bucket").isin(touched_buckets(newly)))
            found = found.unionByName(semi_join(old, newly, [STATION]).select(PERSON))
        added = found.distinct()
        if earlier_contacts is not None:
            added = added.join(
                earlier_contacts.select(F.col(PERSON).alias("_p")), added[PERSON].eqNullSafe(F.col("_p")), "left_anti"
            )

        listed_stations.select(STATION).write.mode("overwrite").parquet(f"{self.state}/exposed/batch={batch_id}")
        pairs.select(STATION, PERSON, station_bucket().alias("bucket")).write.mode("overwrite").partitionBy(
            "bucket"
        ).parquet(f"{self.state}/sites/batch={batch_id}")
        added.select(PERSON).write.mode("overwrite").parquet(f"{self.state}/contacts/batch={batch_id}")


def station_contacts_stream(
    log_stream: DataFrame, watchlist: DataFrame, state: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the station-level list in ``state``/contacts; see :class:`StationContactsUpdater`."""
    updater = StationContactsUpdater(watchlist, state)
    return _writer(log_stream, checkpoint, available_now).foreachBatch(updater).start()


def station_contacts_result(spark: SparkSession, state: str) -> DataFrame:
    """The current station-level list kept by :func:`station_contacts_stream`."""
    return spark.read.parquet(f"{state.rstrip('/')}/contacts").select(PERSON).distinct()


class TimeContactsUpdater:
    """``foreachBatch`` function keeping the strict time-level list under ``state``.

    Tables: ``log`` (every arrived row, by batch and station bucket),
    ``sites`` (after each batch, the full current set of contact sites:
    the previous set with the pairs that the batch affects replaced by their
    recomputation), ``people`` (the list after each batch) and ``changes``
    (people added or removed by each batch).  A batch reads one previous
    version and the log buckets of its own stations, and pairs anew only what
    :meth:`affected_history` returns.
    """

    def __init__(self, watchlist: DataFrame, state: str, mode: str = STRICT):
        self.watchlist = distinct_people(watchlist)
        self.state = state.rstrip("/")
        self.mode = mode

    def _version(self, spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
        if batch_id < 0:
            return None
        try:
            return spark.read.parquet(f"{self.state}/{table}/batch={batch_id}")
        except AnalysisException as exc:
            # Nothing was written before the first batch.
            if "PATH_NOT_FOUND" in str(exc):
                return None
            raise

    def affected_history(self, spark: SparkSession, pairs: DataFrame, relisted: DataFrame, batch_id: int) -> DataFrame:
        """The stored rows that decide which contact sites a batch changes.

        ``pairs`` are the batch's stations and people, ``relisted`` its stations
        with watchlisted rows.  New rows of a watchlisted phone move the windows of
        a station, so everyone there is tested again.  Elsewhere only the batch's
        own people are, against windows made from the watchlisted rows.  The batch's
        own rows all count, so only earlier ones are looked up.
        """
        log = spark.read.parquet(f"{self.state}/log").filter(F.col("bucket").isin(touched_buckets(pairs)))
        arrived = log.filter(F.col("batch") == batch_id).select(*_LOG_COLUMNS)
        rows = log.filter(F.col("batch") < batch_id).select(*_LOG_COLUMNS)
        rows = flag_members(rows, relisted, [STATION], "_moved")
        rows = flag_members(rows, pairs, [STATION, PERSON], "_arrived")
        rows = flag_members(rows, self.watchlist, [PERSON], "_listed")
        return arrived.unionByName(rows.filter("_moved OR _arrived OR _listed").select(*_LOG_COLUMNS))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        s = self.state
        batch.select(*_LOG_COLUMNS, station_bucket().alias("bucket")).write.mode("overwrite").partitionBy(
            "bucket"
        ).parquet(f"{s}/log/batch={batch_id}")

        with temporary_tables():
            pairs = materialise(batch.select(STATION, PERSON).distinct())
            relisted = materialise(semi_join(pairs, self.watchlist, [PERSON]).select(STATION).distinct())
            history = self.affected_history(spark, pairs, relisted, batch_id)
            current = Trace(history, self.watchlist).time_contact_sites(self.mode).select(STATION, PERSON)
            previous = self._version(spark, "sites", batch_id - 1)
            if previous is not None:
                kept = semi_join(previous.select(STATION, PERSON), relisted, [STATION], "left_anti")
                kept = semi_join(kept, pairs, [STATION, PERSON], "left_anti")
                current = kept.unionByName(current).distinct()
            current.write.mode("overwrite").parquet(f"{s}/sites/batch={batch_id}")

        now = spark.read.parquet(f"{s}/sites/batch={batch_id}").select(PERSON).distinct()
        now.write.mode("overwrite").parquet(f"{s}/people/batch={batch_id}")
        now = spark.read.parquet(f"{s}/people/batch={batch_id}")
        before = self._version(spark, "people", batch_id - 1)
        if before is None:
            changes = now.select(PERSON, F.lit("insert").alias("change"))
        else:
            inserts = now.join(before.select(F.col(PERSON).alias("_p")), now[PERSON].eqNullSafe(F.col("_p")), "left_anti")
            deletes = before.join(now.select(F.col(PERSON).alias("_p")), before[PERSON].eqNullSafe(F.col("_p")), "left_anti")
            changes = inserts.select(PERSON, F.lit("insert").alias("change")).unionByName(
                deletes.select(PERSON, F.lit("delete").alias("change"))
            )
        changes.write.mode("overwrite").parquet(f"{s}/changes/batch={batch_id}")


def time_contacts_stream(
    log_stream: DataFrame, watchlist: DataFrame, state: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the strict time-level list in ``state``; see :class:`TimeContactsUpdater`."""
    updater = TimeContactsUpdater(watchlist, state)
    return _writer(log_stream, checkpoint, available_now).foreachBatch(updater).start()


def time_contacts_result(spark: SparkSession, state: str) -> DataFrame:
    """The latest snapshot of the list kept by :func:`time_contacts_stream`."""
    people = spark.read.parquet(f"{state.rstrip('/')}/people")
    last = people.agg(F.max("batch").alias("_last"))
    return people.join(last, F.col("batch") == F.col("_last"), "left_semi").select(PERSON)
