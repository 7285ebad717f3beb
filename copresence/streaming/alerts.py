"""Alerts for phones that entered a station and did not leave in time.

The clock is the latest time at which any row was received.  An enter is due when
the clock has passed its deadline: twelve hours to leave and two more for late
delivery.  If no exit that answers it was received by then, it raises an alert, once.

What can still matter is stored after each batch: enters that wait for an exit, exits
that a late enter may still need, and the clock.  So a batch reads its own rows and the
last hours' events, whatever the length of the feed, and a stopped stream goes on where
it ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from copresence.operators.joins import delete_folder, materialise, temporary_tables
from copresence.schema import ENTER, EXIT, PERSON, PRESENCE_FEED, STATION

#: Seconds within which a phone should leave, and the same with time for late delivery.
STAY_SECONDS = 12 * 3600
DEADLINE_SECONDS = STAY_SECONDS + 2 * 3600

ALERTS = f"{STATION} string, {PERSON} string, entry_ts bigint"

#: The alerts of a whole stored feed, in plain SQL.
REFERENCE_SQL = """
SELECT DISTINCT e.station_id, e.person_id, e.ts AS entry_ts
FROM presence_feed e
WHERE e.kind = 1 AND e.station_id IS NOT NULL AND e.person_id IS NOT NULL
  AND e.received_ts <= e.ts + 50400
  AND (SELECT max(received_ts) FROM presence_feed) > e.ts + 50400
  AND NOT EXISTS (
    SELECT 1 FROM presence_feed x
    WHERE x.station_id = e.station_id AND x.person_id = e.person_id AND x.kind = 2
      AND x.ts BETWEEN e.ts AND e.ts + 43200 AND x.received_ts <= e.ts + 50400)
"""


def read_feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A live feed arriving as Parquet files under ``path`` (a folder or glob), in order of receipt."""
    reader = spark.readStream.schema(PRESENCE_FEED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def open_events(rows: DataFrame, clock: int) -> DataFrame:
    """Enters without an exit in time, and exits that an enter received after ``clock`` may need.

    Rows without station, person or time are left out, and so are those received after
    their deadline.  Repeated events become one, received when the first of them was.
    """
    known = F.col(STATION).isNotNull() & F.col(PERSON).isNotNull() & F.col("kind").isin(ENTER, EXIT)
    known &= F.col("received_ts") <= F.col("ts") + DEADLINE_SECONDS
    events = rows.filter(known).repartition(STATION, PERSON).groupBy(STATION, PERSON, "ts", "kind").agg(F.min("received_ts").alias("received_ts"))
    # Time is cut into spans as long as a stay.  A stay reaches from its enter to the end of
    # one span and from there into the next, so two running minima find the first receipt
    # of its exits, however many events a phone has.
    exit_received = F.when(F.col("kind") == EXIT, F.col("received_ts"))
    own = F.struct(F.col("ts").alias("t"), exit_received.alias("left"), F.lit(False).alias("latest"))
    latest = F.struct((F.col("ts") + STAY_SECONDS).alias("t"), F.lit(None).cast("bigint").alias("left"), F.lit(True).alias("latest"))
    points = events.select("*", F.inline(F.when(F.col("kind") == ENTER, F.array(own, latest)).otherwise(F.array(own))))
    span = Window.partitionBy(STATION, PERSON, "span").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    points = points.withColumn("span", F.floor(F.col("t") / STAY_SECONDS))
    points = points.withColumns({"before": F.min("left").over(span.orderBy("t")), "after": F.min("left").over(span.orderBy(F.desc("t")))})
    first = F.min(F.when(F.col("latest"), F.col("before")).otherwise(F.col("after")))
    events = points.groupBy(STATION, PERSON, "ts", "kind", "received_ts").agg(first.alias("left"))
    answered = F.coalesce(F.col("left") <= F.col("ts") + DEADLINE_SECONDS, F.lit(False))
    needed = F.when(F.col("kind") == ENTER, ~F.col("answered")).otherwise(F.col("ts") + DEADLINE_SECONDS >= clock)
    return events.withColumn("answered", answered).filter(needed).select(*PRESENCE_FEED.names)


class OpenStayUpdater:
    """``foreachBatch`` function that appends alerts to ``output`` and keeps open events under ``state``.

    Each batch reads the events that the one before it left.  An alert that is already
    stored is not raised again, so a batch can run twice.
    """

    def __init__(self, output: str, state: str):
        self.output = output
        self.state = state.rstrip("/")
        self.stored: set[int] = set()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*PRESENCE_FEED.names)
        if batch_id:
            rows = rows.unionByName(spark.read.schema(PRESENCE_FEED).parquet(f"{self.state}/{batch_id - 1}"))
        clock = rows.agg(F.max("received_ts")).first()[0] or 0
        with temporary_tables():
            events = materialise(open_events(rows, clock))
            due = (F.col("kind") == ENTER) & (F.col("ts") + DEADLINE_SECONDS < clock)
            raised = spark.read.schema(ALERTS).parquet(self.output)
            alerts = events.filter(due).select(STATION, PERSON, F.col("ts").alias("entry_ts"))
            alerts.join(raised, [STATION, PERSON, "entry_ts"], "left_anti").write.mode("append").parquet(self.output)
            time = spark.createDataFrame([(None, None, None, None, clock)], PRESENCE_FEED)
            events.filter(~due).unionByName(time).write.mode("overwrite").parquet(f"{self.state}/{batch_id}")
        # Running this batch again reads what the one before it left, and nothing older.
        for old in [n for n in self.stored if n < batch_id - 1]:
            delete_folder(spark, f"{self.state}/{old}")
            self.stored.remove(old)
        self.stored.add(batch_id)


def open_stay_alerts_stream(feed: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each stay that is open too long once to a Parquet table at ``output``.

    ``feed`` is a stream in order of ``received_ts``.  Rows without station, person or
    time only move the clock; rows received after their deadline change nothing else.
    """
    feed.sparkSession.createDataFrame([], ALERTS).write.mode("append").parquet(output)
    writer = feed.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.foreachBatch(OpenStayUpdater(output, f"{checkpoint.rstrip('/')}/open-events")).start()
