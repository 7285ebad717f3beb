"""Schemas of the presence log, the watchlist and the derived tables.

Every field is nullable: the collectors deliver nulls in any column, and a
null identifier is treated as an ordinary value that matches another null.
"""

from pyspark.sql import types as T

#: One row per enter or exit event: station, event time (epoch seconds),
#: kind (1 = enter, 2 = exit, anything else unknown) and phone.
PRESENCE_LOG = T.StructType(
    [
        T.StructField("station_id", T.StringType(), True),
        T.StructField("ts", T.LongType(), True),
        T.StructField("kind", T.IntegerType(), True),
        T.StructField("person_id", T.StringType(), True),
    ]
)

#: The presence log as it is delivered live, with the time at which each row was received.
PRESENCE_FEED = T.StructType([*PRESENCE_LOG, T.StructField("received_ts", T.LongType(), True)])

#: The same four fields as raw text, the way a headerless CSV file holds them.
PRESENCE_TEXT = T.StructType(
    [
        T.StructField("station_id", T.StringType(), True),
        T.StructField("ts", T.StringType(), True),
        T.StructField("kind", T.StringType(), True),
        T.StructField("person_id", T.StringType(), True),
    ]
)

#: The watchlist: one listed phone per row, exact text.
WATCHLIST = T.StructType([T.StructField("person_id", T.StringType(), True)])

#: The presence log with identifiers read as numbers.
NUMERIC_PRESENCE_LOG = T.StructType(
    [
        T.StructField("station_id", T.LongType(), True),
        T.StructField("ts", T.LongType(), True),
        T.StructField("kind", T.IntegerType(), True),
        T.StructField("person_id", T.LongType(), True),
    ]
)

ENTER = 1
EXIT = 2

STATION = "station_id"
PERSON = "person_id"
