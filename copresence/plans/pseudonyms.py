"""Sharing a presence log and a watchlist without phone numbers.

A pseudonym is a keyed hash of the phone: SHA-256 over secret bytes and the hash of
other secret bytes and the phone.  Phone numbers are few enough to try them all, so
without the key a plain hash would hide nothing.  The key is a table of one row in a
private folder, apart from the shared tables.  It is made on first use and then kept,
so later runs give a phone the same pseudonym.  Whoever can read it can test phones;
whoever loses it can't continue the shared tables.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copresence.schema import PERSON, STATION

#: Bytes of each half of the key: the block length of SHA-256.
KEY_BYTES = 64


def stored_key(spark: SparkSession, private: str) -> DataFrame:
    """The key stored in the folder ``private``: ``inner``, ``outer``; a new one if there is none."""
    path = f"{private.rstrip('/')}/pseudonym_key"
    new = spark.createDataFrame([(secrets.token_bytes(KEY_BYTES), secrets.token_bytes(KEY_BYTES))], "inner binary, outer binary")
    new.coalesce(1).write.mode("ignore").parquet(path)
    return spark.read.parquet(path)


def pseudonym(person: Column, key: DataFrame) -> Column:
    """The pseudonym of a phone, 64 hex digits; null stays null.

    The key enters as a subquery, so its bytes never show in a plan or an event log.
    Two runs that make a first key at the same moment leave two rows, and this fails.
    """
    inner = F.sha2(F.concat(key.select("inner").scalar(), person.cast("binary")), 256)
    return F.sha2(F.concat(key.select("outer").scalar(), F.unhex(inner)), 256)


def share_log(log: DataFrame, watchlist: DataFrame, private: str, out: str) -> DataFrame:
    """Store ``log`` and ``watchlist`` under ``out`` with ``pseudonym`` in place of the phone.

    Every row is kept, repeats included, and equal phones have equal pseudonyms in
    both tables, so tracing finds the same contacts.  Returns the stored log.
    """
    spark = log.sparkSession
    name = pseudonym(F.col(PERSON), stored_key(spark, private)).alias("pseudonym")
    watchlist.select(name).write.parquet(f"{out}/watchlist")
    log.select(STATION, "ts", "kind", name).write.parquet(f"{out}/log")
    return spark.read.parquet(f"{out}/log")
