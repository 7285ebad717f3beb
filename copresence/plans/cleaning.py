"""One clean presence log from the stored log and the raw text feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copresence.schema import ENTER, EXIT, PERSON, STATION
from copresence.sources.text import parse_presence_text

EVENT = [STATION, "ts", "kind", PERSON]


def is_valid() -> Column:
    """Whether a record names a station, a person and a time, and is an enter or an exit."""
    known = (F.col(STATION) != "") & (F.col(PERSON) != "") & F.col("ts").isNotNull()
    return F.coalesce(known & F.col("kind").isin(ENTER, EXIT), F.lit(False))


def clean_log(log: DataFrame, lines: DataFrame, out: str) -> DataFrame:
    """Store every valid event once, and set every other record aside.

    ``log`` is a presence log and ``lines`` has raw log lines (``line_no``,
    ``line``); empty lines are no records.  Three Parquet tables are written
    under ``out``: ``log``, the distinct valid events of both inputs;
    ``rejected_rows``, the other log rows; and ``rejected_lines``, the other
    lines with their numbers.  Returns the stored ``log``.
    """
    parsed = lines.filter(F.col("line") != "").select("line_no", "line", *parse_presence_text(F.col("line")))
    events = log.filter(is_valid()).select(*EVENT).unionByName(parsed.filter(is_valid()).select(*EVENT))
    log.filter(~is_valid()).write.parquet(f"{out}/rejected_rows")
    parsed.filter(~is_valid()).select("line_no", "line").write.parquet(f"{out}/rejected_lines")
    events.distinct().write.parquet(f"{out}/log")
    return log.sparkSession.read.parquet(f"{out}/log")
