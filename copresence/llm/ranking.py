"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one group that a single task numbers, about.
BLOCK_ROWS = 20_000


def number_within(df: DataFrame, group: list[str], order: list[str], out: str, rows: int) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... without gaps within each ``group``.

    A group is cut into blocks by a hash of ``order``, whose values must be
    distinct within the group.  Each block is numbered on its own and starts
    where the earlier blocks of its group end, so a group that holds most rows
    is spread over many tasks.  ``rows`` is the row count of ``df``; ``df`` is
    read twice and should be stored.
    """
    blocks = max(1, -(-rows // BLOCK_ROWS))
    staged = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        staged.groupBy(*group, "_block")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .drop("_n")
    )
    inside = F.row_number().over(Window.partitionBy(*group, "_block").orderBy(*order)) - 1
    return (
        staged.withColumn("_inside", inside)
        .join(starts, [*group, "_block"])
        .withColumn(out, (F.col("_start") + F.col("_inside")).cast("bigint"))
        .drop("_block", "_start", "_inside")
    )
