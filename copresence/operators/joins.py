"""Null-safe semi-joins whose small side is broadcast only behind a size check.

The log is the only large input.  The other side of each membership test (the
distinct watchlist, the exposed stations) is derived and usually small, but its
size is not promised.  :func:`bounded_side` materialises it once into the
shared checkpoint folder, counts its rows and text bytes, and the join broadcasts
it only when both are within the configured bounds; otherwise the join is left to
a shuffle join, whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copresence.session import broadcast_max_bytes, broadcast_max_rows, checkpoint_root, is_local, work_folder

#: How to release each table materialised in the innermost :func:`temporary_tables`.
_releases: ContextVar[list[Callable[[], object]] | None] = ContextVar("releases", default=None)


class BoundedSide:
    """A materialised join side, and whether it is small enough to broadcast."""

    def __init__(self, df: DataFrame, broadcastable: bool):
        self.df = df
        self.broadcastable = broadcastable

    def join_side(self) -> DataFrame:
        return F.broadcast(self.df) if self.broadcastable else self.df


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete what :func:`materialise` stores inside the ``with`` block when it ends.

    For work that is finished by then, such as a written list or a micro-batch.
    DataFrames built in the block must not be read after it.
    """
    releases: list[Callable[[], object]] = []
    token = _releases.set(releases)
    try:
        yield
    finally:
        _releases.reset(token)
        for release in releases:
            release()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several later uses.

    The rows are written as a Parquet table in a new folder under the shared
    checkpoint folder and read back: one pass, reliable (a lost executor does
    not force recomputation from the log), the lineage is cut, and readers get
    column pruning and exact sizes.  A cluster session without a checkpoint
    folder persists the rows in executor memory and disk instead.  Inside
    :func:`temporary_tables` the rows are released when the block ends.
    """
    spark = df.sparkSession
    releases = _releases.get()
    if checkpoint_root(spark) is None and not is_local(spark):
        stored = df.persist()
        if releases is not None:
            releases.append(stored.unpersist)
        return stored
    path = work_folder(spark, "table")
    if releases is not None:
        releases.append(lambda: delete_folder(spark, path))
    df.write.parquet(path)
    return spark.read.parquet(path)


def text_bytes(df: DataFrame) -> Column:
    """Aggregate: the bytes of all text columns of ``df`` together."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if isinstance(f.dataType, T.StringType)]
    return F.coalesce(F.sum(reduce(Column.__add__, texts, F.lit(0))), F.lit(0))


def bounded_side(df: DataFrame) -> BoundedSide:
    """Materialise a derived side and measure it."""
    spark = df.sparkSession
    stored = materialise(df)
    size = stored.agg(F.count(F.lit(1)).alias("rows"), text_bytes(stored).alias("bytes")).first()
    return BoundedSide(stored, size["rows"] <= broadcast_max_rows(spark) and size["bytes"] <= broadcast_max_bytes(spark))


def null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], prefix: str) -> Column:
    """Condition that ``on`` columns equal those of ``right`` named with ``prefix``; null equals null."""
    return reduce(Column.__and__, [left[c].eqNullSafe(right[f"{prefix}{c}"]) for c in on])


def semi_join(left: DataFrame, right: DataFrame | BoundedSide, on: Sequence[str], how: str = "left_semi") -> DataFrame:
    """Rows of ``left`` whose ``on`` columns equal some row of ``right``; null equals null.

    Each left row appears once however many right rows match, so repeats in
    ``right`` never multiply rows.  With ``how="left_anti"``, the other rows.
    """
    side = right.join_side() if isinstance(right, BoundedSide) else right
    renamed = side.select(*[F.col(c).alias(f"_r_{c}") for c in on])
    return left.join(renamed, null_safe(left, renamed, on, "_r_"), how)


def flag_members(left: DataFrame, right: DataFrame | BoundedSide, on: Sequence[str], flag: str) -> DataFrame:
    """``left`` with a boolean column ``flag``: whether ``right`` has its ``on`` columns.

    ``right`` must hold each combination once.
    """
    side = right.join_side() if isinstance(right, BoundedSide) else right
    renamed = side.select(*[F.col(c).alias(f"_r_{c}") for c in on], F.lit(True).alias("_found"))
    joined = left.join(renamed, null_safe(left, renamed, on, "_r_"), "left")
    return joined.select(*[left[c] for c in left.columns], F.col("_found").isNotNull().alias(flag))
