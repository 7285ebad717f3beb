import pytest
from pyspark.sql import functions as F

from copresence.functions import drop_first, overlaps


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_overlaps_closed_and_inverted(spark):
    rows = [(100, 200, 200, 210), (100, 200, 201, 210), (200, 100, 150, 160), (100, 200, 50, 99), (100, 200, 50, 100)]
    df = spark.createDataFrame(rows, "lo long, hi long, a long, b long")
    got = [r[0] for r in df.select(overlaps(F.col("lo"), F.col("hi"), F.col("a"), F.col("b"))).collect()]
    assert got == [True, False, True, False, True]


def test_drop_first(spark):
    df = spark.createDataFrame([([1, 2, 3], 1), ([1, 2, 3], -2), ([1, 2], 5)], "a array<long>, k int")
    got = [r[0] for r in df.select(drop_first(F.col("a"), F.col("k"))).collect()]
    assert got == [[2, 3], [1, 2, 3], []]
