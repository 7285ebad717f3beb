import os

import pytest
from pyspark.sql import functions as F


def write_lines(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_preview_orders_and_numbers(spark):
    from copresence.plans.reports import preview

    df = spark.createDataFrame([("b", 2), (None, 1), ("a", 3), ("c", 4)], "k string, v int")
    got = [tuple(r) for r in preview(df, ["k"], 3).collect()]
    assert got == [(1, None, 1), (2, "a", 3), (3, "b", 2)]
