"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copresence.operators.joins import materialise


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: ``id``, ``component``.

    ``links`` has ``a`` and ``b``.  Every round, each id takes the smallest label
    among its neighbours and then that label's own label, which halves long
    chains; it ends when no label changes.
    """
    both = links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct()
    both = materialise(both.toDF("id", "other"))
    labels = materialise(both.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("component")))
    while True:
        near = both.join(labels.withColumnsRenamed({"id": "other", "component": "theirs"}), "other")
        best = near.groupBy("id").agg(F.min("theirs").alias("theirs"))
        lower = labels.join(best, "id").select("id", F.least("component", "theirs").alias("via"), F.col("component").alias("old"))
        further = labels.withColumnsRenamed({"id": "via", "component": "end"})
        after = materialise(lower.join(further, "via").select("id", F.least("via", "end").alias("component"), "old"))
        labels = after.drop("old")
        if after.filter("component <> old").isEmpty():
            return labels
