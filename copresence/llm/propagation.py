"""Clusters of bounded size from a table of links, by label propagation.

Every node starts with a label of its own.  In each round, links are joined with
the labels, and a node moves to the label that most of its neighbours have, of those
that come before its own in a fixed random order, so that two nodes never just swap.
A label takes in nodes while its rows stay within the quota.  Rounds end when no
node moves, or after :data:`ROUNDS`: longer chains fall into several clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copresence.llm.ranking import BLOCK_ROWS
from copresence.operators.joins import materialise
from copresence.operators.scan import DEFAULT_BUCKET_BITS, Agg, prefix_scan

#: Most rounds of propagation.
ROUNDS = 8


def _wishes(both: DataFrame, labels: DataFrame) -> DataFrame:
    """Where nodes want to move: ``node``, ``wish``."""
    theirs = labels.select(F.col("node").alias("other"), F.col("label").alias("wish"), F.col("turn").alias("wish_turn"))
    votes = both.join(theirs, "other").groupBy("node", "wish", "wish_turn").agg(F.count(F.lit(1)).alias("votes"))
    earlier = votes.join(labels.select("node", "turn"), "node").filter("wish_turn < turn")
    return earlier.groupBy("node").agg(F.max_by("wish", F.struct("votes", -F.col("wish_turn"))).alias("wish"))


def cluster_nodes(nodes: DataFrame, links: DataFrame, quota: int) -> DataFrame:
    """The cluster of every linked node: ``node``, ``label``.

    ``nodes`` has distinct ``node`` and their ``rows``; ``links`` has ``a`` and ``b``, in any
    direction.  Links of unknown nodes, of a node with itself and repeated links don't
    count.  No cluster of several nodes has more than ``quota`` rows.
    """
    both = links.select("a", "b").union(links.select("b", "a")).toDF("node", "other").filter("node <> other").distinct()
    both = materialise(both)
    linked = nodes.join(both.select("node").distinct(), "node", "left_semi")
    labels = materialise(linked.select("node", "rows", F.col("node").alias("label"), F.xxhash64("node").alias("turn")))
    # Candidates of one label are admitted in a random order, in blocks of bounded size.
    places = (labels.count() // BLOCK_ROWS + 1) << DEFAULT_BUCKET_BITS
    for _ in range(ROUNDS):
        sizes = labels.groupBy(F.col("label").alias("wish")).agg(F.sum("rows").alias("held"))
        wished = labels.join(_wishes(both, labels), "node").withColumn("place", F.pmod(F.xxhash64("node", "wish"), F.lit(places)))
        queued = prefix_scan(materialise(wished), ["wish"], "place", [Agg("joining", "sum", "rows")])
        moves = queued.join(sizes, "wish").filter(F.col("held") + F.col("joining") <= quota).select("node", "wish")
        moves = materialise(moves)
        if moves.isEmpty():
            break
        label = F.coalesce("wish", "label")
        labels = materialise(labels.join(moves, "node", "left").select("node", "rows", label.alias("label"), F.xxhash64(label).alias("turn")))
    return labels.select("node", "label")
