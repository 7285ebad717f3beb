"""Balanced label propagation: linked documents share a shard, row counts stay even.

Documents with equal texts form a group, and groups may be linked with each other.
Label propagation first joins linked groups into larger ones of bounded size
(:mod:`copresence.llm.propagation`).  Every document starts in a shard chosen
by a hash of its id.  In each round, every group that has no place yet wishes for
the shard that holds most of its rows, of those with room for all of them, and
shards admit groups until they are full.  Rounds go on until every group has its
place or no shard has room for one.  Documents without links then fill what room is
left, so shard sizes differ by at most one row.

Large groups are few and are placed first, one by one.  A group that no shard can
hold whole is split into pieces, which come after all whole groups and fill one
shard after the other.  A null text is linked with nothing: it has no text to share.
Repeated rows and null ids are placed like any other row; an empty table gives no
rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copresence.llm.propagation import cluster_nodes
from copresence.llm.ranking import number_within
from copresence.operators.joins import materialise

#: A group of more than this share of a shard is large, and is split in pieces of
#: about this size where no shard can hold it whole.
PIECES_PER_SHARD = 64

#: Linked groups join while they have at most this share of a shard.
CLUSTERS_PER_SHARD = 16

#: Orders of admission within one class of group sizes.
_PORTIONS = 2048


def _quotas(rows: int, shards: int) -> list[int]:
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def _admitted(wishes: list[tuple[int, int, int]], free: list[int]) -> dict[int, int]:
    """The last portion that each shard takes in; lowers ``free`` by their rows.

    ``wishes`` are portion, shard and rows.  Once a shard has refused groups of one
    class of sizes, smaller groups wait, so that the refused ones can choose again.
    """
    taken, full, refused = {}, set(), None
    for portion, shard, rows in sorted(wishes):
        if refused is not None and portion // _PORTIONS > refused:
            break
        if shard in full or rows > free[shard]:
            full.add(shard)
            refused = portion // _PORTIONS
            continue
        free[shard] -= rows
        taken[shard] = portion
    return taken


def place_large(cells: list[tuple], free: list[int]) -> tuple[list[tuple], dict]:
    """Places of large groups, largest first, and the pieces of those that fit nowhere.

    ``cells`` are link, piece, home and rows.  Lowers ``free`` by what is placed.
    """
    held, pieces = defaultdict(Counter), defaultdict(Counter)
    for link, piece, home, rows in cells:
        held[link][home] += rows
        pieces[link][piece] += rows
    placed, split = [], {}
    for link in sorted(held, key=lambda k: (-held[k].total(), k)):
        roomy = [s for s, room in enumerate(free) if room >= held[link].total()]
        if not roomy:
            split[link] = pieces[link]
            continue
        shard = max(roomy, key=lambda s: (held[link][s], free[s]))
        free[shard] -= held[link].total()
        placed += [(link, piece, shard) for piece in pieces[link]]
    return placed, split


def place_small(groups: DataFrame, free: list[int]) -> list[DataFrame]:
    """Places of small groups: ``link``, ``piece`` and ``shard``.

    ``groups`` has ``link``, ``rows`` and ``held``, the rows by home shard.  Lowers
    ``free`` by what is placed.  Portions are on a log scale, so that a shard with
    little room left still finds portions that fit.
    """
    placed = []
    while True:
        seed = F.lit(len(placed))
        room = F.array(*map(F.lit, free))
        choices = F.transform("held", lambda held, s: F.struct(held, F.xxhash64("link", s, seed), s.alias("shard")))
        fitting = F.filter(choices, lambda c: F.get(room, c["shard"]) >= F.col("rows"))
        drawn = F.log2(F.shiftrightunsigned(F.xxhash64("link", seed), 1) + F.lit(1.0))
        portion = F.floor(32 * drawn).cast("int") - _PORTIONS * F.floor(F.log2("rows")).cast("int")
        wished = groups.select("link", "rows", "held", F.array_max(fitting)["shard"].alias("wish"), portion.alias("portion"))
        wished = materialise(wished.filter("wish IS NOT NULL"))
        wishes = [tuple(r) for r in wished.groupBy("portion", "wish").agg(F.sum("rows")).collect()]
        if not wishes:
            return placed
        taken = _admitted(wishes, free)
        allowed = reduce(lambda a, b: a | b, [(F.col("wish") == s) & (F.col("portion") <= n) for s, n in taken.items()], F.lit(False))
        placed.append(wished.filter(allowed).select("link", F.lit(0).cast("bigint").alias("piece"), F.col("wish").alias("shard")))
        if all(portion <= taken.get(shard, portion - 1) for portion, shard, _ in wishes):
            return placed
        groups = wished.filter(~allowed)


def place_pieces(split: dict, free: list[int]) -> list[tuple]:
    """Places of the pieces of split groups, one shard after the other, roomiest first."""
    placed = []
    for link, pieces in split.items():
        shard = max(range(len(free)), key=free.__getitem__)
        for piece, rows in sorted(pieces.items()):
            if rows > free[shard]:
                shard = max(range(len(free)), key=free.__getitem__)
            if rows <= free[shard]:
                free[shard] -= rows
                placed.append((link, piece, shard))
    return placed


def propagate(cells: DataFrame, shards: int, rows: int) -> DataFrame:
    """The ``shard`` of every ``link`` and ``piece`` that has a place.

    ``cells`` has ``link`` (the group), ``piece``, ``home`` (first shard), ``rows``
    and ``large``.  ``rows`` counts all documents; no shard takes more than its part.
    """
    free = _quotas(rows, shards)
    large = cells.filter("large").select("link", "piece", "home", "rows").collect()
    placed, split = place_large([tuple(r) for r in large], free)
    held = F.array(*[F.sum(F.when(F.col("home") == s, F.col("rows")).otherwise(0)) for s in range(shards)])
    small = place_small(cells.filter("NOT large").groupBy("link").agg(F.sum("rows").alias("rows"), held.alias("held")), free)
    placed += place_pieces(split, free)
    schema = T.StructType([cells.schema["link"], T.StructField("piece", T.LongType()), T.StructField("shard", T.IntegerType())])
    return reduce(DataFrame.union, small, cells.sparkSession.createDataFrame(placed, schema))


def _placed(shard: Column, rank: Column, counts: dict[int, int], shards: int) -> tuple[Column, Column]:
    """Shard and slot of each row: its own shard while the quota lasts, then
    whatever room is left, in order of the shards."""
    quota = _quotas(sum(counts.values()), shards)
    before = counts.get(-1, 0)
    spare = F.when(shard == -1, rank)
    for s in range(shards):
        spare = spare.when((shard == s) & (rank >= quota[s]), rank - quota[s] + before)
        before += max(0, counts.get(s, 0) - quota[s])
    to, slot = F.when(spare.isNull(), shard), F.when(spare.isNull(), rank)
    start = 0
    for s in range(shards):
        used = min(counts.get(s, 0), quota[s])
        room = quota[s] - used
        to = to.when(spare < start + room, F.lit(s))
        slot = slot.when(spare < start + room, spare - start + used)
        start += room
    return to.cast("int"), slot.cast("bigint")


def _join_groups(stored: DataFrame, links: DataFrame, quota: int) -> DataFrame:
    """``stored`` with one ``link`` for all groups that propagation puts together."""
    groups = stored.filter("link IS NOT NULL").groupBy(F.col("link").alias("node")).agg(F.count(F.lit(1)).alias("rows"))
    clusters = cluster_nodes(groups, links, quota).filter("node <> label").withColumnRenamed("node", "link")
    return materialise(stored.join(clusters, "link", "left").withColumn("link", F.coalesce("label", "link")).drop("label"))


def shard_rows(docs: DataFrame, link: Column, shards: int = 8, links: DataFrame | None = None) -> DataFrame:
    """Add ``shard`` and ``slot`` to documents; rows with an equal ``link`` belong together.

    ``docs`` needs ``doc_id``; its other columns are kept.  ``links`` has ``a`` and ``b``,
    two values of ``link`` whose documents should share a shard too, if possible.
    Slots count from 0 in every shard without gaps.
    """
    home = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    stored = materialise(docs.select("doc_id", F.struct("*").alias("row"), link.alias("link"), home.alias("home")))
    rows = stored.count()
    if links is not None:
        stored = _join_groups(stored, links, rows // shards // CLUSTERS_PER_SHARD)
    groups = stored.filter("link IS NOT NULL").groupBy("link").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    pieces = F.ceil(F.col("n") * PIECES_PER_SHARD / max(rows // shards, 1))
    piece = F.when(F.col("n").isNotNull(), F.pmod(F.xxhash64("doc_id", F.lit(1)), pieces))
    linked = materialise(stored.join(groups, "link", "left").withColumn("piece", piece).withColumn("large", pieces > 1)).drop("n")
    cells = linked.filter("piece IS NOT NULL").groupBy("link", "piece", "home", "large").agg(F.count(F.lit(1)).alias("rows"))
    keys = ["link", "piece"]
    final = propagate(materialise(cells), shards, rows)
    wished = materialise(linked.join(final, keys, "left").withColumn("shard", F.coalesce("shard", F.lit(-1))).drop(*keys, "home", "large"))
    counts = {r["shard"]: r["count"] for r in wished.groupBy("shard").count().collect()}
    ranked = number_within(wished, ["shard"], ["doc_id"], "_rank", rows)
    shard, slot = _placed(F.col("shard"), F.col("_rank"), counts, shards)
    return ranked.select("row.*", shard.alias("shard"), slot.alias("slot"))
