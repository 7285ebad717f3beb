"""Exact n-gram Jaccard join through a matrix of tokens and document groups.

Tokens are hashed shingles of five words.  Two documents link when their sets
overlap by three quarters of their union.

1. Equal sets are one document from the start.
2. Tokens are put in one fixed order for all documents, common ones last.  Of two
   sets that link, each has a common token among its first quarter in that order,
   whatever the order is.  So only these first tokens are compared over the whole
   table, and only documents that share one of them stay candidates.  How common a
   token is comes from counts over all documents in a fixed number of buckets.
3. Candidates are put into groups: documents with the same smallest hash are
   compared with one of them, and those that truly link form a group.
4. The matrix holds the union of every group's tokens.  By the first tokens of a
   document, at least one of which any partner must hold, it names the groups
   worth a look; counting all of the document's tokens in a group's union bounds
   the overlap with every member; only groups whose bound reaches three quarters
   are opened and their members compared.

All comparisons are exact and nothing is capped.  Groups and links grow with the
number of documents, never with its square, however many copies a text has.

A text without words, or null, has no tokens and links with nothing.  Rows with a
null id are returned without a component.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copresence.llm.components import components
from copresence.llm.shingles import chunks, mix
from copresence.operators.joins import bounded_side, materialise

#: Buckets in which tokens are counted, the parts that the counts travel in, and how
#: many partial counts one task adds up.
COUNT_BUCKETS = 1 << 20
COUNT_SLICES = 16
ADDED_COUNTS = 64

#: Members of a group whose tokens form one column of the matrix.
COLUMN_DOCS = 64

#: Hashes by which documents are put into groups.
GROUPINGS = 8

#: Documents that link share one of so many tokens among their first ones.
HEAD_SHARE = 8

_BITS = 48
_LEVELS = 127


def set_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, the size ``n_shingles`` of its token set, and a digest of the set.

    Each task adds rows that count its tokens by bucket: ``slice`` and ``task`` name
    them, ``counts`` holds unsigned 32-bit numbers.
    """
    names = ["doc_id", "n_shingles", "d0", "d1", "slice", "task", "counts"]
    types = [*[pa.int64()] * 4, pa.int32(), pa.int32(), pa.binary()]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_BUCKETS, np.uint32)
        for ids, sets in chunks(batches):
            sums = np.array([(len(s), s.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s), initial=np.uint64(0))) for s in sets], np.uint64)
            counts += np.bincount(_buckets(np.concatenate(sets)), minlength=COUNT_BUCKETS).astype(np.uint32)
            known = [pa.array(ids, pa.int64()), *(pa.array(c.view(np.int64)) for c in np.ascontiguousarray(sums.T))]
            yield pa.RecordBatch.from_arrays([*known, *(pa.nulls(len(ids), t) for t in types[4:])], names=names)
        task = TaskContext.get().partitionId()
        told = [range(COUNT_SLICES), [task] * COUNT_SLICES, [c.tobytes() for c in np.split(counts, COUNT_SLICES)]]
        columns = [*(pa.nulls(COUNT_SLICES, t) for t in types[:4]), *(pa.array(c, t) for c, t in zip(told, types[4:], strict=True))]
        yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id bigint, n_shingles bigint, d0 bigint, d1 bigint, slice int, task int, counts binary"
    return docs.select("doc_id", "text").mapInArrow(digest, schema)


def _buckets(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - _BITS)).astype(np.int64) % COUNT_BUCKETS


def token_levels(counts: DataFrame) -> np.ndarray:
    """How common the tokens of each bucket are, 0 to 126: eighths of doublings above the mean.

    ``counts`` has ``slice``, ``task`` and ``counts``.  Some partial counts are added
    at a time, until one is left of each slice.
    """

    def add(key: tuple, table: pa.Table) -> pa.Table:
        total = np.zeros(COUNT_BUCKETS // COUNT_SLICES, np.uint64)
        for part in table.column("counts"):
            total += np.frombuffer(part.as_py(), np.uint32 if len(part.as_py()) == 4 * len(total) else np.uint64)
        return pa.table([pa.array([key[0].as_py()], pa.int32()), pa.array([key[1].as_py()], pa.int32()), pa.array([total.tobytes()])], ["slice", "task", "counts"])

    tasks = counts.agg(F.max("task")).first()[0] or 0
    while True:
        merged = counts.groupBy("slice", F.floor(F.col("task") / ADDED_COUNTS).cast("int").alias("sum"))
        counts = materialise(merged.applyInArrow(add, "slice int, task int, counts binary"))
        tasks //= ADDED_COUNTS
        if not tasks:
            break
    slices = {r["slice"]: np.frombuffer(r["counts"], np.uint64) for r in counts.collect()}
    if not slices:
        return np.zeros(COUNT_BUCKETS, np.uint8)
    totals = np.concatenate([slices[i] for i in range(COUNT_SLICES)]).astype(float)
    return np.clip(8 * np.log2(np.maximum(totals, 1) / max(totals.mean(), 1e-9)), 0, _LEVELS - 1).astype(np.uint8)


def head_tokens(size: int) -> int:
    """How many of a set's first tokens are compared over the whole table.

    Two sets that have ``k`` tokens in common have ``m`` of them among the first
    ``size - k + m`` of each, in any order that both follow.  A link needs three
    quarters of the larger set, and ``m`` grows with the smaller one.
    """
    return size - -(-3 * size // 4) + 1 + size // HEAD_SHARE


def ordered_tokens(docs: DataFrame, levels: np.ndarray, first_only: bool) -> DataFrame:
    """``doc_id``, ``n_shingles`` and the ``tokens`` in the common order, or only the first ones.

    Each value starts with how common the token is, so that ascending order puts
    rare tokens first.  Rows without an id or words are left out.
    """

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in chunks(batches):
            kept, sizes, lists = [], [], []
            for doc, tokens in zip(ids, sets, strict=True):
                if doc is None or not len(tokens):
                    continue
                values = np.sort((tokens >> np.uint64(64 - _BITS)).astype(np.int64) | (levels[_buckets(tokens)].astype(np.int64) << _BITS))
                kept.append(doc)
                sizes.append(len(tokens))
                lists.append(values[: head_tokens(len(values))] if first_only else values)
            ends = np.cumsum([0, *map(len, lists)]).astype(np.int32)
            values = pa.array(np.concatenate(lists) if lists else np.zeros(0, np.int64))
            columns = [pa.array(kept, pa.int64()), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, values)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(order, "doc_id bigint, n_shingles bigint, tokens array<bigint>")


def candidate_sets(docs: DataFrame, firsts: DataFrame, levels: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ordered ``tokens`` of documents that share enough of their first tokens.

    ``firsts`` has the ``doc_id`` of one document for each distinct set.  The smallest
    partner of a document has three quarters of its size, which sets how much is enough.
    Texts and tokens are not shuffled while the ids that choose among them are few
    enough to be broadcast.
    """
    first = bounded_side(firsts.select("doc_id")).join_side()
    heads = materialise(ordered_tokens(docs, levels, True).join(first, "doc_id", "left_semi"))
    tokens = heads.select("doc_id", "n_shingles", F.explode("tokens").alias("token"))
    shared = materialise(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("token"))
    held = tokens.join(shared, "token").groupBy("doc_id", "n_shingles").agg(F.count(F.lit(1)).alias("held"))
    enough = 1 + F.floor(F.ceil(0.75 * F.col("n_shingles")) / HEAD_SHARE)
    chosen = bounded_side(held.filter(F.col("held") >= enough).select("doc_id")).join_side()
    return ordered_tokens(docs.join(chosen, "doc_id", "left_semi"), levels, False)


def _alike(a: str, b: str) -> Column:
    """Whether the sets ``tokens``, ``n_shingles`` under two prefixes link."""
    both = F.size(F.array_intersect(f"{a}_tokens", f"{b}_tokens"))
    return 100 * both >= 75 * (F.col(f"{a}_n") + F.col(f"{b}_n") - both)


def _named(sets: DataFrame, side: str) -> DataFrame:
    return sets.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"{side}_n"), F.col("tokens").alias(f"{side}_tokens"))


def _group_links(sets: DataFrame) -> DataFrame:
    """Links between documents and one other with the same smallest hash.

    By the first hash, the other is the document whose tokens are most common on
    average: of many variants of a text, the one closest to what they share.  By
    the further hashes it is any, which reaches variants far from the centre.
    """
    levels = F.aggregate("tokens", F.lit(0).cast("bigint"), lambda total, t: total + F.shiftright(t, _BITS))
    central = F.struct((levels / F.col("n_shingles")).alias("level"), -F.col("doc_id"))
    found = []
    for seed in range(GROUPINGS):
        least = F.array_min(F.transform("tokens", lambda t: F.xxhash64(t, F.lit(seed))))
        order = F.xxhash64("doc_id", F.lit(seed)) if seed else central
        keyed = sets.select("doc_id", least.alias("key"), order.alias("order"))
        firsts = keyed.groupBy("key").agg(F.max_by("doc_id", "order").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
        pairs = keyed.withColumnRenamed("doc_id", "a").join(firsts, "key").filter("a <> b").select("a", "b")
        found.append(pairs)
    pairs = materialise(reduce(DataFrame.union, found).distinct())
    return pairs.join(_named(sets, "a"), "a").join(_named(sets, "b"), "b").filter(_alike("a", "b")).select("a", "b")


def _needed() -> Column:
    """How many tokens of a document any partner must hold."""
    return F.ceil(F.col("n_shingles") * 0.75).cast("int")


def _matrix_links(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between documents of different groups.

    Of two groups, the documents of the smaller one look at the other.
    """
    sized = groups.join(groups.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "component").withColumnRenamed("id", "doc_id")
    group = F.struct(F.coalesce("size", F.lit(1)).alias("size"), F.coalesce("component", "doc_id").alias("id"))
    grouped = materialise(sets.join(sized, "doc_id", "left").withColumn("group", group).drop("size", "component"))
    rarest = F.slice("tokens", 1, F.size("tokens") - _needed() + 1)
    placed = grouped.select("doc_id", "group", "n_shingles", F.size("tokens").alias("held"), F.posexplode(rarest).alias("at", "token"))
    probes = materialise(placed.withColumn("rest", F.col("held") - F.col("at")).drop("held", "at"))
    matrix = probes.groupBy("token", "group").agg(F.max("rest").alias("most_rest"), F.min("n_shingles").alias("least_n"))
    several = matrix.groupBy("token").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("token")
    matrix = materialise(matrix.join(several, "token"))
    # From their first common token on, two sets share at most what is left of
    # the shorter rest; a link needs three sevenths of both sizes.
    reaches = 7 * F.least("rest", "most_rest") >= 3 * (F.col("n_shingles") + F.col("least_n"))
    looks = probes.withColumnRenamed("group", "own").join(matrix, "token").filter(F.expr("own < group") & reaches)
    looks = looks.select("doc_id", "group").distinct()
    looks = materialise(looks)
    opened = grouped.join(looks.select("group").distinct(), "group", "left_semi").select("group", "doc_id", "n_shingles", "tokens")
    sizes = opened.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / COLUMN_DOCS).alias("columns"))
    members = materialise(opened.join(sizes, "group").withColumn("column", F.pmod(F.xxhash64("doc_id"), F.col("columns"))))
    union = members.groupBy("group", "column").agg(F.array_distinct(F.flatten(F.collect_list("tokens"))).alias("union"), F.min("n_shingles").alias("least_n"))
    asked = looks.join(union, "group").join(sets, "doc_id")
    # A link takes three sevenths of both sizes, so the smallest member sets the least overlap.
    most = F.size(F.array_intersect("tokens", "union"))
    reaches = (most >= _needed()) & (7 * most >= 3 * (F.col("n_shingles") + F.col("least_n")))
    worth = asked.filter(reaches).select(F.col("doc_id").alias("a"), "group", "column")
    inside = members.select("group", "column", F.col("doc_id").alias("b"), F.col("n_shingles").alias("b_n"), F.col("tokens").alias("b_tokens"))
    return worth.join(inside, ["group", "column"]).join(_named(sets, "a"), "a").filter(_alike("a", "b")).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links."""
    told = materialise(set_digests(docs))
    digests = told.filter("slice IS NULL").select("doc_id", "n_shingles", "d0", "d1")
    levels = token_levels(told.filter("slice IS NOT NULL").select("slice", "task", "counts"))
    same = ["n_shingles", "d0", "d1"]
    equal = digests.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("first"))
    equal = materialise(equal)
    sets = materialise(candidate_sets(docs, equal.select(F.col("first").alias("doc_id")), levels))
    links = materialise(_group_links(sets))
    groups = components(links)
    links = links.union(_matrix_links(sets, groups))
    found = components(links).withColumnRenamed("id", "first")
    firsts = equal.join(found, "first", "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    return digests.join(firsts, same, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
