"""How the sources of a corpus differ in their choice of words.

Within each language, every source is a group.  A term's share in a group is its
count there, smoothed and scaled to parts in a thousand million; only terms that
enough documents of the language hold take part.  Two results come out:

* between any two sources of a language, the sum of the differences of all shares;
* for each source, the terms that it uses most above the language as a whole.

The second does not compare terms one by one.  All terms with the same count in the
group and in the language form one cell and differ by the same amount, so the
difference is worked out once a cell.  Cells of equal difference are merged, the
highest are taken until their terms fill the list, and only these are spelled out, in
order of their UTF-8 bytes.

Sums over all terms are built from blocks of terms, so no task sees a whole
vocabulary.  All arithmetic is on integers or exact decimals.  Null texts, languages
and sources count as empty; repeated rows count each time; an empty table gives no
rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copresence.operators.joins import materialise

#: A term: letters, and everything beyond ASCII.
TERMS = re.compile(rb"[^\x00-\x40\x5b-\x60\x7b-\x7f]+")

#: Counts that a Python worker holds before it passes them on.
HELD_COUNTS = 400_000

#: Counts that one task compares between sources, about, and sources that it
#: compares with all others.
BLOCK_COUNTS = 1_000_000
TILE_SOURCES = 1_000

#: Shares are parts of this number, and each count is raised by this much.
WHOLE = 1_000_000_000
SMOOTHING = 5


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the documents that hold it, ``docs``."""
    names = ["lang", "source", "term", "n", "docs"]

    def rows(held: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, found) in held.items():
            terms = pa.array(counts.keys(), pa.binary()).cast(pa.string())
            group = [pa.array([v], pa.string()).take(pa.array(np.zeros(len(terms), np.int32))) for v in (lang, source)]
            numbers = [pa.array(c.values(), pa.int64()) for c in (counts, found)]
            yield pa.RecordBatch.from_arrays([*group, terms, *numbers], names=names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        size = 0
        for batch in batches:
            langs, sources = (batch.column(i).to_pylist() for i in (0, 1))
            for lang, source, text in zip(langs, sources, batch.column(2), strict=True):
                counts, found = held.setdefault((lang, source), (Counter(), Counter()))
                terms = TERMS.findall(text.as_py().encode().lower())
                size -= len(counts)
                counts.update(terms)
                # Keys of both counters stay in the same order: a term enters both at once.
                found.update(list(dict.fromkeys(terms)))
                size += len(counts)
                if size > HELD_COUNTS:
                    yield from rows(held)
                    held, size = {}, 0
        yield from rows(held)

    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = texts.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def kept_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """Terms in at least ``least_docs`` documents of their language: ``lang``, ``term``,
    ``lang_n`` and ``uses``, the count ``n`` in each ``source`` that has the term."""
    by_term = term_counts(docs).groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("uses")
    )
    return by_term.filter(F.col("docs") >= least_docs).drop("docs")


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term, exact at any size: 1 and up."""
    parts = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    whole = (total + SMOOTHING * terms).cast("decimal(20,0)")
    return F.call_function("div", parts, whole).cast("bigint") + 1


def group_totals(docs: DataFrame, uses: DataFrame, terms: DataFrame) -> DataFrame:
    """Every (``lang``, ``source``) of the corpus with the occurrences of kept terms in
    it (``total``) and in the language (``lang_total``), and the number of these ``terms``."""
    groups = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    own = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    joined = groups.join(own, ["lang", "source"], "left").join(langs, "lang", "left")
    return joined.na.fill(0, ["total", "terms", "lang_total"])


def leading_terms(uses: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms of each group by how far their share exceeds the language's."""
    cells = uses.groupBy("lang", "source", "n", "lang_n").agg(F.count(F.lit(1)).alias("held")).join(groups, ["lang", "source"])
    own, whole = share(F.col("n"), F.col("total"), F.col("terms")), share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    cells = materialise(cells.select("lang", "source", "n", "lang_n", "held", (own - whole).alias("value")).filter("value > 0"))
    group = Window.partitionBy("lang", "source")
    values = cells.groupBy("lang", "source", "value").agg(F.sum("held").alias("held"))
    # Each value has a term at least, so no more than the `top` highest can matter.
    highest = values.withColumn("place", F.row_number().over(group.orderBy(F.desc("value")))).filter(F.col("place") <= top)
    earlier = group.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    highest = highest.withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0))).filter(F.col("before") < top)
    chosen = cells.drop("held").join(highest.drop("held", "place"), ["lang", "source", "value"])
    spelled = uses.join(chosen, ["lang", "source", "n", "lang_n"])
    order = Window.partitionBy("lang", "source", "before").orderBy("term")
    inside = spelled.withColumn("inside", F.row_number().over(order)).filter(F.col("inside") <= top)
    rank = (F.col("before") + F.col("inside")).cast("int")
    return inside.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", rank.alias("rank")).filter(
        F.col("rank") <= top
    )


def _summed_differences(table: pa.Table, tile: int, tiles: int) -> pa.Table:
    """Summed differences between sources over one block of terms.

    Rows without a term hold each source's share of an unused term.
    """
    sources = table.column("source").combine_chunks().dictionary_encode()
    terms = table.column("term").combine_chunks().dictionary_encode()
    at, share_ = sources.indices.to_numpy(), table.column("share").to_numpy()
    used = terms.is_valid().to_numpy(zero_copy_only=False)
    unused = np.zeros(len(sources.dictionary), np.int64)
    unused[at[~used]] = share_[~used]
    term = terms.indices.filter(terms.is_valid()).to_numpy()
    order = np.argsort(term, kind="stable")
    term, at, share_ = term[order], at[used][order], share_[used][order]
    mine = np.arange(tile, len(unused), tiles)
    sums = np.zeros((len(mine), len(unused)), np.int64)
    width = max(1, 2_000_000 // len(unused))
    for first in range(0, len(terms.dictionary), width):
        a, b = np.searchsorted(term, [first, first + width])
        shares = np.repeat(unused[:, None], min(width, len(terms.dictionary) - first), axis=1)
        shares[at[a:b], term[a:b] - first] = share_[a:b]
        for row, source in enumerate(mine):
            sums[row] += np.abs(shares - shares[source]).sum(axis=1)
    own, other = (i.ravel() for i in np.meshgrid(mine, np.arange(len(unused)), indexing="ij"))
    apart = own != other
    names = [sources.dictionary.take(pa.array(i[apart])) for i in (own, other)]
    lang = table.column("lang").combine_chunks()[:1].take(pa.array(np.zeros(int(apart.sum()), np.int32)))
    return pa.table([lang, *names, pa.array(sums.ravel()[apart])], names=["lang", "source", "item", "value"])


def source_distances(uses: DataFrame, groups: DataFrame) -> DataFrame:
    """For each source, every other source of the language by the sum of differences."""
    size = uses.count()
    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    blocks, tiles = max(1, -(-size // BLOCK_COUNTS)), max(1, -(-most // TILE_SOURCES))
    known = uses.join(groups, ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block"),
    )
    none = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(0)
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    unused = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), none.alias("share"), every.alias("block"))
    rows = known.union(unused).withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        return _summed_differences(table, key[2].as_py(), tiles)

    parts = rows.groupBy("lang", "block", "tile").applyInArrow(compare, "lang string, source string, item string, value bigint")
    sums = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return sums.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def audit_sources(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """Compare the sources of each language; ``docs`` has ``lang``, ``source`` and ``text``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Where
    ``part`` is ``pair``, the items are all other sources of the language, the most
    different first; where it is ``term``, the ``top`` terms that the source prefers.
    """
    terms = materialise(kept_terms(docs, least_docs))
    uses = terms.select("lang", "term", "lang_n", F.inline("uses"))
    groups = materialise(group_totals(docs, uses, terms))
    return source_distances(uses, groups).union(leading_terms(uses, groups, top))
