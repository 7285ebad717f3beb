"""Drawing the documents that look most like a target text collection.

A document's weight is the log-likelihood ratio of its words (or runs of words)
between the target and the corpus, over hashed buckets.  Random noise of the Gumbel
kind, fixed by the document's id, turns the highest scores into a sample without
replacement in which a document's chance grows with its likeness to the target.

1. Both collections are counted by bucket; the gains of all buckets are one small
   array, which every task scores whole texts with.
2. The scores are stored.  The last one drawn is found by bisection: each job counts
   exactly how many stored rows lie below a few values at once, and narrows the range;
   among equal scores it goes on with the ids.  Nothing is sorted for it.
3. Only the drawn rows are sorted, in ranges, for their ranks.

Null texts have no words and weigh 0.  A null id draws its noise from an empty id and
comes last among equal scores; repeated rows are separate rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copresence.operators.joins import materialise

#: A word: ASCII letters, digits and everything beyond ASCII.
WORDS = re.compile(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")

#: Buckets that features are hashed into.
BUCKETS = 10_000

#: Values whose rows one job of the bisection counts.
PIVOTS = 32

#: Drawn rows that one task sorts, about.
RANGE_ROWS = 500_000

#: In order of: highest score, smallest id, first row stored.
_ORDER = ["low", "id", "row"]


def feature_buckets(text: str | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of each run of 1 to ``longest`` words."""
    words = WORDS.findall((text or "").encode().lower())
    features = list(words)
    for n in range(2, longest + 1):
        features += map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
    return len(words), np.fromiter(map(crc32, features), np.int64, len(features)) % buckets


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                totals += np.bincount(feature_buckets(text.as_py(), longest, buckets)[1], minlength=buckets)
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], names=["bucket", "n"])

    counted = docs.select("text").mapInArrow(count, "bucket bigint, n bigint")
    totals = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature adds to a document's weight, by bucket, in thousandths.

    Every bucket counts once more than it was seen.
    """
    s_all, t_all = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratios = ((float(t + 1) * s_all) / (float(s + 1) * t_all) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, fixed by the seed and the document's id."""
    key = f"{seed}:{'' if doc_id is None else doc_id}"
    drawn = int(sha256(key.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def score_likeness(docs: DataFrame, gains: np.ndarray, longest: int = 1, seed: int = 2024) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document."""
    names = ["doc_id", "n_words", "n_features", "weight", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words, found = feature_buckets(text.as_py(), longest, len(gains))
                weight = int(gains[found].sum())
                rows.append((doc, words, len(found), weight, weight + noise(doc, seed)))
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return docs.select("doc_id", "text").mapInArrow(score, ", ".join(f"{n} bigint" for n in names))


def nth_row(rows: DataFrame, order: list[str], n: int) -> list[int]:
    """The ``order`` values of the ``n``-th row (from 1) in ascending order, by counting.

    ``order`` names integral columns without nulls.  The list ends early where the
    values found tell the first ``n`` rows from the others.
    """
    found: list[int] = []
    for column in order:
        value = F.col(column)
        low, high, upto = rows.agg(F.min(value), F.max(value), F.count(F.lit(1))).first()
        below = 0
        while low < high:
            pivots = sorted({low + (high - low) * i // PIVOTS for i in range(PIVOTS)})
            counts = list(rows.agg(*[F.count_if(value <= p) for p in pivots]).first())
            enough = next((i for i, c in enumerate(counts) if c >= n), len(pivots))
            if enough < len(pivots):
                high, upto = pivots[enough], counts[enough]
            if enough:
                low, below = pivots[enough - 1] + 1, counts[enough - 1]
        found.append(low)
        if upto == n:
            break
        n -= below
        rows = rows.filter(value == low)
    return found


def _up_to(order: list[str], last: list[int]) -> Column:
    """Whether a row comes no later than the one with the values ``last``."""
    column, value = F.col(order[0]), last[0]
    if len(last) == 1:
        return column <= value
    return (column < value) | ((column == value) & _up_to(order[1:], last[1:]))


def ranked(rows: DataFrame, order: list[str], n: int) -> DataFrame:
    """Add ``rank``, 1 to ``n`` in ascending ``order``: each task sorts one range of rows."""
    ranges = rows.repartitionByRange(max(1, -(-n // RANGE_ROWS)), *order).withColumn("range", F.spark_partition_id())
    stored = materialise(ranges)
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
    starts = starts.select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return stored.withColumn("inside", inside).join(starts, "range").withColumn("rank", F.col("start") + F.col("inside"))


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = BUCKETS, seed: int = 2024
) -> DataFrame:
    """Score every document by its likeness to ``target`` and draw the given percentage.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``.  Only documents of at
    least ``least_words`` words can be drawn, and the percentage is of these.  Returns
    one row per document: ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score``
    and ``rank``, which is null for those not drawn.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = score_likeness(docs, gains, longest, seed)
    last_id = F.lit(2**63 - 1)
    keys = [(-F.col("score")).alias("low"), F.coalesce("doc_id", last_id).alias("id"), F.monotonically_increasing_id().alias("row")]
    stored = materialise(scored.select("*", *keys))
    eligible = F.col("n_words") >= least_words
    n = percent * stored.filter(eligible).count() // 100
    columns = scored.columns
    if not n:
        return stored.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    drawn = eligible & _up_to(_ORDER, nth_row(stored.filter(eligible), _ORDER, n))
    others = stored.filter(~drawn).select(*columns, F.lit(None).cast("bigint").alias("rank"))
    return ranked(stored.filter(drawn), _ORDER, n).select(*columns, "rank").union(others)
