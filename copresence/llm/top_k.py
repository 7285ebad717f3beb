"""Exact search for the best inner products, coarse to fine.

Vectors are cut into equal segments and described by each segment's mean and
deviation.  With both, the product of two segments is at most
``n * (mean * mean + deviation * deviation)``, so a few numbers bound a score
from above (and the distance from below).  Candidates whose bound cannot reach a
query's best scores so far are dropped at 1, then 4, then 16 segments; exact
scores are computed only for the rest.

Vectors that are null or hold null or non-finite components take no part, and
vectors of different lengths are never compared.  Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copresence.operators.joins import materialise

#: Vectors in a block of queries and in a block of candidates.
QUERY_BLOCK = 512
CANDIDATE_BLOCK = 8192

#: Numbers of segments, coarse to fine.
RESOLUTIONS = (1, 4, 16)


def quantised(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` for each component, or null for an unusable vector."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    usable = ~F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(usable & (F.size(vector) > 0), F.transform(wide, lambda x: F.floor(x * scale).cast("double")))


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of equal segments, scaled so that the inner product
    of two rows bounds that of the vectors.  A remainder joins the last segment."""
    width = vectors.shape[1]
    cuts = np.linspace(0, width, min(segments, width) + 1).astype(int)
    sizes = np.diff(cuts)
    sums = np.add.reduceat(vectors, cuts[:-1], axis=1)
    squares = np.add.reduceat(vectors**2, cuts[:-1], axis=1)
    rest = np.sqrt(np.maximum(squares - sums**2 / sizes, 0))
    return np.hstack([sums / np.sqrt(sizes), rest])


def _exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer-valued rows, exact at any size."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.array(whole(a) @ whole(b).T)


def best_in_block(queries: np.ndarray, q_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
    """The ``k`` best candidates of one block for every query: (query, id, score)."""
    coarse = [(segment_statistics(queries, s), segment_statistics(rows, s)) for s in RESOLUTIONS]
    bounds = coarse[-1][0] @ coarse[-1][1].T if len(ids) <= k else coarse[0][0] @ coarse[0][1].T
    # What rounding can take from a bound, which may be negative.
    slack = 1e-9 * np.outer(np.linalg.norm(queries, axis=1), np.linalg.norm(rows, axis=1))
    for at, query in enumerate(queries):
        likely = np.argpartition(-bounds[at], k)[: k + 1] if len(ids) > k + 1 else np.arange(len(ids))
        likely = likely[ids[likely] != q_ids[at]]
        scores = _exact(query[None], rows[likely])[0]
        least = np.partition(scores, -k)[-k] if len(scores) >= k else None
        left = np.arange(len(ids))
        for q, c in coarse:
            if least is not None:
                bound = c[left] @ q[at]
                left = left[bound + slack[at][left] >= float(least)]
        left = left[ids[left] != q_ids[at]]
        scores = _exact(query[None], rows[left])[0]
        order = np.lexsort((ids[left], -scores))[:k]
        for i in order:
            yield q_ids[at], ids[left[i]], scores[i]


def _blocks(df: DataFrame, size: int, rows: int) -> tuple[DataFrame, int]:
    """Vectors gathered into blocks of about ``size`` rows, one row per block."""
    blocks = max(1, -(-rows // size))
    cut = df.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    gathered = cut.groupBy("block", F.size("vector").alias("width")).agg(
        F.collect_list("id").alias("ids"), F.flatten(F.collect_list("vector")).alias("flat")
    )
    return gathered, blocks


def best_products(vectors: DataFrame, is_query: Column, k: int, scale: int) -> DataFrame:
    """The ``k`` vectors with the highest integer products for every query.

    ``vectors`` has ``id`` and ``vector``; ``is_query`` selects the queries, and
    every other row of the table is a candidate for each.  The small blocks of
    queries are sent to every block of candidates, which stays in one task, and only
    each pair's ``k`` best go on.  An empty table gives no rows; repeated rows are
    separate candidates, but none for a query of the same id.
    """
    whole = vectors.select("id", quantised(F.col("vector"), scale).alias("vector"), is_query.alias("asks"))
    stored = materialise(whole.filter(F.col("vector").isNotNull() & F.col("id").isNotNull()))
    counts = stored.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    asked, _ = _blocks(stored.filter("asks"), QUERY_BLOCK, counts[1])
    given, blocks = _blocks(stored, CANDIDATE_BLOCK, counts[0])
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    asked = asked.select("width", F.col("ids").alias("q_ids"), F.col("flat").alias("q_flat"), every)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                q_ids, q_flat, ids, flat = (batch.column(c)[pair].values.to_numpy() for c in ("q_ids", "q_flat", "ids", "flat"))
                found = best_in_block(q_flat.reshape(len(q_ids), -1), q_ids, flat.reshape(len(ids), -1), ids, k)
                columns = [pa.array(c, pa.int64()) for c in zip(*found, strict=True)] or [pa.array([], pa.int64())] * 3
                yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    pairs = given.join(asked, ["block", "width"]).select("q_ids", "q_flat", "ids", "flat")
    best = pairs.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
