"""Exact deduplication of new batches against immutable snapshots.

A snapshot stores one entry per distinct text in buckets, and next to each
bucket a static filter over its keys.  Of a new batch, equal texts are grouped
among themselves first, so a text that floods the batch is one entry from then
on.  The filters screen those entries; only the positive ones are joined with
the snapshot's buckets, where all bytes of the SHA-256 digest and the length
decide.

Texts are equal when identical after lower-casing A to Z only; a null text
counts as empty.  Of equal texts the row with the largest id stays.  Rows with a
null id never stay before others; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copresence.llm.fuse import build_filter, maybe_in
from copresence.operators.joins import materialise

#: Distinct texts per bucket and filter, about.
BUCKET_ENTRIES = 20_000

_TEXT = ["digest", "n_bytes"]


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, SHA-256 ``digest`` and ``n_bytes`` of every normalised text."""
    names = ["doc_id", *_TEXT]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t.as_py() or "").encode().lower() for t in batch.column("text")]
            found = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
            sizes = pa.array(list(map(len, texts)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found, sizes], names=names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(digest, "doc_id bigint, digest binary, n_bytes bigint")


def distinct_texts(digests: DataFrame) -> DataFrame:
    """One entry per text: the largest id (``keep_id``) and the number of rows."""
    return digests.groupBy(*_TEXT).agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


@dataclass(frozen=True)
class Snapshot:
    """Stored entries and filters, both by bucket."""

    entries: DataFrame
    filters: DataFrame
    buckets: int

    def bucketed(self, entries: DataFrame) -> DataFrame:
        return _bucketed(entries, self.buckets)


def _bucketed(entries: DataFrame, buckets: int) -> DataFrame:
    key = F.xxhash64("digest", "n_bytes")
    return entries.withColumn("key", key).withColumn("bucket", F.pmod(key, F.lit(buckets)).cast("int"))


def take_snapshot(digests: DataFrame) -> Snapshot:
    """Store the distinct texts of ``digests`` with a filter for each bucket."""
    entries = materialise(distinct_texts(digests))
    buckets = max(1, -(-entries.count() // BUCKET_ENTRIES))
    keyed = _bucketed(entries, buckets)

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        made = build_filter(rows["key"].to_numpy().view(np.uint64))
        return pd.DataFrame({"bucket": rows["bucket"].iloc[:1], "filter": [made]})

    filters = keyed.select("bucket", "key").groupBy("bucket").applyInPandas(build, "bucket int, filter binary")
    return Snapshot(keyed, materialise(filters), buckets)


def screen(batch: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add ``maybe_known``: whether the snapshot may hold an entry's text."""
    keyed = snapshot.bucketed(batch)

    def probe(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        hits = np.zeros(len(rows), bool)
        if len(filters) and len(rows):
            hits = maybe_in(filters["filter"].iloc[0], rows["key"].to_numpy().view(np.uint64))
        return rows.drop(columns=["bucket", "key"]).assign(maybe_known=hits)

    schema = "digest binary, n_bytes bigint, keep_id bigint, group_size bigint, maybe_known boolean"
    return keyed.groupBy("bucket").cogroup(snapshot.filters.groupBy("bucket")).applyInPandas(probe, schema)


def merge_batch(batch: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The snapshot's and the batch's distinct texts as one set of entries."""
    screened = materialise(screen(distinct_texts(batch), snapshot))
    fresh = screened.filter(~F.col("maybe_known")).drop("maybe_known")
    positive = screened.filter("maybe_known").drop("maybe_known")
    old = snapshot.entries.drop("bucket", "key")
    renamed = positive.withColumnsRenamed({"keep_id": "new_id", "group_size": "new_rows"})
    joined = old.join(renamed, _TEXT, "full_outer").select(
        *_TEXT,
        F.greatest("keep_id", "new_id").alias("keep_id"),
        (F.coalesce("group_size", F.lit(0)) + F.coalesce("new_rows", F.lit(0))).alias("group_size"),
    )
    return joined.unionByName(fresh)


def find_copies(docs: DataFrame, stored: Column) -> DataFrame:
    """For every document, which row of its text stays.

    ``stored`` marks rows of the snapshot, the others are the new batch; the
    result does not depend on the split.  Returns ``doc_id``, ``digest``,
    ``n_bytes``, ``keep_id`` and ``group_size``.
    """
    digests = materialise(text_digests(docs).withColumn("stored", stored))
    snapshot = take_snapshot(digests.filter("stored"))
    groups = merge_batch(digests.filter("NOT stored"), snapshot)
    return digests.drop("stored").join(groups, _TEXT)
