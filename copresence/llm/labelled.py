"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a classifier is fitted on.
SAMPLE_DOCS = 12_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_DOCS) -> DataFrame:
    """Texts with their 0 or 1 ``label``, at most ``rows`` of them.

    The sample is the labelled ids that come first by a hash, the same on every
    run.  Rows with another or no label take no part.  Returns ``text`` and
    ``label``.
    """
    chosen = (
        labels.filter(F.col(label).isin(0, 1))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
