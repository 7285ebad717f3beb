"""Quality classifier: an additive model over the form of a text.

The features describe how a text is written (symbols, capitals, repeated words
and lines, word lengths), not what it says, so they hold for any language.  A
null text counts as empty; empty texts get a score like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copresence.llm.additive import AdditiveModel, fit_additive
from copresence.llm.labelled import SAMPLE_DOCS, labelled_sample

_CLASSES = np.zeros(256, np.int64)
for _kind, _bytes in enumerate((b" \t\r\n", b".,;:!?'\"()-", b"0123456789"), 1):
    _CLASSES[list(_bytes)] = _kind
_CLASSES[0x41:0x5B] = 4
_CLASSES[0x61:0x7B] = 5
_CLASSES[0x80:] = 6

#: What each column of ``text_features`` holds.
FEATURES = (
    "log bytes",
    "white space",
    "punctuation",
    "digits",
    "capitals",
    "accented letters",
    "other symbols",
    "mean word bytes",
    "distinct words",
    "distinct lines",
    "mean visible bytes of a word",
    "words ending in a symbol",
)


def text_features(texts: list[str | None]) -> np.ndarray:
    """One row of numbers per text; see :data:`FEATURES`."""
    out = np.zeros((len(texts), len(FEATURES)))
    for row, text in zip(out, texts, strict=True):
        raw = (text or "").encode()
        if not raw:
            continue
        codes = np.frombuffer(raw, np.uint8)
        kinds = np.bincount(_CLASSES, np.bincount(codes, minlength=256), 7) / len(raw)
        words, lines = raw.split(), raw.split(b"\n")
        n = max(len(words), 1)
        ends = [w[-1] for w in words]
        last = _CLASSES[np.array(ends, np.int64)] if ends else np.zeros(0)
        row[:] = (
            np.log(len(raw)),
            kinds[1],
            kinds[2],
            kinds[3],
            kinds[4],
            kinds[6],
            kinds[0],
            len(raw) / n,
            len(set(words)) / n,
            len(set(lines)) / len(lines),
            sum(map(len, words)) / n,
            (last == 0).mean() if ends else 0,
        )
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_DOCS) -> AdditiveModel:
    """Learn quality from at most ``rows`` labelled documents.

    Only their features, a dozen numbers each, go to the driver.
    """
    width = len(FEATURES)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_features(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(list(found)), batch.column("label")], names=["features", "label"])

    sample = labelled_sample(docs, labels, "quality", rows)
    found = sample.mapInArrow(measure, "features array<double>, label int").toArrow()
    features = np.array(found.column("features").to_pylist(), float).reshape(-1, width)
    return fit_additive(features, found.column("label").to_numpy().astype(float))


def score_quality(docs: DataFrame, model: AdditiveModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add the probability that a document is good as column ``out``."""

    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(text_features(texts.tolist())))

    return docs.withColumn(out, score(F.col(text)))
