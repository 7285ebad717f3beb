"""Toxicity scores from a weighted finite-state grammar over clauses.

Every token gets a symbol: an insult, a threat, a target, a negation, a word
that reports speech, or nothing of note.  Transducers for directed insults,
threats against someone, and negated and reported ones of both are composed into one
machine, which reads each clause that holds an insult or a threat and adds up
what its patterns weigh.  What is reported or negated counts for little; an insult
aimed at somebody counts for more than the word alone, and a threat only counts with
somebody before or after it.

Insults are learned from labelled documents as word beginnings, which also
covers inflected forms.  A logistic curve over the clause scores, fitted on the
same documents, gives the probability.  A null or empty text has no clauses
and gets the base probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copresence.llm.labelled import SAMPLE_DOCS, labelled_sample
from copresence.llm.transducers import Transducer, compose, near, weigh
from copresence.operators.joins import materialise

#: Stems of threats and their endings, in English, German, French and Spanish.
THREAT_FORMS = {
    "kill hurt destroy beat burn": ["", "s", "ed", "ing", "en"],
    "töt schlag vernicht": ["en", "e", "t", "et", "est", "ete"],
    "tu frapp brûl": ["er", "e", "es", "ez", "é", "erai", "erait"],
    "mat golpe quem": ["ar", "o", "as", "a", "an", "é", "ó", "aré"],
}
THREATS = frozenset(stem + ending for stems, endings in THREAT_FORMS.items() for stem in stems.split() for ending in endings)

#: Other words of the grammar that need no learning.
TARGETS = frozenset("you your he she they him them du dich ihr euch er sie tu toi vous il elle ils tú te usted él ella ellos".split())
NEGATIONS = frozenset("not never no isn't aren't nicht nie kein keine ne pas jamais no nunca jamás".split())
REPORTS = frozenset("said says called wrote quoted sagte nannte schrieb dit appelé écrit dijo llamó escribió".split())

#: Lengths of the word beginnings that may mark an insult.
STEM_LETTERS = range(4, 9)

#: An insult is a beginning seen in so many toxic documents at least, and this
#: many times as often there as in other documents, by share.
LEAST_DOCS = 5
LEAST_RATIO = 12.0

#: Most remembered words per Python worker.
REMEMBERED = 400_000

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, END = "oitynre"

#: Weight of an insult on its own, aimed at someone, negated and reported; of a threat
#: after its target, of a target after a threat, and of a negated or reported threat.
WEIGHTS = {INSULT: 1.0, "D": 1.3, "N": 0.3, "R": 0.3, "T": 1.0, "A": 1.0, "W": 0.3}


def grammar() -> Transducer:
    """The composed machine: context first, then what each pattern weighs.

    A weak threat (``M``) is one that is reported or negated.
    """
    return compose(
        [
            near(REPORT, {INSULT: "R", THREAT: "M"}, 8, END),
            near(NEGATION, {INSULT: "N", THREAT: "M"}, 3, END),
            near(TARGET, {INSULT: "D"}, 3, END),
            near(TARGET, {THREAT: "T", "M": "W"}, 4, END),
            near(THREAT, {TARGET: "A"}, 4, END),
            weigh(WEIGHTS),
        ],
        OTHER + INSULT + THREAT + TARGET + NEGATION + REPORT + END,
    )


_EDGES = re.compile(r"^[^\w]+|[^\w]+$")
_ENDS = re.compile(r"[.!?;:]\W*$")


def _bare(chunk: str) -> str:
    return _EDGES.sub("", chunk).lower()


def _stems(word: str) -> list[str]:
    return [word[:n] for n in STEM_LETTERS if n <= len(word)]


class ClauseScorer:
    """Scores the clauses of texts with a learned set of insults."""

    def __init__(self, insults: frozenset[str]):
        self._insults = insults
        self._machine = grammar()
        self._symbols: dict[str, str] = {}

    def _symbol(self, chunk: str) -> str:
        word = _bare(chunk)
        if not self._insults.isdisjoint(_stems(word)):
            found = INSULT
        else:
            kinds = ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS))
            found = next((s for s, words in kinds if word in words), OTHER)
        return found + END if _ENDS.search(chunk) else found

    def clauses(self, text: str | None) -> list[float]:
        """Scores of the clauses in which a pattern matched."""
        chunks = (text or "").split()
        known = self._symbols
        if len(known) > REMEMBERED:
            known.clear()
        for chunk in set(chunks).difference(known):
            known[chunk] = self._symbol(chunk)
        scores = []
        for clause in "".join(map(known.__getitem__, chunks)).split(END):
            if INSULT in clause or THREAT in clause:
                state, total = 0, 0.0
                for symbol in clause:
                    state, _, weight = self._machine.step(state, symbol)
                    total += weight
                if total:
                    scores.append(total)
        return scores

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Per text: the clause scores' sum and number on a log scale, their
        density in the text, and the strongest clause."""
        out = np.zeros((len(texts), 4))
        for row, text in zip(out, texts, strict=True):
            found = self.clauses(text)
            if found:
                total = sum(found)
                row[:] = np.log1p(total), np.log1p(len(found)), np.log1p(1000 * total / len(text)), max(found)
        return out


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insults and the logistic curve over clause features."""

    insults: frozenset[str]
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.weights[0] + features @ self.weights[1:])))


def learn_insults(sample: DataFrame) -> frozenset[str]:
    """Word beginnings that mark toxic documents, from ``text`` and ``label``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = set(map(_bare, set((text or "").split())))
                seen[label].update({stem for w in words for stem in _stems(w)})
        stems = list(seen[0] | seen[1])
        counts = [[seen[k][s] for s in stems] for k in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), *(pa.array(c, pa.int64()) for c in counts)], names=["stem", "clean", "toxic"])

    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if not totals.get(1):
        return frozenset()
    ratio = (F.col("toxic") / totals[1]) / ((F.col("clean") + 0.5) / (totals.get(0, 0) + 1))
    found = (
        sample.select("text", "label")
        .mapInArrow(count, "stem string, clean bigint, toxic bigint")
        .groupBy("stem")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter((F.col("toxic") >= LEAST_DOCS) & (ratio >= LEAST_RATIO))
    )
    return frozenset(r["stem"] for r in found.select("stem").collect())


def _logistic(features: np.ndarray, labels: np.ndarray, pull: float = 1e-2) -> np.ndarray:
    """Weights of a logistic curve by Newton's method, drawn towards zero."""
    rows = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-(rows @ weights)))
        slope = rows.T @ (labels - p) - pull * weights
        bend = (rows * (p * (1 - p))[:, None]).T @ rows + pull * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_DOCS) -> ToxicityModel:
    """Learn insults and the curve from at most ``rows`` labelled documents."""
    sample = materialise(labelled_sample(docs, labels, "toxic", rows))
    insults = learn_insults(sample)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ClauseScorer(insults)
        for batch in batches:
            found = scorer.features(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(list(found)), batch.column("label")], names=["features", "label"])

    found = sample.mapInArrow(measure, "features array<double>, label int").toArrow()
    features = np.array(found.column("features").to_pylist(), float).reshape(-1, 4)
    return ToxicityModel(insults, _logistic(features, found.column("label").to_numpy().astype(float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add the probability that a document is toxic as column ``out``."""

    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = ClauseScorer(model.insults)
        for texts in batches:
            yield pd.Series(model.score(scorer.features(texts.tolist())))

    return docs.withColumn(out, score(F.col(text)))
