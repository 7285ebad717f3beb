"""Classifiers on held-out rows, vector search and filters against plain models."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from copresence.llm import quality, top_k, toxicity
from copresence.llm.additive import fit_additive
from copresence.llm.fuse import build_filter, maybe_in


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(4000, 3))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 1] > 0)).astype(float)
    model = fit_additive(rows[:3000], labels[:3000])
    assert ((model.score(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.9
    flat = fit_additive(rows[:0], labels[:0])
    assert np.allclose(flat.score(rows), 0.5)


@pytest.mark.parametrize("n", [0, 1, 700, 20_000])
def test_filter_holds_all_keys_and_few_others(n):
    rng = np.random.default_rng(n)
    keys = rng.integers(0, 2**63, n, dtype=np.uint64)
    made = build_filter(keys)
    assert maybe_in(made, keys).all()
    assert maybe_in(made, rng.integers(0, 2**63, 20_000, dtype=np.uint64)).mean() < 0.02


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: toxic ones hold invented insults, poor ones are full of symbols."""
    rng = random.Random(4)
    words = [f"{a}{b}" for a in "bdfgklmn" for b in ("aro", "elim", "unto", "isca", "opre")]
    rows, labels = [], []
    for i in range(600):
        text = [rng.choice(words) for _ in range(rng.randrange(20, 80))]
        toxic, good = i % 3 == 0, i % 5 != 0
        for _ in range(3 * toxic):
            text.insert(rng.randrange(len(text)), "zorgel" + rng.choice(["", "en", "s", "ung"]))
        rows.append((i, " ".join(text if good else [w + "%%$" for w in text])))
        labels.append((i, int(good), int(toxic)))
    rows += [(1000, None), (1001, "")]
    labels.append((1002, None, None))
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_classifiers_on_held_out_rows(labelled, label):
    docs, labels = labelled
    train = labels.filter("doc_id % 4 <> 0")
    if label == "quality":
        scored = quality.score_quality(docs, quality.fit_quality(docs, train))
    else:
        scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, train))
    rows = scored.join(labels, "doc_id", "left").filter("doc_id % 4 = 0 OR doc_id >= 1000").collect()
    held = [r for r in rows if r.doc_id < 1000]
    assert sum((r.score > 0.5) == bool(r[label]) for r in held) / len(held) > 0.9
    assert all(0 <= r.score <= 1 for r in rows) and len(rows) == 152


def test_reported_insults_count_less():
    scorer = toxicity.ClauseScorer(frozenset(["zorg"]))
    aimed, alone, reported, clean = (sum(scorer.clauses(t)) for t in ("you zorgel", "zorgel", "he said zorgel", "he said. fine"))
    assert aimed > alone > reported > clean == 0


def plain_threats(words):
    """What the threats of one clause weigh, by looking around each of them."""
    kinds = {"you": "target", "he": "target", "not": "negation", "said": "report", "kill": "threat", "killed": "threat"}
    clause, total = [kinds.get(w) for w in words], 0.0
    last = None
    for i, kind in enumerate(clause):
        if kind == "threat":
            weak = "report" in clause[max(0, i - 8) : i] or "negation" in clause[max(0, i - 3) : i]
            aimed = "target" in clause[max(0, i - 4) : i]
            total += (0.3 if weak else 1.0) * aimed
            last = None if weak or aimed else i
        elif kind == "target" and last is not None and i - last <= 4:
            total += 1.0
    return total


def test_threats_equal_a_plain_matcher():
    """The sentences are made up for this test."""
    scorer = toxicity.ClauseScorer(frozenset())
    direct, reported = (sum(scorer.clauses(t)) for t in ("I will kill you", "he said he would not kill you"))
    assert direct > reported > 0 == sum(scorer.clauses("we kill time. you wait"))
    rng = random.Random(6)
    for _ in range(2000):
        words = rng.choices(["you", "he", "not", "said", "we", "go", "on", "there"], weights=[1, 1, 1, 1, 4, 4, 4, 4], k=rng.randrange(1, 14))
        words.insert(rng.randrange(len(words) + 1), rng.choice(["kill", "killed"]))
        assert sum(scorer.clauses(" ".join(words))) == pytest.approx(plain_threats(words)), words


def test_best_products_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(300, 10)), 1).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(400, None), (420, [1.0, None]), (440, [float("nan")] * 10)]
    found = top_k.best_products(spark.createDataFrame(rows, "id long, vector array<double>"), F.col("id") % 20 == 0, 7, 64)
    whole = np.floor(np.array(vectors) * 64).astype(int)
    expected = []
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        others = [i for i in range(300) if i != q]
        best = sorted(others, key=lambda i, s=scores: (-s[i], i))[:7]
        expected += [(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == expected


def plain_best(rows, k):
    for q, query in rows:
        scores = [(-sum(int(a) * int(b) for a, b in zip(query, v, strict=True)), i) for i, v in rows if i != q]
        yield from ((q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1))


def test_best_products_may_be_negative_or_huge():
    rng = np.random.default_rng(4)
    for trial in range(60):
        vectors = rng.integers(-50, 50, (40, 10)).astype(float)
        if trial % 3 == 1:
            vectors[:, 0] = 900 * np.where(np.arange(40) == 0, -1, 1)
        if trial % 3 == 2:
            vectors *= 30_000_001
        rows, ids = vectors, np.arange(40)
        found = list(top_k.best_in_block(rows[:4], ids[:4], rows, ids, 20))
        plain = list(plain_best(list(enumerate(vectors.tolist())), 20))
        want = [(q, i, score) for q, _, i, score in plain if q < 4]
        assert [(int(q), int(i), int(s)) for q, i, s in found] == want


def test_no_vectors_give_no_rows(spark):
    empty = spark.createDataFrame([], "id long, vector array<double>")
    assert top_k.best_products(empty, F.col("id") % 20 == 0, 5, 64).collect() == []
