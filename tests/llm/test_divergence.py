import random
import re
from collections import Counter, defaultdict

import pytest

from copresence.llm import divergence


def make_documents(seed, rows=160):
    """Made-up texts over a small vocabulary, with odd rows among them."""
    pick = random.Random(seed)
    vocabulary = ["the", "The", "of", "and", "é", "Éa", "日本", "zeta", "rare", "b2b", "x"] + [f"w{chr(97 + i)}" for i in range(20)]
    docs = []
    for i in range(rows):
        lang = pick.choice(["en", "en", "de", None, ""])
        source = pick.choice(["a", "a", "a", "b", "c", None, "é"])
        weights = [1 + (j * (i % 5 + 1)) % 7 for j in range(len(vocabulary))]
        docs.append((lang, source, " ".join(pick.choices(vocabulary, weights, k=pick.randint(0, 30)))))
    return docs + [("fr", "alone", "un deux"), ("fr", "zwei", None), ("it", "only", ""), docs[0], docs[0]]


def plain_model(docs, least, top):
    counts, langs, held = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lowered)
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    rows = []
    for lang in {g[0] for g in counts}:
        kept = [t for t, n in held[lang].items() if n >= least]
        for (own, _), c in counts.items():
            if own == lang:
                langs[lang].update({t: c[t] for t in kept})

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 1000000000 * (c[t] + 5) // total for t in kept}

        whole = shares(langs[lang])
        groups = {s: c for (own, s), c in counts.items() if own == lang}
        for source, c in groups.items():
            p = shares(c)
            others = {s: sum(abs(p[t] - q) for t, q in shares(o).items()) for s, o in groups.items() if s != source}
            terms = {t: p[t] - whole[t] for t in kept if c[t] and p[t] > whole[t]}
            for part, items, most in (("pair", others, None), ("term", terms, top)):
                order = sorted(items.items(), key=lambda i: (-i[1], i[0].encode()))[:most]
                rows += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(order, 1)]
    return sorted(rows)


@pytest.mark.parametrize("seed, least, top", [(1, 3, 4), (2, 1, 50), (3, 30, 2), (4, 1000, 5)])
def test_the_audit_equals_a_plain_model(spark, seed, least, top):
    docs = make_documents(seed)
    df = spark.createDataFrame(docs, "lang string, source string, text string").repartition(4)
    found = divergence.audit_sources(df, least, top)
    assert sorted(map(tuple, found.collect())) == plain_model(docs, least, top)


def test_blocks_and_tiles_change_nothing(spark, monkeypatch):
    docs = make_documents(5)
    monkeypatch.setattr(divergence, "BLOCK_COUNTS", 20)
    monkeypatch.setattr(divergence, "TILE_SOURCES", 2)
    monkeypatch.setattr(divergence, "HELD_COUNTS", 10)
    df = spark.createDataFrame(docs, "lang string, source string, text string").selectExpr("*", "1 AS n", "'x' AS term")
    assert sorted(map(tuple, divergence.audit_sources(df, 2, 5).collect())) == plain_model(docs, 2, 5)


def test_no_documents(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "lang string, source string, text string")).collect() == []


def test_shares_are_exact_beyond_a_long(spark):
    count, total, terms = 30_000_000_000_000, 900_000_000_000_000, 7_000_000
    row = spark.range(1).select(divergence.share(*(divergence.F.lit(n) for n in (count, total, terms)))).first()
    assert row[0] == 1 + 1000000000 * (count + 5) // (total + 5 * terms)
