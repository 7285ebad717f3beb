import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from copresence.llm import resampling

COMMON = "the of and to in is that it for as with was on be by".split()


def make_documents():
    docs = []
    for i in range(90):
        words = [COMMON[(i * k + k) % len(COMMON)] for k in range(i % 40)]
        docs.append((i, " ".join(words + ["Übung", "x1"] * (i % 3)), "extra"))
    repeated = "the same text " * 10
    return docs + [(200 + i, repeated, None) for i in range(6)] + [(300, None, None), (301, "", None), (None, repeated, None), (7, repeated, None), (7, repeated, None)]


def plain_model(docs, targets, percent=10, least=20):
    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)

    def buckets(texts):
        return Counter(crc32(w.encode()) % 10000 for t in texts for w in words(t))

    s, t = buckets(d[1] for d in docs), buckets(targets)
    s_all, t_all = s.total(), t.total()
    rows = []
    for doc, text, *_ in docs:
        own = [crc32(w.encode()) % 10000 for w in words(text)]
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (s_all + 10000) / ((s[b] + 1) * (t_all + 10000)))) for b in own)
        h = int(sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc, len(own), weight, score))
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    ranks = {}
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        ranks.setdefault(row, []).append(rank)
    return sorted(((*r, ranks[r].pop() if ranks.get(r) else None) for r in rows), key=repr)


@pytest.mark.parametrize("percent", [10, 37, 100])
def test_the_draw_equals_a_plain_model(spark, percent):
    docs = make_documents()
    targets = ["The Übung is in the text", None, "same as it was"]
    found = resampling.draw_like_target(
        spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(5),
        spark.createDataFrame([(t,) for t in targets], "text string"),
        percent=percent,
    )
    got = [(r["doc_id"], r["n_features"], r["weight"], r["score"], r["rank"]) for r in found.collect()]
    assert sorted(got, key=repr) == plain_model(docs, targets, percent)


def test_nothing_to_draw(spark):
    target = spark.createDataFrame([("a b",)], "text string")
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.draw_like_target(empty, target).collect() == []
    short = spark.createDataFrame([(1, "too short")], "doc_id long, text string")
    assert resampling.draw_like_target(short, target).first()["rank"] is None


def test_runs_of_words_are_features_too():
    words, found = resampling.feature_buckets("One two THREE", 2, 10000)
    features = [b"one", b"two", b"three", b"one two", b"two three"]
    assert words == 3 and sorted(found) == sorted(crc32(f) % 10000 for f in features)


def test_nth_row_by_counting_equals_sorting(spark):
    rows = [((i * 7919) % 13 - 6, (i * 104729) % 5 * 10**15, i) for i in range(120)]
    df = spark.createDataFrame(rows, "low long, id long, row long")
    for n in (1, 2, 59, 60, 119, 120):
        last = resampling.nth_row(df, ["low", "id", "row"], n)
        first = [r for r in rows if list(r[: len(last)]) <= last]
        assert sorted(first) == sorted(rows)[:n]
