import random

from pyspark.sql import functions as F

from copresence.operators.scan import Agg, expand_counts, prefix_scan


def brute(rows):
    out = {}
    for g, o, v in rows:
        same = [(o2, v2) for g2, o2, v2 in rows if g2 == g]
        before = [v2 for o2, v2 in same if o2 < o]
        upto = [(o2, v2) for o2, v2 in same if o2 <= o]
        last = max(upto)[1] if upto else None
        prev = max((o2 for o2, _ in same if o2 < o), default=None)
        out[(g, o)] = (sum(before), max(v2 for _, v2 in upto), last, prev)
    return out


def test_prefix_scan_matches_brute_force_across_buckets(spark):
    rng = random.Random(7)
    rows = []
    for g in ["a", "b", None]:
        orders = rng.sample(range(-40, 60), 30)
        rows += [(g, o, rng.randint(1, 9)) for o in orders]
    df = spark.createDataFrame(rows, "g string, o long, v long").repartition(5)
    aggs = [
        Agg("s", "sum", "v", inclusive=False),
        Agg("mx", "max", "v", inclusive=True),
        Agg("lst", "last", "v", inclusive=True),
        Agg("prev", "last", "o", inclusive=False),
    ]
    # two bits per bucket: every group spans many buckets
    got = prefix_scan(df, ["g"], "o", aggs, bits=2).collect()
    want = brute(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.s, r.mx, r.lst, r.prev) == want[(r.g, r.o)]


def test_expand_counts(spark):
    df = spark.createDataFrame([("x", 3), ("y", 0), ("z", 1)], "k string, n long")
    got = sorted(r.k for r in expand_counts(df, "n").collect())
    assert got == ["x", "x", "x", "z"]
