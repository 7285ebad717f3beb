"""Random small logs, many at once, against the row-by-row model.

Each case gets its own station and phone names (prefixed with the case
number), so one Spark job checks all cases: the lists of the union are the
unions of the per-case lists.
"""

import random

import pytest
from pyspark.sql import functions as F

from copresence.plans.tracing import Trace
from copresence.schema import PRESENCE_LOG, WATCHLIST
from tests.model import contact_lists

N_CASES = 150


def random_case(rng, case):
    stations = [f"{case}s{i}" for i in range(rng.randint(1, 3))]
    people = [f"{case}p{i}" for i in range(rng.randint(2, 7))]
    rows = []
    for _ in range(rng.randint(1, 30)):
        s, p = rng.choice(stations), rng.choice(people)
        t = rng.randint(0, 40)
        kind = rng.choice([1, 2, 1, 2, 1, 2, 0, 3, None])
        ts = None if rng.random() < 0.05 else t
        rows.append((s, ts, kind, p))
        if rng.random() < 0.5:
            rows.append((s, t + rng.randint(0, 10), 3 - kind if kind in (1, 2) else 2, p))
        if rng.random() < 0.05:
            rows.append(rows[-1])
    watch = rng.sample(people, rng.randint(1, 2)) + [f"{case}ghost"]
    return rows, watch


@pytest.fixture(scope="module")
def cases():
    rng = random.Random(20260302)
    return [random_case(rng, c) for c in range(N_CASES)]


def expected(cases, tolerant):
    station, time_ = set(), set()
    for rows, watch in cases:
        s, t = contact_lists(rows, watch, tolerant)
        station |= s
        time_ |= t
    return station, time_


def frames(spark, cases, shuffle_seed=None, shift=0):
    rows = [(s, None if ts is None else ts + shift, k, p) for case in cases for s, ts, k, p in case[0]]
    if shuffle_seed is not None:
        random.Random(shuffle_seed).shuffle(rows)
    watch = [(p,) for case in cases for p in case[1]]
    log = spark.createDataFrame(rows, PRESENCE_LOG)
    wl = spark.createDataFrame(watch, WATCHLIST)
    return log, wl


def people(df):
    return {r.person_id for r in df.collect()}


@pytest.mark.parametrize("mode", ["strict", "tolerant"])
def test_lists_match_model(spark, cases, mode):
    want_station, want_time = expected(cases, mode == "tolerant")
    trace = Trace(*frames(spark, cases))
    assert people(trace.station_contacts()) == want_station
    assert people(trace.time_contacts(mode)) == want_time


def test_lists_ignore_row_order_partitioning_and_time_shift(spark, cases):
    base = Trace(*frames(spark, cases))
    log, wl = frames(spark, cases, shuffle_seed=5, shift=1_000_000_007)
    moved = Trace(log.repartition(7, F.rand(3)), wl)
    for mode in ["strict", "tolerant"]:
        assert people(moved.time_contacts(mode)) == people(base.time_contacts(mode))
    assert people(moved.station_contacts()) == people(base.station_contacts())


def test_time_list_within_station_list(spark, cases):
    trace = Trace(*frames(spark, cases))
    station = people(trace.station_contacts())
    assert people(trace.time_contacts("strict")) <= station
    assert people(trace.time_contacts("tolerant")) <= station


def test_sweep_and_broadcast_overlap_agree(spark, cases):
    from copresence.operators.overlap import overlapping_broadcast, overlapping_sweep

    trace = Trace(*frames(spark, cases))
    for mode in ["strict", "tolerant"]:
        windows = trace.counted_windows(mode)
        a = overlapping_sweep(trace.counted_visits, windows)
        b = overlapping_broadcast(trace.counted_visits, windows)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
