"""Chains of exposure, attribution and movement on random small logs, against plain models."""

import bisect
import math
import random
from collections import defaultdict

import pytest

from copresence.plans import movement, spread, visitors
from copresence.plans.tracing import Trace
from copresence.schema import PRESENCE_LOG, WATCHLIST


def random_log(rng, rows, people=12, stations=4, last=200):
    """Made-up stays with lost, repeated and odd rows among them."""
    log = []
    for _ in range(rows):
        s, p, t = f"s{rng.randrange(stations)}", f"p{rng.randrange(people)}", rng.randrange(last)
        log += [(s, t, 1, p), (s, t + rng.choice([0, 1, 5, 20]), 2, p)]
        if rng.random() < 0.2:
            log.pop(rng.randrange(len(log)))
        if rng.random() < 0.1:
            log.append(rng.choice(log))
        if rng.random() < 0.1:
            log.append((rng.choice([None, s]), rng.choice([None, t]), rng.choice([None, 0, 1, 2]), rng.choice([None, p])))
    return log


def grouped_times(log, kinds=None):
    times = defaultdict(list)
    for s, t, kind, p in log:
        if None not in (s, t, p) and (kinds is None or kind in kinds):
            times[s, p].append(t)
    return {k: sorted(v) for k, v in times.items()}


def plain_visits(log):
    return [(s, p, ts[i], ts[i + 1]) for (s, p), ts in grouped_times(log).items() for i in range(0, len(ts) - 1, 2)]


def plain_windows(log):
    enters, exits = grouped_times(log, {1}), grouped_times(log, {2})
    return [(s, p, min(a, b), max(a, b)) for (s, p), ts in enters.items() for a, b in zip(ts, exits.get((s, p), []), strict=False)]


def plain_search(log, listed):
    """Earliest exposure by number of exposures, one more in each round."""
    visits, windows = plain_visits(log), plain_windows(log)
    best = {p: (0, -math.inf) for _, _, _, p in log if p in listed and p is not None}
    for generation in range(1, 100):
        found = {}
        for s, q, lo, hi in windows:
            if q in best and hi >= best[q][1]:
                for station, p, entry, exit_ in visits:
                    t = max(lo, entry, best[q][1])
                    if station == s and t <= min(hi, exit_) and t < best.get(p, (0, math.inf))[1]:
                        found[p] = min(found.get(p, math.inf), t)
        if not found:
            break
        best |= {p: (best[p][0] if p in best else generation, t) for p, t in found.items()}
    return sorted((p, g, t if g else None) for p, (g, t) in best.items())


@pytest.mark.parametrize("seed", range(6))
def test_onward_exposure_equals_a_plain_search(spark, seed):
    rng = random.Random(seed)
    log = random_log(rng, 25 + 10 * seed, people=20, stations=6)
    listed = ["p1", "p1", None, "absent"]
    trace = Trace(spark.createDataFrame(log, PRESENCE_LOG), spark.createDataFrame([(p,) for p in listed], WATCHLIST))
    assert sorted(map(tuple, spread.onward_exposure(trace).collect())) == plain_search(log, listed)


def test_a_chain_runs_forward_in_time_only(spark):
    log = [("A", 10, 1, "w"), ("A", 20, 2, "w"), ("A", 15, 1, "x"), ("A", 30, 2, "x")]
    log += [("B", 5, 1, "x"), ("B", 8, 2, "x"), ("B", 6, 1, "early"), ("B", 9, 2, "early")]
    log += [("C", 15, 1, "x"), ("C", 40, 2, "x"), ("C", 35, 1, "late"), ("C", 50, 2, "late")]
    trace = Trace(spark.createDataFrame(log, PRESENCE_LOG), spark.createDataFrame([("w",)], WATCHLIST))
    found = sorted(map(tuple, spread.onward_exposure(trace).collect()))
    assert found == [("late", 2, 35), ("w", 0, None), ("x", 1, 15)]


def test_nobody_listed(spark):
    trace = Trace(spark.createDataFrame([("A", 1, 1, "x")], PRESENCE_LOG), spark.createDataFrame([], WATCHLIST))
    for query in (spread.onward_exposure, spread.contact_sites_per_watchlisted_phone, spread.daily_exposure_report):
        assert query(trace).collect() == []


def test_long_stays_meet_each_listed_phone_once(spark):
    # Weeks at one station, against many short windows of two listed phones.
    hour = 3600
    log = [("H", 0, 1, "long"), ("H", 900 * hour, 2, "long")]
    for i in range(0, 900, 50):
        log += [("H", (i + k) * hour, 1 + k % 2, p) for p in ("w1", "w2") for k in (0, 7)]
    trace = Trace(spark.createDataFrame(log, PRESENCE_LOG), spark.createDataFrame([("w1",), ("w2",)], WATCHLIST))
    found = [tuple(r) for r in spread.contact_sites_per_watchlisted_phone(trace).collect() if r["person_id"] == "long"]
    assert sorted(found) == [(w, "H", "long", 0, 900 * hour) for w in ("w1", "w2")]


@pytest.mark.parametrize("seed", range(4))
def test_phones_in_two_places_equal_a_plain_comparison(spark, seed):
    log = random_log(random.Random(seed), 60, people=4, last=120)
    visits = plain_visits(log)
    want = [v for v in visits if any(o[1] == v[1] and o[0] != v[0] and o[2] < v[3] and v[2] < o[3] for o in visits)]
    found = movement.phones_in_two_places(spark.createDataFrame(log, PRESENCE_LOG))
    assert sorted(map(tuple, found.collect())) == sorted(want)


def plain_moves(log):
    rows = defaultdict(lambda: defaultdict(set))
    for s, t, kind, p in log:
        if None not in (s, t, p):
            rows[p][t].add((s, kind))
    for times in rows.values():
        order = sorted(times)
        for a, b in zip(order, order[1:], strict=False):
            yield from ((s, e, b - a) for s, k in times[a] if k == 2 for e, j in times[b] if j == 1 and e != s)


@pytest.mark.parametrize("seed", range(3))
def test_travel_times_equal_a_plain_walk(spark, seed):
    log = random_log(random.Random(seed), 400, people=30, stations=3, last=5000)
    times = defaultdict(list)
    for a, b, seconds in plain_moves(log):
        times[a, b].append(seconds)
    found = movement.travel_time_quantiles(spark.createDataFrame(log, PRESENCE_LOG)).collect()
    assert {(r[0], r[1]): r[2] for r in found} == {k: len(v) for k, v in times.items()}
    for row in found:
        ordered = sorted(times[row[0], row[1]])
        for q, estimate in ((0.5, row[3]), (0.9, row[4])):
            assert bisect.bisect_left(ordered, estimate) <= (q + 0.02) * len(ordered)
            assert bisect.bisect_right(ordered, estimate) >= (q - 0.02) * len(ordered)


def test_days_are_added_one_by_one(spark, scratch):
    day = 86_400
    log = [("A", 5, 1, "x"), ("A", day + 5, 1, "x"), ("A", day + 6, 0, "y"), ("A", 3 * day, 2, "x"), (None, 1, 1, "x"), ("A", None, 1, "z")]
    for start in (0, day, 3 * day):
        new = [r for r in log if r[1] is not None and start <= r[1] < start + day]
        visitors.store_daily_visitors(spark.createDataFrame(new, PRESENCE_LOG), f"{scratch}/visitors")
    late = spark.createDataFrame([("A", 7, 1, "y"), ("A", 8, 1, "x")], PRESENCE_LOG)
    visitors.store_daily_visitors(late, f"{scratch}/visitors")
    found = visitors.visitors_by_period(visitors.stored_visitors(spark, f"{scratch}/visitors")).collect()
    counts = {(r[0], r[1].day, r[2].day): r[3] for r in found}
    assert counts == {("A", 1, 1): 2, ("A", 1, 2): 2, ("A", 1, 4): 2, ("A", 2, 2): 2, ("A", 2, 4): 2, ("A", 4, 4): 1, (None, 1, 1): 1}


def test_no_visitors_give_no_periods(spark, scratch):
    visitors.store_daily_visitors(spark.createDataFrame([("A", None, 1, "x")], PRESENCE_LOG), f"{scratch}/visitors")
    assert visitors.visitors_by_period(visitors.stored_visitors(spark, f"{scratch}/visitors")).collect() == []
