"""Derived logs: lost events repaired, phones replaced by pseudonyms, nightly lists."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from copresence.operators.pairing import counted_visits
from copresence.plans import nightly, pseudonyms, repair
from copresence.plans.tracing import station_contacts, time_contacts
from copresence.schema import PRESENCE_FEED, PRESENCE_LOG
from copresence.session import BROADCAST_MAX_ROWS_CONF
from tests.cases import frames
from tests.model import contact_lists


def plain_stays(rows):
    """The stays of valid events, person by person and event by event."""
    valid = {r for r in rows if r[0] and r[3] and r[1] is not None and r[2] in (1, 2)}
    found = []
    for station, person in {(r[0], r[3]) for r in valid}:
        elsewhere = {r[1] for r in valid if r[3] == person}
        here = {}
        for s, ts, kind, p in valid:
            if (s, p) == (station, person):
                here.setdefault(ts, set()).add(kind)
        entered = None
        for ts in sorted(here):
            for kind in sorted(here[ts], reverse=entered is not None):
                if kind == 1:
                    if entered is not None:
                        found.append((station, person, entered, min(t for t in elsewhere if t > entered), False, True))
                    entered = ts
                elif entered is not None:
                    found.append((station, person, entered, ts, False, False))
                    entered = None
                else:
                    found.append((station, person, max((t for t in elsewhere if t < ts), default=None), ts, True, False))
        if entered is not None:
            found.append((station, person, entered, min((t for t in elsewhere if t > entered), default=None), False, True))
    return found


def test_repaired_stays_match_a_plain_walk(spark, scratch):
    rng = random.Random(11)
    rows = [(rng.choice("ab"), rng.randrange(40), rng.choice([1, 1, 2, 2, 3]), f"p{rng.randrange(12)}") for _ in range(400)]
    rows += [rows[0], (None, 1, 1, "p1"), ("a", None, 2, "p1"), ("", 3, 1, "p1"), ("a", 3, None, "p2"), ("a", 5, 1, None)]
    stays = repair.repair_log(spark.createDataFrame(rows, PRESENCE_LOG), f"{scratch}/repaired")
    got = [tuple(r) for r in stays.collect()]
    assert sorted(got, key=repr) == sorted(plain_stays(rows), key=repr)
    visits = counted_visits(spark.read.parquet(f"{scratch}/repaired/log"))
    pairs = [tuple(r)[:4] for r in visits.collect() for _ in range(r["n"])]
    assert sorted(pairs) == sorted(r[:4] for r in got if None not in r)
    assert repair.repair_log(spark.createDataFrame([], PRESENCE_LOG), f"{scratch}/none").count() == 0


def test_pseudonyms_hide_phones_and_keep_the_contacts(spark, scratch):
    log, watchlist = frames(spark, "clean")
    odd = spark.createDataFrame([("1", 5, 1, None), ("1", 5, 1, "7"), ("1", 5, 1, "07"), ("1", 5, 1, "7 ")], PRESENCE_LOG)
    log = log.unionByName(odd)
    shared = pseudonyms.share_log(log, watchlist, f"{scratch}/private", f"{scratch}/shared")
    listed = spark.read.parquet(f"{scratch}/shared/watchlist")
    key = pseudonyms.stored_key(spark, f"{scratch}/private")
    people = log.select("person_id").distinct().withColumn("name", pseudonyms.pseudonym(F.col("person_id"), key))
    names = {r["person_id"]: r["name"] for r in people.collect()}
    assert names[None] is None and len(set(names.values())) == len(names)
    want = sorted(((r.station_id, r.ts, r.kind, names[r.person_id]) for r in log.collect()), key=repr)
    assert sorted(map(tuple, shared.collect()), key=repr) == want
    assert listed.count() == watchlist.count()
    as_phones = [df.withColumnRenamed("pseudonym", "person_id") for df in (shared, listed)]
    for contacts in (station_contacts, time_contacts):
        originals = {names[r.person_id] for r in contacts(log, watchlist).collect()}
        assert {r.person_id for r in contacts(*as_phones).collect()} == originals
    other = pseudonyms.share_log(log, watchlist, f"{scratch}/other", f"{scratch}/second")
    assert not {r.pseudonym for r in other.collect()} & set(names.values()) - {None}


def test_nights_notify_once_and_clear_people(spark, scratch):
    """A late row of the visitor moves their visits away from the listed phone's stay."""
    day = 86_400
    rows = [("s", 100, 1, "sick", 100), ("s", 200, 2, "sick", 200)]
    rows += [("s", 150, 1, "early", 150), ("s", 160, 2, "early", 160)]
    rows += [("s", 50, 1, "cleared", 100), ("s", 300, 2, "cleared", 300), ("s", 60, 2, "cleared", day + 5)]
    rows += [("s", 120, 1, None, 2 * day), ("s", 130, 2, None, 2 * day)]
    feed = spark.createDataFrame(rows, PRESENCE_FEED)
    watchlist = spark.createDataFrame([("sick",), ("sick",)], "person_id string")
    for _ in range(2):
        found = nightly.run_nights(feed, watchlist, f"{scratch}/nights")
        got = {r.person_id: (r.notified_day.day, r.still_listed) for r in found.collect()}
        assert got == {"sick": (1, True), "early": (1, True), "cleared": (1, False), None: (3, True)}
        sent = spark.read.parquet(f"{scratch}/nights/notifications")
        assert sorted((str(r.person_id), r.night.day) for r in sent.collect()) == [("None", 3), ("cleared", 1), ("early", 1), ("sick", 1)]
    assert nightly.run_nights(feed.limit(0), watchlist, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("broadcast_rows", ["1000000", "0"])
def test_nights_traced_together_equal_nights_traced_alone(spark, scratch, monkeypatch, broadcast_rows):
    """A made-up feed with late rows, repeats and nulls; the log is traced once for all nights."""
    rng, day = random.Random(5), 86_400
    stays = [(rng.choice(["a", "b", "c", None]), rng.randrange(3 * day), f"p{rng.randrange(20)}") for _ in range(130)]
    rows = [(station, ts + stay, kind, person) for station, ts, person in stays for kind, stay in ((1, 0), (2, 3600))]
    rows = [(*r, r[1] + rng.choice([0, 0, 60, day, 2 * day])) for r in rows + rows[:20] + [("a", 5, 1, None), ("a", 4 * day, 2, None)]]
    feed = spark.createDataFrame(rows, PRESENCE_FEED)
    watchlist = spark.createDataFrame([("p1",), ("p2",)], "person_id string")
    calls, together = [], nightly.run_together
    monkeypatch.setattr(nightly, "run_together", lambda *args: calls.append(args) or together(*args))
    spark.conf.set(BROADCAST_MAX_ROWS_CONF, broadcast_rows)
    try:
        nightly.run_nights(feed, watchlist, f"{scratch}/nights")
    finally:
        spark.conf.unset(BROADCAST_MAX_ROWS_CONF)
    assert len(calls) == 1
    stored = [tuple(r) for r in spark.read.parquet(f"{scratch}/nights/people").select("night", "person_id", "notified_day", "still_listed").collect()]
    first, want = {}, []
    for night in sorted({r[4] // day for r in rows}):
        listed = contact_lists([r[:4] for r in rows if r[4] // day <= night], ["p1", "p2"])[1]
        first = {p: night for p in listed} | first
        want += [(night, p, n, p in listed) for p, n in first.items()]
    epoch = date(1970, 1, 1)
    got = [((n - epoch).days, p, (d - epoch).days, s) for n, p, d, s in stored]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert not all(r[3] for r in got)
