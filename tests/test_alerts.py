"""Alerts for open stays and travelling companions, against plain models and SQL."""

import os
import random
from itertools import combinations

import duckdb
import pytest

from copresence.plans import companions, tables
from copresence.schema import PRESENCE_FEED
from copresence.streaming import alerts
from copresence.streaming import tables as streams

HOUR = 3600


def random_feed(seed, rows=600):
    """A made-up feed in order of receipt: few phones and stations, late rows, repeats and nulls."""
    rng = random.Random(seed)
    feed = []
    for _ in range(rows):
        ts = rng.randrange(100, 200) * HOUR
        late = rng.choice([-60, 0, 0, 5, HOUR, 13 * HOUR, 14 * HOUR, 14 * HOUR + 1, 40 * HOUR])
        feed.append((rng.choice("ABC"), ts, rng.choice([1, 1, 2, 2, 0, None]), rng.choice(["x", "y", "z", "y "]), ts + late))
    feed += rng.sample(feed, 20)
    feed += [(None, 150 * HOUR, 1, "x", 150 * HOUR), ("A", None, 1, "x", 151 * HOUR), ("A", 150 * HOUR, 1, None, 150 * HOUR)]
    return sorted(feed, key=lambda r: r[4])


def sql_alerts(spark, feed):
    con = duckdb.connect()
    frame = spark.createDataFrame(feed, PRESENCE_FEED).toArrow()
    con.register("presence_feed", frame)
    return sorted(con.execute(alerts.REFERENCE_SQL).fetchall())


def deliver(spark, feed, folder, number):
    """Write rows as the next file of the feed."""
    spark.createDataFrame(feed, PRESENCE_FEED).coalesce(1).write.mode("append").parquet(folder)
    for name in os.listdir(folder):
        if name.endswith(".parquet") and not name.startswith("at-"):
            os.utime(f"{folder}/{name}", (number, number))
            os.rename(f"{folder}/{name}", f"{folder}/at-{number}.parquet")


def run(spark, root):
    stream = alerts.read_feed_stream(spark, f"{root}/feed/*.parquet", files_per_batch=1)
    alerts.open_stay_alerts_stream(stream, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return sorted(map(tuple, spark.read.schema(alerts.ALERTS).parquet(f"{root}/out").collect()))


def test_each_alert_is_raised_once_over_batches_and_a_restart(spark, scratch):
    feed = random_feed(1)
    for i in range(3):
        deliver(spark, feed[i * 150 : (i + 1) * 150], f"{scratch}/feed", 1000 + i)
    early = run(spark, scratch)
    assert early == sql_alerts(spark, feed[:450])
    deliver(spark, feed[450:], f"{scratch}/feed", 2000)
    found = run(spark, scratch)
    assert found == sql_alerts(spark, feed)
    assert len(early) < len(found)


def test_a_repeated_batch_raises_nothing_twice_and_old_events_are_forgotten(spark, scratch):
    feed = random_feed(2)
    spark.createDataFrame([], alerts.ALERTS).write.parquet(f"{scratch}/out")
    update = alerts.OpenStayUpdater(f"{scratch}/out", f"{scratch}/state")
    for number, rows in enumerate((feed[:300], feed[300:])):
        for _ in range(2):
            update(spark.createDataFrame(rows, PRESENCE_FEED), number)
    found = spark.read.schema(alerts.ALERTS).parquet(f"{scratch}/out").collect()
    assert sorted(map(tuple, found)) == sql_alerts(spark, feed)
    clock = max(r[4] for r in feed)
    kept = spark.read.schema(PRESENCE_FEED).parquet(f"{scratch}/state/1").collect()
    assert all(r.ts is None or r.ts + alerts.DEADLINE_SECONDS >= clock for r in kept)


def test_alerts_need_no_python_in_tasks(spark):
    plan = alerts.open_events(spark.createDataFrame([], PRESENCE_FEED), 0)._jdf.queryExecution().toString()
    assert "Python" not in plan and "InPandas" not in plan


@pytest.mark.parametrize(("clock", "raised"), [(24 * HOUR, 0), (24 * HOUR + 1, 1)])
def test_any_row_moves_the_clock(spark, scratch, clock, raised):
    deliver(spark, [("A", 10 * HOUR, 1, "x", 10 * HOUR), (None, None, None, None, clock)], f"{scratch}/feed", 1000)
    assert len(run(spark, scratch)) == raised


def test_alerts_of_stored_feed_match_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    want = duckdb.sql(alerts.REFERENCE_SQL.replace("presence_feed", f"'{folder}/presence_feed.parquet'")).fetchall()
    assert sorted(map(tuple, streams.open_stay_alerts_stream(spark, folder).collect())) == sorted(want)


def plain_companions(feed):
    trace = {}
    for station, ts, _, person, _ in feed:
        if None not in (station, ts, person):
            trace.setdefault(person, set()).add((station, ts // HOUR))
    found = {}
    for a, b in combinations(sorted(trace), 2):
        shared, joint = trace[a] & trace[b], trace[a] | trace[b]
        if 2 * len(shared) >= len(joint) and len({s for s, _ in shared}) >= 2:
            found[a, b] = (len(shared), len(shared) / len(joint))
    return found


def test_companions_are_found_among_many_phones(spark):
    """Made-up phones in pairs that share from a third to all of their places."""
    rng, feed = random.Random(3), []
    for pair in range(300):
        places = [(rng.choice("ABCDEFGH") + ":1", rng.randrange(500) * HOUR) for _ in range(12)]
        own = rng.randrange(7)
        for phone in (f"{pair}-a", f"{pair}-b"):
            other = [("I", rng.randrange(500) * HOUR) for _ in range(own)]
            feed += [(s, t + rng.randrange(HOUR), 1, phone, 0) for s, t in places[own:] + other]
    # Everyone passes the same hub in the same hour; two phones were only ever there.
    feed += [("hub", 0, 1, phone, 0) for phone in {r[3] for r in feed} | {"only", "there"}]
    feed += [(None, 0, 1, "0-a", 0), ("A", None, 1, "0-a", 0), ("A", 0, 1, None, 0)]
    rows = companions.travelling_companions(spark.createDataFrame(feed, PRESENCE_FEED)).collect()
    found, want = {(r[0], r[1]): (r[2], r[3]) for r in rows}, plain_companions(feed)
    assert len(found) == len(rows)
    assert found.items() <= want.items()
    assert len(found) >= 0.9 * len(want) > 100


def test_no_feed_has_no_companions(spark, data_dir):
    assert companions.travelling_companions(spark.createDataFrame([], PRESENCE_FEED)).collect() == []
    assert tables.travelling_companions(spark, os.path.join(data_dir, "sf0.001")).columns == ["person_a", "person_b", "n_shared", "similarity"]
