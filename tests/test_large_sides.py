"""The shuffle paths used when derived sides are too large to broadcast, and floods of copies."""

import pytest

from copresence.operators.pairing import counted_visits
from copresence.plans.tracing import Trace
from copresence.schema import PRESENCE_LOG, WATCHLIST
from copresence.session import BROADCAST_MAX_ROWS_CONF
from tests.cases import CASES, frames


@pytest.fixture()
def no_broadcast(spark):
    spark.conf.set(BROADCAST_MAX_ROWS_CONF, "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset(BROADCAST_MAX_ROWS_CONF)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", sorted(CASES))
def test_cases_without_broadcast(spark, no_broadcast, name):
    log, wl = frames(spark, name)
    trace = Trace(log, wl)
    assert not trace.watch.broadcastable
    assert sorted(r.person_id for r in trace.station_contacts().collect()) == CASES[name][1]
    assert sorted(r.person_id for r in trace.time_contacts("strict").collect()) == CASES[name][2]
    assert sorted(r.person_id for r in trace.time_contacts("tolerant").collect()) == CASES[name][3]
    plan = trace.time_contacts("strict")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_flood_of_copies(spark):
    # 1001 identical rows of one phone at one station, and one watchlisted stay around them
    rows = [("H", 500, 3, "77")] * 1001 + [("H", 400, 1, "900"), ("H", 600, 2, "900")]
    log = spark.createDataFrame(rows, PRESENCE_LOG)
    wl = spark.createDataFrame([("900",)], WATCHLIST)
    visits = {(r.person_id, r.entry_ts, r.exit_ts): r.n for r in counted_visits(log).collect()}
    assert visits == {("77", 500, 500): 500, ("900", 400, 600): 1}
    trace = Trace(log, wl)
    assert sorted(r.person_id for r in trace.time_contacts("strict").collect()) == ["77", "900"]
    assert trace.overlapping_visits("strict").filter("person_id = '77'").count() == 500
    assert [tuple(r) for r in trace.unpaired_timelines().collect()] == [("H", "77")]


def test_hot_group_spans_many_buckets(spark):
    # One phone at one station with 300,000 distinct times (several buckets of
    # 2**16), plus a second, small group; built by Spark, not on the driver.
    n = 300_000
    hot = spark.range(n).selectExpr("'H' AS station_id", "id AS ts", "1 AS kind", "'77' AS person_id")
    small = spark.range(3).selectExpr("'S' AS station_id", "id * 10 AS ts", "2 AS kind", "'5' AS person_id")
    log = hot.unionByName(small)
    visits = counted_visits(log)
    hot_visits = visits.filter("person_id = '77'")
    assert hot_visits.count() == n // 2
    assert hot_visits.filter("n <> 1 OR entry_ts % 2 <> 0 OR exit_ts <> entry_ts + 1").count() == 0
    assert [tuple(r) for r in visits.filter("person_id = '5'").select("entry_ts", "exit_ts").collect()] == [(0, 10)]
