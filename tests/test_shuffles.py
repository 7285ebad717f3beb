"""How often the log is shuffled: once wherever rows of one phone are ordered."""

import os
import re

import pytest

from copresence.operators.overlap import overlapping
from copresence.operators.pairing import TOLERANT, counted_visits, counted_windows
from copresence.plans.companions import signed_traces
from copresence.plans.movement import moves, phones_in_two_places
from copresence.plans.repair import repair_log
from copresence.plans.tracing import Trace
from copresence.schema import PRESENCE_LOG


def shuffles(df):
    return len(re.findall(r"\bExchange hashpartitioning", df._jdf.queryExecution().executedPlan().toString()))


@pytest.fixture()
def log(spark):
    rows = [("H", t, 1 + t % 2, str(p)) for p in range(3) for t in range(1, 9)]
    return spark.createDataFrame([*rows, ("S", 2, 1, "1"), ("S", 7, 2, "1")], PRESENCE_LOG)


def test_visits_and_own_windows_take_one_shuffle(log):
    assert shuffles(counted_visits(log)) == 1
    assert shuffles(counted_windows(log, keys=["station_id", "person_id"])) == 1


def test_tolerant_contacts_shuffle_the_log_once(spark, log):
    found = Trace(log, spark.createDataFrame([("1",)], "person_id string")).time_contacts(TOLERANT)
    assert {r[0] for r in found.collect()} == {"0", "1", "2"}
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    moved = [line for line in plan.splitlines() if "REPARTITION_BY_COL" in line]
    assert ["ReusedExchange" in line for line in moved] == [False, True]


def test_movements_take_one_shuffle(log):
    assert shuffles(phones_in_two_places(log)) == 1
    assert shuffles(moves(log)) == 1


def test_moves_are_found_in_one_sorted_pass(log):
    plan = moves(log)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bSort \[", plan)) == 1
    assert "Aggregate" not in plan


def test_signatures_are_made_where_a_trace_lies(log):
    assert shuffles(signed_traces(log)) == 1


def test_windows_that_run_into_each_other_do_not_shuffle_visits(spark, log):
    # 600 windows of one station, more than may meet a visit one by one, cover one stretch of time.
    windows = spark.range(600).selectExpr("'H' AS station_id", "id AS lo", "id + 5 AS hi")
    assert shuffles(overlapping(counted_visits(log), windows)) == 1


def test_repair_stores_no_table_on_the_way(spark, scratch):
    before = set(os.listdir(spark.sparkContext.getCheckpointDir().removeprefix("file:")))
    lost = spark.createDataFrame([("H", 1, 1, "a"), ("S", 5, 1, "a"), ("S", 9, 2, "a"), ("H", 12, 2, "a")], PRESENCE_LOG)
    found = {tuple(r) for r in repair_log(lost, f"{scratch}/out").collect()}
    assert set(os.listdir(spark.sparkContext.getCheckpointDir().removeprefix("file:"))) == before
    assert found == {("H", "a", 1, 12, False, False), ("S", "a", 5, 9, False, False)}
