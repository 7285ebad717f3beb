"""What the library stores on the way, and what a stream's batch reads of its state."""

import os

import pytest
from pyspark.sql import functions as F

from copresence.operators.joins import bounded_side, materialise, temporary_tables
from copresence.plans.reports import exposure_overlap_seconds, exposure_profile
from copresence.plans.tracing import Trace
from copresence.schema import PRESENCE_LOG, WATCHLIST
from copresence.streaming.incremental import TimeContactsUpdater


@pytest.fixture()
def stored_tables(spark):
    """Counts the tables in the checkpoint folder."""
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return lambda: sum(name.startswith("table-") for name in os.listdir(root))


def log_of(spark, rows):
    return spark.createDataFrame(rows, PRESENCE_LOG)


def test_temporary_tables_are_deleted(spark, stored_tables):
    before = stored_tables()
    with temporary_tables():
        assert materialise(spark.range(3)).count() == 3
        assert stored_tables() == before + 1
    assert stored_tables() == before


def test_side_of_few_long_ids_is_shuffled(spark):
    spark.conf.set("copresence.broadcast.maxBytes", "1000")
    try:
        assert bounded_side(spark.range(3).select(F.lit("a").alias("person_id"))).broadcastable
        assert not bounded_side(spark.range(3).select(F.repeat(F.lit("a"), 400).alias("person_id"))).broadcastable
    finally:
        spark.conf.unset("copresence.broadcast.maxBytes")


def test_batch_reads_and_pairs_only_what_it_affects(spark, scratch, stored_tables):
    # Many phones at a hub, one of them listed; then one ordinary phone arrives there.
    hub = [("H", t, 1 + t % 2, str(p)) for p in range(50) for t in (2 * p, 2 * p + 1)]
    listed = spark.createDataFrame([("9",)], WATCHLIST)
    update = TimeContactsUpdater(listed, scratch)
    before = stored_tables()
    update(log_of(spark, [*hub, ("S", 1, 1, "3")]), 0)
    late = log_of(spark, [("H", 0, 1, "late"), ("H", 90, 2, "late")])
    update(late, 1)
    assert stored_tables() == before
    pairs = late.select("station_id", "person_id").distinct()
    history = update.affected_history(spark, pairs, pairs.select("station_id").filter("false"), 1)
    assert {r.person_id for r in history.collect()} == {"9", "late"}
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "(bucket#" in plan.split("PartitionFilters: [")[1].split("]")[0]
    people = {r.person_id for r in spark.read.parquet(f"{scratch}/people/batch=1").collect()}
    want = Trace(log_of(spark, [*hub, ("S", 1, 1, "3"), ("H", 0, 1, "late"), ("H", 90, 2, "late")]), listed).time_contacts()
    assert people == {r.person_id for r in want.collect()} == {"9", "late"}


def test_rows_of_a_batch_are_not_looked_up_in_it(spark, scratch):
    update = TimeContactsUpdater(spark.createDataFrame([("900",)], WATCHLIST), f"{scratch}/state")
    batch = log_of(spark, [("H", 1, 1, "900"), ("H", 9, 2, "900"), ("H", 5, 1, "77"), ("H", 6, 2, "77"), (None, 6, 2, None)])
    update(batch, 0)
    pairs = batch.select("station_id", "person_id").distinct()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        history = update.affected_history(spark, pairs, pairs.select("station_id").distinct(), 0)
        assert len(history.collect()) == 5
        assert "SortMergeJoin" not in history._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_overlap_counts_covered_time_once(spark):
    # Windows [0, 10] and [5, 20] overlap, [30, 40] is apart; null station and touching visits count too.
    rows = [("H", t, 1, "9") for t in (0, 5, 30)] + [("H", t, 2, "9") for t in (10, 20, 40)]
    rows += [("H", 8, 1, "a"), ("H", 35, 2, "a"), ("H", 20, 1, "b"), ("H", 25, 2, "b"), ("H", 22, 1, "c"), ("H", 28, 2, "c")]
    rows += [(None, 3, 1, "9"), (None, 6, 2, "9"), (None, 1, 1, None), (None, 9, 2, None)]
    got = exposure_overlap_seconds(Trace(log_of(spark, rows), spark.createDataFrame([("9",)], WATCHLIST)))
    found = {(r.station_id, r.person_id): r.overlap_seconds for r in got.collect()}
    assert found == {("H", "a"): 17, ("H", "b"): 0, ("H", "9"): 25, (None, "9"): 3, (None, None): 3}


def test_profile_scans_the_log_once(spark, scratch):
    log_of(spark, [("H", 1, 1, "9"), ("H", 5, 2, "7"), (None, 8, 2, "9"), ("S", 0, 1, "7")]).write.parquet(f"{scratch}/log")
    summary = exposure_profile(Trace(spark.read.parquet(f"{scratch}/log"), spark.createDataFrame([("9",)], WATCHLIST)))
    assert tuple(summary.first()) == (0, 8, 2, 3, 2)
    assert summary._jdf.queryExecution().optimizedPlan().toString().count("Relation [station_id") == 1
