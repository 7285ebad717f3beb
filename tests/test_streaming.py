"""Streams over a log split into files that arrive out of time order, with a restart."""

import os

import pytest
from pyspark.sql import functions as F

from copresence.plans import tables
from copresence.plans.tracing import Trace
from copresence.streaming import incremental

SCALE = "sf0.001"
N_FILES = 4


@pytest.fixture(scope="module")
def arrivals(spark, data_dir, tmp_path_factory):
    """The log cut into files in a scrambled order; returns (files folder, log, watchlist)."""
    folder = os.path.join(data_dir, SCALE)
    log = tables.presence_log(spark, folder)
    wl = tables.watchlist(spark, folder)
    root = str(tmp_path_factory.mktemp("arrivals"))
    pieces = log.withColumn("_piece", F.pmod(F.xxhash64("station_id", "person_id", "ts", "kind"), F.lit(N_FILES)))
    for i in range(N_FILES):
        pieces.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(f"{root}/staged/{i}")
    return root, log, wl


def deliver(root, upto):
    """Make files 0..upto-1 visible to the stream (rename into the watched folder)."""
    os.makedirs(f"{root}/incoming", exist_ok=True)
    for i in range(upto):
        target = f"{root}/incoming/part-{i}.parquet"
        if not os.path.exists(target):
            (src,) = [f for f in os.listdir(f"{root}/staged/{i}") if f.endswith(".parquet")]
            os.link(f"{root}/staged/{i}/{src}", target)


def run_in_two_starts(spark, root, start):
    """Deliver half the files, run, stop; deliver the rest and resume from the checkpoint."""
    deliver(root, N_FILES // 2)
    start(incremental.read_log_stream(spark, f"{root}/incoming", files_per_batch=1)).awaitTermination()
    deliver(root, N_FILES)
    start(incremental.read_log_stream(spark, f"{root}/incoming", files_per_batch=1)).awaitTermination()


def people(df):
    return sorted(r.person_id or "" for r in df.collect())


def test_watchlist_events_stream(spark, arrivals, tmp_path):
    root, log, wl = arrivals
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_in_two_starts(spark, root, lambda s: incremental.watchlist_events_stream(s, wl, out, ck))
    got = spark.read.parquet(out)
    want = Trace(log, wl).listed_events
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_exposed_stations_stream(spark, arrivals, tmp_path):
    root, log, wl = arrivals
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_in_two_starts(spark, root, lambda s: incremental.exposed_stations_stream(s, wl, out, ck))
    got = sorted(r.station_id or "" for r in spark.read.parquet(out).collect())
    want = sorted(r.station_id or "" for r in Trace(log, wl).exposed_stations.collect())
    assert got == want


def test_station_contacts_stream(spark, arrivals, tmp_path):
    root, log, wl = arrivals
    state, ck = str(tmp_path / "state"), str(tmp_path / "ck")
    run_in_two_starts(spark, root, lambda s: incremental.station_contacts_stream(s, wl, state, ck))
    assert people(incremental.station_contacts_result(spark, state)) == people(Trace(log, wl).station_contacts())


def test_time_contacts_stream(spark, arrivals, tmp_path):
    root, log, wl = arrivals
    state, ck = str(tmp_path / "state"), str(tmp_path / "ck")
    run_in_two_starts(spark, root, lambda s: incremental.time_contacts_stream(s, wl, state, ck))
    assert people(incremental.time_contacts_result(spark, state)) == people(Trace(log, wl).time_contacts())
    changes = spark.read.parquet(f"{state}/changes")
    assert changes.select("batch").distinct().count() == N_FILES
