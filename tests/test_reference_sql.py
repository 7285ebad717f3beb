"""Every table query against its reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from copresence.plans import tables
from copresence.plans.reference import reference_names, reference_sql

SCALE = "sf0.01"
FUNCTIONS = {name: getattr(tables, f"{name}_table", None) or getattr(tables, name) for name in reference_names()}


def canonical(rows):
    def cell(v):
        if isinstance(v, float) and math.isnan(v):
            return None
        if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
            return tuple(v.tolist() if hasattr(v, "tolist") else v)
        return v

    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, SCALE)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in ["presence_log", "watchlist", "presence_lines", "presence_feed"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(FUNCTIONS))
def test_query_matches_reference_sql(spark, folder, duck, name):
    got_df = FUNCTIONS[name](spark, folder)
    want = duck.execute(reference_sql(name))
    want_cols = [d[0] for d in want.description]
    want_rows = want.fetchall()
    assert got_df.columns == want_cols
    assert canonical(got_df.collect()) == canonical(want_rows)


def test_open_window_error_names_the_condition(spark, folder):
    with pytest.raises(Exception, match="open exposure window"):
        tables.time_contacts_open_window_error(spark, folder).collect()


def test_open_window_error_passes_through_when_balanced(spark):
    from copresence.plans.tracing import Trace
    from tests.cases import frames

    trace = Trace(*frames(spark, "clean"))
    got = sorted(r.person_id for r in trace.time_contacts("strict", on_open_window="error").collect())
    assert got == ["11", "12", "13", "14", "15", "2", "900", "901"]


def test_approximate_counts_within_five_percent(spark, folder):
    trace = tables.trace(spark, folder)
    counts = trace.station_events.groupBy("station_id").agg(F.count_distinct("person_id").alias("n"))
    exact = {r.station_id: r.n for r in counts.collect()}
    approx = {r.station_id: r.approx_people for r in tables.station_contact_count_approx(spark, folder).collect()}
    assert set(approx) == {r.station_id for r in trace.exposed_stations.collect()}
    for station, estimate in approx.items():
        n = exact.get(station, 0)
        assert (estimate == 0) if n == 0 else abs(estimate - n) <= 0.05 * n
