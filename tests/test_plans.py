"""Physical plans stay in the JVM, avoid pair enumeration, and prune the scan."""

import os

import pytest

from copresence.plans import tables

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize(
    "name",
    ["station_contacts", "time_contacts", "time_contacts_tolerant", "overlapping_visits", "exposure_windows", "visits",
     "exposure_profile", "mode_difference"],
)
def test_no_python_and_no_pair_enumeration(spark, folder, name):
    df = getattr(tables, name)(spark, folder)
    df.collect()
    text = plan(df)
    for word in FORBIDDEN:
        assert word not in text, f"{name} plan contains {word}"


def test_station_list_scan_is_pruned(spark, folder):
    trace = tables.trace(spark, folder)
    df = trace.station_contacts()
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<station_id:string,person_id:string>" in text


def test_visit_scan_pushes_time_filter(spark, folder):
    df = tables.visits(spark, folder)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(ts)]" in text
    assert "kind" not in text.split("ReadSchema:")[1].split("\n")[0]
