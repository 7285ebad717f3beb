"""Checks that stop a job must not depend on how much of its result is read."""

import pytest
from copresence.plans.reports import station_contact_count_approx
from copresence.plans.tracing import Trace
from copresence.schema import PRESENCE_LOG, WATCHLIST


@pytest.fixture(scope="module")
def log(spark):
    """An unlisted phone at a station that is not a number, and an enter without an exit."""
    rows = [("abc", 5, 1, "20"), ("1", 1, 1, "10"), ("1", 2, 2, "20"), ("1", 1, 1, "20")]
    return spark.createDataFrame(rows, PRESENCE_LOG)


@pytest.fixture(scope="module")
def listed(spark):
    return spark.createDataFrame([("10",)], WATCHLIST)


@pytest.mark.parametrize("use", [lambda d: d.collect(), lambda d: d.take(1), lambda d: d.count()])
def test_open_window_stops_the_list(log, listed, use):
    with pytest.raises(ValueError, match="open exposure window: 1 .* station 1"):
        use(Trace(log, listed).time_contacts(on_open_window="error"))


def test_small_stations_are_counted_closely(spark, listed):
    rows = [(str(s), 1, 1, str(p) if s else None) for s in range(2000) for p in (10, s + 100, s + 5000, s + 9000)]
    rows += [("0", 1, 1, "10")]
    counts = station_contact_count_approx(Trace(spark.createDataFrame(rows, PRESENCE_LOG), listed)).collect()
    assert len(counts) == 2000
    assert all(abs(r.approx_people - (1 if r.station_id == "0" else 4)) < 0.2 for r in counts)
