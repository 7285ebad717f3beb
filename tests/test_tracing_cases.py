import pytest

from copresence.plans.tracing import Trace
from tests.cases import CASES, frames


def people(df):
    return sorted(r.person_id for r in df.collect())


@pytest.mark.parametrize("name", sorted(CASES))
def test_station_level(spark, name):
    log, wl = frames(spark, name)
    assert people(Trace(log, wl).station_contacts()) == CASES[name][1]


@pytest.mark.parametrize("name", sorted(CASES))
def test_strict_time_level(spark, name):
    log, wl = frames(spark, name)
    assert people(Trace(log, wl).time_contacts("strict")) == CASES[name][2]


@pytest.mark.parametrize("name", sorted(CASES))
def test_tolerant_time_level(spark, name):
    log, wl = frames(spark, name)
    assert people(Trace(log, wl).time_contacts("tolerant")) == CASES[name][3]
