"""Small hand-made presence logs with known contact lists.

Each case is its own log; the watchlist is ``900, 900, 901, 999``: one repeat
and one phone never seen.  ``stay(s, p, a, b)`` is an enter at ``a`` and an
exit at ``b``; ``one(s, p, t, kind)`` is a single event.
"""

from __future__ import annotations

WATCHLIST = ["900", "900", "901", "999"]


def stay(station, person, enter, exit_):
    return [(station, enter, 1, person), (station, exit_, 2, person)]


def one(station, person, ts, kind):
    return [(station, ts, kind, person)]


def rows(*parts):
    out = []
    for p in parts:
        out.extend(p)
    return out


CASES = {
    # clean log: windows, touching, missing by one, sort as strings, zeros kept
    "clean": (
        rows(
            stay("A", "900", 100, 200),
            stay("A", "11", 150, 250),
            stay("A", "12", 50, 150),
            stay("A", "13", 50, 250),
            stay("A", "14", 120, 130),
            stay("A", "15", 200, 210),
            stay("A", "16", 201, 210),
            stay("A", "18", 10, 20),
            stay("A", "18", 300, 310),
            stay("B", "900", 300, 400),
            stay("B", "901", 320, 350),
            stay("B", "901", 600, 700),
            stay("B", "2", 360, 370),
            stay("B", "007", 450, 550),
            stay("C", "17", 100, 200),
        ),
        ["007", "11", "12", "13", "14", "15", "16", "18", "2", "900", "901"],
        ["11", "12", "13", "14", "15", "2", "900", "901"],
        ["11", "12", "13", "14", "15", "2", "900", "901"],
    ),
    # unpaired visitor events; kind is ignored when pairing visits
    "unpaired": (
        rows(
            stay("A", "900", 100, 200),
            one("A", "21", 150, 1),
            one("A", "22", 500, 1),
            stay("A", "23", 10, 20),
            one("A", "23", 150, 1),
            one("A", "25", 50, 2),
            one("A", "25", 300, 1),
            one("A", "26", 90, 3),
            one("A", "26", 110, 3),
            one("C", "24", 150, 1),
        ),
        ["21", "22", "23", "25", "26", "900"],
        ["25", "26", "900"],
        ["21", "22", "23", "25", "26", "900"],
    ),
    # a surplus watchlisted exit before everything
    "surplus_exit": (
        rows(
            one("A", "901", 50, 2),
            stay("A", "900", 100, 200),
            stay("A", "31", 60, 70),
            stay("A", "32", 150, 160),
        ),
        ["31", "32", "900", "901"],
        ["31", "900"],
        ["32", "900", "901"],
    ),
    # a surplus watchlisted enter: dropped
    "surplus_enter": (
        rows(
            stay("A", "900", 100, 200),
            one("A", "901", 300, 1),
            stay("A", "41", 150, 160),
            stay("A", "42", 310, 320),
        ),
        ["41", "42", "900", "901"],
        ["41", "900"],
        ["41", "900", "901"],
    ),
    # nulls and unknown kinds; null is an ordinary key
    "nulls": (
        rows(
            stay("A", "900", 100, 200),
            [("A", None, 1, "51"), ("A", 150, 2, "51")],
            [("A", None, 1, "52"), ("A", None, 2, "52")],
            one("D", "900", 100, 3),
            stay("D", "53", 90, 110),
            stay(None, "900", 100, 200),
            stay(None, "54", 150, 160),
        ),
        ["51", "52", "53", "54", "900"],
        ["54", "900"],
        ["51", "54", "900"],
    ),
    # rows out of time order: pairing follows time, not arrival
    "late_rows": (
        rows(
            one("A", "900", 100, 1),
            one("A", "901", 500, 1),
            one("A", "901", 600, 2),
            one("A", "900", 200, 2),
            stay("A", "61", 300, 310),
        ),
        ["61", "900", "901"],
        ["900", "901"],
        ["900", "901"],
    ),
}


def frames(spark, name):
    from copresence.schema import PRESENCE_LOG, WATCHLIST as WL

    log_rows, *_ = CASES[name]
    log = spark.createDataFrame(log_rows, PRESENCE_LOG)
    wl = spark.createDataFrame([(p,) for p in WATCHLIST], WL)
    return log, wl
