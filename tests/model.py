"""A direct, row-by-row statement of the contact lists, for checking the Spark plans.

Written for clarity on tiny inputs: it loops over every station, person and
window.  Nulls are ordinary values, as in the library.
"""

from __future__ import annotations

from collections import defaultdict


def windows(listed, station, tolerant):
    enters = sorted(ts for s, ts, k, _ in listed if s == station and k == 1 and ts is not None)
    exits = sorted(ts for s, ts, k, _ in listed if s == station and k == 2 and ts is not None)
    if tolerant and len(exits) > len(enters):
        exits = exits[len(exits) - len(enters):]
    return [(min(e, x), max(e, x)) for e, x in zip(enters, exits)]


def contact_lists(rows, watchlist, tolerant=False):
    """(station-level set, time-level set) for rows of (station, ts, kind, person)."""
    listed_people = set(watchlist)
    listed = [r for r in rows if r[3] in listed_people]
    exposed = {r[0] for r in listed}
    at = [r for r in rows if r[0] in exposed]
    station_level = {r[3] for r in at}
    win = {s: windows(listed, s, tolerant) for s in exposed}
    times = defaultdict(list)
    for s, ts, _, p in at:
        times[(s, p)]
        if ts is not None:
            times[(s, p)].append(ts)
    time_level = set()
    for (s, p), ts in times.items():
        ts.sort()
        if tolerant and len(ts) % 2 == 1:
            time_level.add(p)
            continue
        for i in range(0, len(ts) - 1, 2):
            a, b = ts[i], ts[i + 1]
            if any(lo <= b and hi >= a for lo, hi in win[s]):
                time_level.add(p)
                break
    return station_level, time_level
