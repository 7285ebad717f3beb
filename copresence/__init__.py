"""Co-presence analytics on Spark: contact tracing over cell-station presence logs.

The main entry point is :class:`copresence.plans.tracing.Trace`, built from a
presence log (``station_id, ts, kind, person_id``) and a watchlist
(``person_id``).  Readers and the list writer are in :mod:`copresence.sources`,
streaming versions in :mod:`copresence.streaming`.
"""

from copresence.plans.tracing import Trace, station_contacts, time_contacts

__all__ = [
    "Trace",
    "station_contacts",
    "time_contacts",
]
