"""DataFrame operators of contact tracing.

* :mod:`~copresence.operators.joins` — null-safe semi-joins; derived sides
  materialised, counted and broadcast only within a bound.
* :mod:`~copresence.operators.membership` — watchlisted rows, exposed
  stations, rows at exposed stations.
* :mod:`~copresence.operators.scan` — per-group prefix aggregates over any
  group size (bucketed two-level scan), and expansion of counted rows.
* :mod:`~copresence.operators.pairing` — visits, exposure windows (strict and
  tolerant), unpaired timelines.
* :mod:`~copresence.operators.overlap` — visits overlapping a window.
* :mod:`~copresence.operators.sequences` — per-group sorted time arrays.
"""
