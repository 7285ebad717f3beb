"""End-to-end tracing plans.

* :mod:`~copresence.plans.tracing` — :class:`~copresence.plans.tracing.Trace`,
  the shared steps over one log and watchlist, and both contact lists.
* :mod:`~copresence.plans.reports` — profiles, per-station counts, previews,
  audits.
* :mod:`~copresence.plans.jobs` — the two-list job that writes both lists.
* :mod:`~copresence.plans.numeric` — the route with numeric identifiers.
* :mod:`~copresence.plans.tables` — one function per query over a folder of
  stored tables; :mod:`~copresence.plans.reference` loads the SQL that states
  each one's result (``sql/``).
"""
