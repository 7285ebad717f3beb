"""Structured Streaming versions of the tracing results.

:mod:`~copresence.streaming.incremental` holds the stream operators and their
state handling; :mod:`~copresence.streaming.tables` runs them over a folder of
stored tables.
"""
