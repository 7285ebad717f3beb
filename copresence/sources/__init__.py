"""Readers for presence logs and watchlists, and the sorted id-list writer."""

__all__ = [
]
