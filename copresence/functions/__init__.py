"""Column expressions: lenient casts, identifier parsing and interval tests."""
from copresence.functions.intervals import drop_first, enter_time, exit_time, overlaps

__all__ = [
    "overlaps",
    "drop_first",
    "enter_time",
    "exit_time",
]
