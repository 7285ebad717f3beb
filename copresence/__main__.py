"""Command line: ``python -m copresence LOG WATCHLIST STATION_OUT TIME_OUT [--mode tolerant]``.

Reads a headerless presence-log CSV and a watchlist file (one phone per line)
from any Hadoop path and writes the station-level and time-level contact
lists, each as a folder with one sorted text part.
"""

from __future__ import annotations

import argparse

from copresence.plans.jobs import trace_files
from copresence.plans.tracing import MODES, STRICT
from copresence.session import get_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="copresence", description=__doc__.splitlines()[0])
    parser.add_argument("log")
    parser.add_argument("watchlist")
    parser.add_argument("station_out")
    parser.add_argument("time_out")
    parser.add_argument("--mode", choices=MODES, default=STRICT)
    args = parser.parse_args(argv)
    spark = get_session()
    trace_files(spark, args.log, args.watchlist, args.station_out, args.time_out, args.mode)


if __name__ == "__main__":
    main()
