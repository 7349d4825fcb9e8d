"""Command line: run one job over a folder of Parquet tables.

    python -m seatwise <job> <folder> [--out PATH] [--master URL] [--partitions N]

Without ``--out`` the job's rows are counted and the count is printed; with it
they are written to PATH as Parquet.  ``python -m seatwise --list`` lists the
jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from seatwise import folder_queries
from seatwise.session import build_session


def jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(folder_queries, inspect.isfunction)
            if fn.__module__ == folder_queries.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="seatwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--partitions", type=int)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = build_session(args.master, shuffle_partitions=args.partitions)
    df = available[args.job](spark, args.folder)
    if args.out:
        df.write.parquet(args.out)
    else:
        print(df.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
