"""Run one query over a snapshot folder from the command line.

    python -m clearslate seal_levels /data/court/2022-03-27 [--out /data/reports/seal_levels] [--master local[8]]

Without ``--out`` the (small) result is printed; with it the result is written
as Parquet.  Jobs and streams keep their tables in the folder of ``--target``, or
else in a new one under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from clearslate import runs
from clearslate.session import build_session


def available() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(runs, inspect.isfunction)
        if fn.__module__ == runs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clearslate", description="Court record relief reports on Spark")
    parser.add_argument("query", choices=available())
    parser.add_argument("folder", help="snapshot folder holding the court tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--target", help="folder of the table that a job or stream keeps; a later run goes on from it")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)
    query = getattr(runs, args.query)
    if args.target and "target" not in inspect.signature(query).parameters:
        parser.error(f"{args.query} keeps no table")
    spark = build_session(args.master) if args.master else build_session()
    result = query(spark, args.folder, args.target) if args.target else query(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(n=100, truncate=False)


if __name__ == "__main__":
    main()
