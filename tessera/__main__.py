"""Run one job from the command line.

    python -m tessera JOB DATA_DIR [--show N] [--output PATH]

JOB is the name of a job function in ``tessera.plans`` or ``tessera.streaming``
(for example ``listing_value_snapshot``); DATA_DIR holds the raw Parquet tables.
With ``--output`` the result is written as Parquet to a new folder at PATH.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tessera.plans import feeds, listings, rates, ratings, recommend, walk
from tessera.streaming import feeds as stream_feeds

_MODULES = [listings, walk, rates, ratings, recommend, feeds, stream_feeds]


def find_job(name: str):
    """The job function called ``name``: it takes (spark, data_dir)."""
    for module in _MODULES:
        f = getattr(module, name, None)
        if inspect.isfunction(f) and f.__module__ == module.__name__:
            params = [p for p in inspect.signature(f).parameters.values() if p.default is inspect.Parameter.empty]
            if [p.name for p in params] == ["spark", "data_dir"]:
                return f
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)

    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"tessera-{args.job}").getOrCreate()
    df = job(spark, args.data_dir)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    if args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
