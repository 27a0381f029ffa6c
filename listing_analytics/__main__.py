"""Command line: run one job and show or save its result.

    python -m listing_analytics <job> <tables folder> [--save PATH] [--rows N] [--param NAME=VALUE ...]

``--save`` writes the result as a new snapshot of the Parquet table at PATH;
without it the first ``--rows`` rows are printed.  ``--list`` prints the jobs.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from listing_analytics import jobs
from listing_analytics.sources import sinks


def parameter(text: str) -> int | float | str:
    """A job parameter from the command line: a number if it reads as one."""
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="listing_analytics", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("location", nargs="?")
    parser.add_argument("--save")
    parser.add_argument("--rows", type=int, default=50)
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(jobs.__all__)))
        return
    if not args.location:
        parser.error("a tables folder is required")
    parameters = {name: parameter(value) for name, value in (p.split("=", 1) for p in args.param)}
    spark = SparkSession.builder.appName(f"listing_analytics {args.job}").getOrCreate()
    result = jobs.run(spark, args.job, args.location, **parameters)
    if args.save:
        sinks.publish_table(result, args.save)
        print(f"saved {args.job} under {args.save}")
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
