"""Run one query or job from the command line.

    python -m clickcredit campaign_metrics /data/marketing --out /data/reports/campaign_metrics
    spark-submit --py-files clickcredit.zip clickcredit/__main__.py daily_campaign_job /data/marketing
    python -m clickcredit --list

The folder holds sessions.parquet, leads.parquet, vk_ads.parquet and
ya_ads.parquet. Without ``--out`` the first rows are printed; with it the
result is written as Parquet to a new folder. Jobs also store their own
tables under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from clickcredit.plans import jobs, loads, queries

_MODULES = (queries, jobs, loads)


def available() -> dict:
    """Every ``(spark, folder)`` function of the plans modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickcredit", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query or job name")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the available queries and jobs")
    args = parser.parse_args(argv)

    names = available()
    if args.list or not args.query:
        print("\n".join(sorted(names)))
        return 0
    if args.query not in names or not args.folder:
        parser.error(f"unknown query {args.query!r} or missing folder; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"clickcredit-{args.query}").getOrCreate()
    result = names[args.query](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
