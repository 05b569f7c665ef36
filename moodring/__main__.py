"""Command line: ``python -m moodring JOB ROOT [--out PATH] [--format parquet|csv] [--master URL]``.

Runs one job over the tables under ROOT.  With ``--out`` the result is
written there, which must be a new folder; without, the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from moodring.session import build_session

JOB_MODULES = ["audits", "coins", "history", "index", "interest", "listings", "payloads", "series", "storage", "streams"]


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(importlib.import_module(f"moodring.jobs.{module}"), name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m moodring", description=__doc__)
    parser.add_argument("job", help="job name, such as sentiment_index or daily_refresh")
    parser.add_argument("root", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result to this new folder instead of printing it")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--store", help="folder that keeps stored batches between runs of a storing job")
    parser.add_argument("--day", help="day to refresh, YYYY-MM-DD")
    parser.add_argument("--master", help="Spark master, for example local[8]; default: from spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    options = {name: value for name in ("store", "day") if (value := getattr(args, name))}
    result = find_job(args.job)(spark, args.root, **options)
    if args.out:
        if args.format == "csv":
            result.write.option("header", True).csv(args.out)
        else:
            result.write.parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
