"""Run one job over a table folder from the command line and store its result.

    python -m railwatch departure_headways /data/transit --out /data/out/headways
    python -m railwatch gap_alert /data/transit --out /data/out/gap --param minutes=240 --param z=2.5

``--param name=value`` passes a job parameter (numbers are converted);
``--format`` picks the output format (parquet by default, or json, csv).
``--show N`` prints the first N rows instead of, or as well as, writing.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from railwatch import jobs


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return {"true": True, "false": False, "none": None}.get(text.lower(), text)


def available_jobs() -> list[str]:
    """Names of the jobs that take ``(spark, folder, ...)``."""
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and params[:2] == ["spark", "base"]:
            out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m railwatch", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("folder", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--show", type=int, default=0, metavar="N")
    args = parser.parse_args(argv)
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = _value(value)
    session = spark or SparkSession.builder.appName(f"railwatch-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(session, args.folder, **params)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
