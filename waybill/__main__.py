"""Run one report or job from the command line and write its result as Parquet.

    python -m waybill list
    python -m waybill top_orders /data/warehouse /data/out/top_orders --param k=10
    spark-submit --master yarn --py-files waybill.zip waybill/__main__.py audit_unique_keys /data/warehouse /data/out/uk

Parameters are passed as ``--param name=value`` and converted to the type of
the parameter's default. The session and its settings come from the
environment (``spark-submit`` options, ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from waybill.plans import (audits, hierarchy, ingest, maintenance, modeling, requests, revenue, sales, timetable,
                           transport)
from waybill.streaming import jobs as streams
from waybill.sources.writes import write_output

MODULES = (sales, revenue, transport, timetable, audits, maintenance, requests, modeling, hierarchy, ingest, streams)


def find_job(name: str):
    """The report or job ``name``: a function ``(spark, base_dir, ...) -> DataFrame``."""
    for module in MODULES:
        fn = getattr(module, name, None)
        code = getattr(fn, "__code__", None)
        returns = getattr(fn, "__annotations__", {}).get("return")
        if code is not None and code.co_varnames[:2] == ("spark", "base_dir") and returns == "DataFrame":
            return fn
    raise SystemExit(f"unknown job {name!r}")


def all_jobs() -> dict:
    """Every runnable job by name."""
    jobs = {}
    for module in MODULES:
        for name in dir(module):
            if not name.startswith("_"):
                try:
                    jobs[name] = find_job(name)
                except SystemExit:
                    pass
    return jobs


def parameters(job, given: list[str]) -> dict:
    """``name=value`` pairs converted to the type of each parameter's default
    (comma-separated text for tuples)."""
    defaults = inspect.signature(job).parameters
    out = {}
    for pair in given:
        name, text = pair.split("=", 1)
        if name not in defaults:
            raise SystemExit(f"{job.__name__} has no parameter {name!r}")
        default = defaults[name].default
        if isinstance(default, bool):
            out[name] = text.lower() in ("1", "true", "yes")
        elif isinstance(default, (int, float)):
            out[name] = type(default)(text)
        elif isinstance(default, tuple):
            out[name] = tuple(text.split(","))
        else:
            out[name] = text
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="waybill", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("base_dir", help="folder holding <table>.parquet")
    parser.add_argument("out", help="where the result is written (Parquet, overwritten)")
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    if argv is None:
        argv = sys.argv[1:]
    if argv[:1] == ["list"]:
        for name, job in sorted(all_jobs().items()):
            print(f"{name}: {(job.__doc__ or '').strip().splitlines()[0]}")
        return
    args = parser.parse_args(argv)
    job = find_job(args.job)
    params = parameters(job, args.param)
    spark = SparkSession.builder.appName(f"waybill-{args.job}").getOrCreate()
    write_output(job(spark, args.base_dir, **params), args.out)


if __name__ == "__main__":
    main()
