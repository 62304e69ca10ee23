"""Run one job from the command line.

    python -m wattlake JOB SOURCE_DIR [--out PATH] [--format parquet|csv] [--show N]
                       [--param name=value ...]

JOB is any job of ``wattlake.plans`` (analytics, lake_jobs, exports), e.g.
``trading_kpi_report`` or ``ingest_day_ahead_prices``.  The result is written
to ``--out`` (replacing it) or its first rows are shown.  ``--param`` values
are passed to the job as keyword arguments (numbers and ISO dates/times are
converted).
"""

from __future__ import annotations

import argparse
import inspect
from datetime import date, datetime

from pyspark.sql import SparkSession

from wattlake.plans import analytics, exports, lake_jobs

MODULES = (analytics, lake_jobs, exports)


def jobs() -> dict:
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                out[name] = fn
    return out


def _value(text: str):
    for parse in (int, float, date.fromisoformat, datetime.fromisoformat):
        try:
            return parse(text)
        except ValueError:
            continue
    return text


def main(argv=None) -> None:
    known = jobs()
    ap = argparse.ArgumentParser(prog="wattlake", description="Run a wattlake job.")
    ap.add_argument("job", choices=sorted(known))
    ap.add_argument("source_dir", help="folder with the landing tables")
    ap.add_argument("--out", help="write the result here (replaced)")
    ap.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    ap.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    ap.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    args = ap.parse_args(argv)
    kwargs = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"wattlake-{args.job}").getOrCreate()
    df = known[args.job](spark, args.source_dir, **{k: _value(v) for k, v in kwargs.items()})
    if args.out:
        writer = df.write.mode("overwrite")
        (writer.option("header", True).csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
