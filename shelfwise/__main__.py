"""Run one job from the command line.

    python -m shelfwise rtv.rtv_recommendation_report /data/retail --param as_of=2026-10-31 --show 20
    python -m shelfwise quality.reconcile_sales /data/retail --param month=SEP --output /data/out/recon

The job is ``<area>.<function>`` from ``shelfwise.plans``; parameters are passed as
``name=value`` (numbers and comma-separated lists are converted).  The result is shown, or
written as Parquet with ``--output``.
"""

from __future__ import annotations

import argparse
import importlib

from shelfwise.session import build_session

AREAS = ("calendar", "dims", "inventory", "planning", "quality", "rtv", "sales", "tables")


def _value(text: str):
    if "," in text:
        return tuple(_value(part) for part in text.split(",") if part)
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return {"none": None, "true": True, "false": False}.get(text.lower(), text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shelfwise", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="area.function, e.g. rtv.rtv_recommendation_report")
    parser.add_argument("root", help="folder holding one <table>.parquet per input table")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    area, _, name = args.job.partition(".")
    if area not in AREAS or not name:
        parser.error(f"job must be one of {AREAS} followed by a function name")
    module = importlib.import_module(f"shelfwise.plans.{area}")
    job = getattr(module, name, None)
    if not callable(job):
        known = sorted(n for n, v in vars(module).items()
                       if callable(v) and not n.startswith("_") and getattr(v, "__module__", "") == module.__name__)
        parser.error(f"no job {name!r} in {area}; known: {', '.join(known)}")
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master)
    result = job(spark, args.root, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
