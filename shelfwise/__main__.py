"""Run one job of the catalog from the command line (or spark-submit).

    python -m shelfwise --list
    python -m shelfwise dead_stock /data/store --out /data/reports/dead_stock
    python -m shelfwise sales_by_date /data/store --param as_of=2026-01-01 --param days=30 --show 20

The result is written as Parquet to `--out` when given, otherwise shown.
Parameters are passed as name=value; dates are written YYYY-MM-DD and
times YYYY-MM-DDTHH:MM:SS.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from shelfwise.plans import catalog
from shelfwise.session import build_session


def _jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(catalog, inspect.isfunction)
            if fn.__module__ == catalog.__name__ and not name.startswith("_")}


def _summary(fn) -> str:
    """First line of the docstring of the operator a catalog job runs."""
    doc = fn.__doc__
    if not doc:
        import importlib

        for module in ("sales", "inventory", "categories", "suppliers", "people", "alerts", "checks",
                       "maintenance", "admission", "posting", "forecast", "purchasing", "change_feed", "customer_merge"):
            target = getattr(importlib.import_module(f"shelfwise.operators.{module}"), fn.__name__, None)
            if target is not None and target.__doc__:
                doc = target.__doc__
                break
    return " ".join((doc or "").strip().split("\n\n")[0].split())


def _value(text: str, annotation: str):
    if "datetime" in annotation:
        return dt.datetime.fromisoformat(text)
    if "date" in annotation:
        return dt.date.fromisoformat(text)
    if "int" in annotation:
        return int(text)
    if "float" in annotation:
        return float(text)
    return text


def main(argv: list[str] | None = None) -> int:
    jobs = _jobs()
    if argv is None:
        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        for name in sorted(jobs):
            print(f"{name:32s} {_summary(jobs[name])}")
        return 0
    parser = argparse.ArgumentParser(prog="shelfwise", description="Run a store analytics job "
                                     "(python -m shelfwise --list shows them all).")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables", help="folder holding the store tables (<table>.parquet)")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8] (spark-submit sets it otherwise)")
    args = parser.parse_args(argv)

    fn = jobs[args.job]
    signature = inspect.signature(fn)
    kwargs = {}
    for item in args.param:
        name, _, text = item.partition("=")
        if name not in signature.parameters:
            parser.error(f"{args.job} has no parameter {name}")
        kwargs[name] = _value(text, str(signature.parameters[name].annotation))
    spark = build_session(master=args.master, app_name=f"shelfwise-{args.job}")
    result = fn(spark, args.tables, **kwargs)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
