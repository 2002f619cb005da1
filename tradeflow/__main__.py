"""Run one report from the command line.

    python -m tradeflow sales.invoice_running_total /data/wholesale --output /data/out/running_total
    python -m tradeflow catalog.items_by_name /data/wholesale --show 20
    python -m tradeflow --list

The report is ``<module>.<function>`` of ``tradeflow.plans`` (or ``streaming.jobs.<function>``
for the streaming jobs).  With ``--output`` the result is written as Parquet; with
``--show`` the first rows are printed.  ``--param name=value`` passes a report parameter
(values are read as Python literals when possible, else as text).
"""

from __future__ import annotations

import argparse
import ast
import importlib
import inspect

PLAN_MODULES = ["sales", "orders", "purchasing", "customers", "catalog", "people", "maintenance", "credentials"]


def _resolve(name: str):
    module, _, function = name.rpartition(".")
    package = "tradeflow." + (module if module.startswith("streaming") else f"plans.{module}")
    return getattr(importlib.import_module(package), function)


def _reports() -> list[str]:
    names = []
    for module in [*PLAN_MODULES, "streaming.jobs"]:
        mod = importlib.import_module("tradeflow." + (module if module.startswith("streaming") else f"plans.{module}"))
        for fname, fn in vars(mod).items():
            if inspect.isfunction(fn) and fn.__module__ == mod.__name__ and not fname.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    names.append(f"{module}.{fname}")
    return sorted(names)


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tradeflow", description="Run one tradeflow report.")
    parser.add_argument("report", nargs="?", help="<module>.<function>, e.g. sales.invoice_running_total")
    parser.add_argument("data_dir", nargs="?", help="folder holding one Parquet dataset per entity")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--param", action="append", default=[], help="report parameter as name=value")
    parser.add_argument("--master", default=None, help="Spark master; without it spark-submit's holds")
    parser.add_argument("--list", action="store_true", help="list the reports")
    args = parser.parse_args(argv)
    if args.list or not args.report:
        print("\n".join(_reports()))
        return
    from tradeflow.session import build_session, size_for_input

    spark = build_session(args.master)
    size_for_input(spark, args.data_dir)
    params = dict(p.split("=", 1) for p in args.param)
    df = _resolve(args.report)(spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    if args.show or not args.output:
        df.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
