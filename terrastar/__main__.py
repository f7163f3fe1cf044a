"""Command line: list the jobs, or run one on a data folder.

    python -m terrastar list
    python -m terrastar run latest_value_per_indicator /data/raw --show 20
    python -m terrastar run load_indicators_fact /data/raw --out /data/out/fact

A job is any public function of the ``terrastar.plans`` modules taking a session and the
folder of raw tables. ``--out`` writes the result as Parquet; ``--show`` prints rows.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = ("climate", "files", "indicators", "loads", "models", "population", "quality",
                "streams", "warehouse")


def jobs() -> dict:
    """Every job of the plans modules, by name."""
    found = {}
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(f"terrastar.plans.{mod_name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="terrastar")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", help="Spark master, e.g. local[8]; omit on a cluster")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from terrastar.session import build_session
    spark = build_session(f"terrastar-{args.job}", args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
