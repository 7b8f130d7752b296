"""Run one job by name: ``python -m sparkloom JOB TABLES_DIR [--out DIR] [--show N]``.

Works the same under ``spark-submit``. With ``--out`` the result is
stored as Parquet; otherwise the first rows are printed. ``--list``
prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from sparkloom.plans import customers, dense, documents, generate, hierarchy, matrix, quality, readings, report_run, retail, spatial
from sparkloom.session import build_session

MODULES = [retail, customers, report_run, quality, spatial, matrix, dense, hierarchy, readings, documents, generate]


def jobs() -> dict:
    """Every job taking (spark, base_dir), by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if (inspect.isfunction(fn) and fn.__module__ == module.__name__
                    and not name.startswith("_")
                    and list(inspect.signature(fn).parameters) == ["spark", "base_dir"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sparkloom")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="store the result as Parquet here (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder: {args.job}")
    spark = build_session()
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
