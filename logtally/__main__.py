"""Run one job from the command line.

    python -m logtally JOB TABLES_DIR [--out PATH] [--format parquet|csv|json] [--show N]

``JOB`` is any job in :mod:`logtally.plans` (for example ``all_reports``,
``serve_reports`` or ``analyse_log_stream``); ``python -m logtally --list``
prints them. The result is written to ``--out`` or, without it, the first
``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from logtally.plans import history, logfiles, store, streams, traffic

MODULES = (traffic, history, logfiles, store, streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="logtally", description="Run one access-log monitor job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR; see --list")

    from logtally.session import new_session

    spark = new_session()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
