"""Run one carelens job from the command line.

    python -m carelens JOB ROOT [--master local[8]] [--out DIR] [--show N]

ROOT is a folder of raw extracts (``<ROOT>/<table>.parquet``). The result
is written as Parquet to DIR when given, otherwise the first N rows are
printed. ``python -m carelens --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from carelens.plans import jobs
from carelens.session import build_session
from carelens.sources.sinks import refresh_table


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="carelens", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--out", default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    spark = build_session(args.master, app_name=f"carelens-{args.job}")
    result = registry[args.job](spark, args.root)
    if args.out:
        print(refresh_table(result, args.out))
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
