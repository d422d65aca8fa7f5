"""Run one job from the command line.

    python -m marketbars JOB FOLDER [--out PATH] [--format parquet|csv] [--master URL] [--show N]

JOB is a function of ``marketbars.jobs`` (``python -m marketbars --list``
prints them), FOLDER the folder holding the loader's tables.  With
``--out`` the result is written there (the path must not exist yet);
otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marketbars import jobs
from marketbars.session import build_session


def available_jobs() -> dict:
    """Public functions of ``marketbars.jobs`` that take ``(spark, root)`` and return a DataFrame."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        signature = inspect.signature(fn)
        if list(signature.parameters)[:2] == ["spark", "root"] and signature.return_annotation == "DataFrame":
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketbars", description="Run a market-bar job over a folder of tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            print(f"{name:26s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in table or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = build_session(args.master, checkpoint_dir=args.checkpoint_dir)
    result = table[args.job](spark, args.folder)
    if args.out:
        writer = result.write.mode("errorifexists")
        (writer.option("header", "true").csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
