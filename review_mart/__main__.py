"""Command line: run a job of the review mart and write or show its result.

    python -m review_mart list
    python -m review_mart run JOB --staging DIR [--out DIR] [--show N] [--master local[8]]

``--staging`` is the folder holding the ``stg_*.parquet`` extracts.  With
``--out`` the result is written there as Parquet; otherwise the first rows are
printed.  Intermediate tables go to ``spark.checkpoint.dir``, which must be
set (``--checkpoint-dir`` sets it for a session that has none).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from review_mart.plans import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
        and name not in {"mart_root", "stored_mart", "staging"}
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="review_mart")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--staging", required=True)
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master", default=None)
    run.add_argument("--checkpoint-dir", default=None)
    args = parser.parse_args(argv)

    table = available_jobs()
    if args.command == "list":
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").split("\n")[0]
            print(f"{name}{': ' + doc if doc else ''}")
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'python -m review_mart list'")

    from review_mart.session import build_session

    spark = build_session(args.master or "local[*]")
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = table[args.job](spark, args.staging)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
