"""Run one job from the command line.

    python -m shelfmark JOB ROOT [--out PATH] [--snapshot PATH] [--state PATH] [--show N]
    python -m shelfmark --list

``ROOT`` is the folder of tables.  The job's result is written as Parquet to
``--out`` (a new path), or its first ``--show`` rows are printed.  Jobs that
write a snapshot take its folder from ``--snapshot``; streaming jobs keep
their checkpoint and output under ``--state`` so a rerun resumes.  The Spark
master and resources come from ``spark-submit`` or the cluster defaults.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from shelfmark.plans import audit, changes, reports, routines
from shelfmark.session import build_session
from shelfmark.streaming import feeds

JOB_MODULES = (reports, audit, changes, routines, feeds)


def jobs() -> dict[str, Callable]:
    """Every public ``job(spark, root, ...)`` of the job modules, by name."""
    found: dict[str, Callable] = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shelfmark", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--snapshot", help="folder for the snapshot of a job that changes data")
    parser.add_argument("--state", help="checkpoint and output folder of a streaming job")
    parser.add_argument("--checkouts", help="Parquet table of the checkouts to record")
    parser.add_argument("--batch", help="Parquet table of the repayments or delivered items to record")
    parser.add_argument("--before", help="folder of the older snapshot to compare with")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if not args.job or not args.root:
        parser.error("JOB and ROOT are required (see --list)")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r} (see --list)")

    fn = available[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.snapshot and "out" in params:
        kwargs["out"] = args.snapshot
    if args.state and "state_dir" in params:
        kwargs["state_dir"] = args.state
    for name in ("checkouts", "batch"):
        if name in params:
            if not getattr(args, name):
                parser.error(f"{args.job} needs --{name}")
            kwargs[name] = getattr(args, name)
    if args.before and "before" in params:
        kwargs["before"] = args.before

    spark = build_session(app_name=f"shelfmark-{args.job}", root=args.root)
    result = fn(spark, args.root, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(f"{args.job}: wrote {args.out}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
