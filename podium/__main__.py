"""Run one job from the command line.

    python -m podium <job> <data_dir> [--output <path>] [--show <n>]

With ``--output`` the result is written there as Parquet; otherwise the first
rows are shown.  Streaming jobs resume when run again with the same
``--root`` (and ``--database``, where they keep tables).  ``spark.checkpoint.dir`` must name a shared folder for jobs
that write (loads, streams, side tables).
"""

from __future__ import annotations

import argparse
import inspect

from podium import jobs
from podium.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="podium", description="Run a podium job.")
    parser.add_argument("job", choices=sorted(available_jobs()))
    parser.add_argument("data_dir", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--root", help="folder in which a streaming job keeps its progress and output")
    parser.add_argument("--database", help="database whose tables a load keeps")
    args = parser.parse_args(argv)
    job = available_jobs()[args.job]
    kept = {k: v for k, v in {"root": args.root, "database": args.database}.items() if v is not None}
    if unknown := kept.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no --{', --'.join(sorted(unknown))}")
    spark = build_session()
    result = job(spark, args.data_dir, **kept)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
