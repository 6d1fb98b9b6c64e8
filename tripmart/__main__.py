"""Run one job from the command line.

    python -m tripmart <job> <folder> [--set NAME=VALUE ...] [--output PATH] [--rows N] [--master URL]

``folder`` holds the tables as ``<name>.parquet``. With ``--output`` the
result is written there as Parquet (replacing it); otherwise the first rows
are shown.
"""

from __future__ import annotations

import argparse
import sys

from tripmart.plans import quality_jobs, report_jobs, star_jobs, stream_jobs, synthetic_jobs
from tripmart.session import build_session
from tripmart.sources.sinks import write_parquet

JOB_MODULES = (star_jobs, quality_jobs, report_jobs, synthetic_jobs, stream_jobs)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def parse_params(pairs: list[str]) -> dict:
    """NAME=VALUE pairs as keyword arguments; numbers become int or float."""
    params = {}
    for pair in pairs:
        name, _, text = pair.partition("=")
        value: object = text
        for kind in (int, float):
            try:
                value = kind(text)
                break
            except ValueError:
                continue
        params[name.replace("-", "_")] = value
    return params


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripmart", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--output")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="a job parameter, e.g. --set fraction=0.05 --set seed=7")
    parser.add_argument("--master", default=None,
                        help="Spark master, e.g. local[*]; leave unset under spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    result = job(spark, args.folder, **parse_params(args.set))
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
