"""Run one job: ``python -m meteoframe JOB INPUT_DIR OUTPUT_DIR [--master URL]``; ``--list`` lists jobs.

INPUT_DIR holds the tables as ``<table>.parquet``.  Report jobs are written
as one semicolon-separated text file in report order; other jobs as Parquet.
The job fails rather than overwrite an existing OUTPUT_DIR.
"""

from __future__ import annotations

import argparse
import sys

from meteoframe import jobs
from meteoframe.session import build_session
from meteoframe.sources.reports import write_report


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == jobs.__name__)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m meteoframe", description=__doc__.splitlines()[0])
    if argv is None:
        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        for name in job_names():
            print(f"{name}: {(getattr(jobs, name).__doc__ or '').strip().splitlines()[0]}")
        return 0
    parser.add_argument("job", choices=job_names())
    parser.add_argument("input_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.input_dir)
    if args.job in jobs.REPORTS:
        write_report(result, args.output_dir, jobs.REPORTS[args.job])
    else:
        result.write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
