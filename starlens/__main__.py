"""Run one job over a folder of tables and write its result as Parquet.

    python -m starlens <job> <tables_dir> <output_path> [--show N]
    python -m starlens --list

The output path must not exist yet.

The session comes from the environment (spark-submit or the defaults); jobs
write their intermediate tables under its ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from starlens.jobs import all_jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder with ratings, movie_lines, rating_lines")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=0, help="also print the first N rows")
    args = parser.parse_args(argv)
    jobs = all_jobs()
    if args.list:
        for name, fn in jobs.items():
            first = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:36s} {first[0] if first else ''}")
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("job, tables_dir and output are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"starlens-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    # an existing output is left alone: the write fails instead of replacing it
    result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        spark.read.parquet(args.output).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
