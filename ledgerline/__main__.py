"""Run one named job from the command line.

    python -m ledgerline JOB ROOT [--output PATH] [--cores N]
    python -m ledgerline daily_load_sales CSV_ROOT --csv [--date YYYYMMDD]

The session is sized from the drop's size (see ``ledgerline.config``). The
job's result is written as Parquet to ``--output``, or shown when no output
is given.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ledgerline.config import session_conf
from ledgerline.plans import jobs


def job_names() -> list[str]:
    """Names of every job taking (spark, root)."""
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "root"]
    )


def _input_bytes(spark: SparkSession, root: str) -> int:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength())


def main(argv: list[str] | None = None) -> None:
    """Parse arguments, size the session and run the job."""
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description="Run one ledgerline job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder holding one <table>.parquet per table")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--cores", type=int, default=8, help="cores the cluster gives this job")
    parser.add_argument("--csv", action="store_true", help="for daily loads: root holds dated CSV snapshots")
    parser.add_argument("--date", help="with --csv: the snapshot to load (YYYYMMDD); the newest if not given")
    args = parser.parse_args(argv)
    if args.csv and not args.job.startswith("daily_load_") or args.date and not args.csv:
        parser.error("--csv goes with a daily load, and --date with --csv")

    spark = SparkSession.builder.appName(f"ledgerline-{args.job}").getOrCreate()
    for key, value in session_conf(_input_bytes(spark, args.root), args.cores).items():
        if not key.startswith("spark.cleaner."):
            spark.conf.set(key, value)
    if args.csv:
        result = jobs.load_csv_snapshot(spark, args.root, args.job.removeprefix("daily_load_"), args.date)
    else:
        result = getattr(jobs, args.job)(spark, args.root)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
