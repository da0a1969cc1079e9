"""Run one job from the command line and write its result.

    spark-submit -m slotwise <job> <tables_dir> <output_dir> [--as-of 'YYYY-MM-DD HH:MM:SS']

``<job>`` is any function of ``slotwise.plans`` that takes (spark, tables_dir);
the result is written as Parquet to ``<output_dir>``.  The session's
``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import inspect

from pyspark.sql import SparkSession

from slotwise import plans
from slotwise.session import temporary_tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="slotwise")
    parser.add_argument("job", help="job name, e.g. publish_bookable_dates")
    parser.add_argument("tables_dir", help="folder with one <table>.parquet per table")
    parser.add_argument("output_dir", help="folder to write the result to")
    parser.add_argument("--as-of", dest="as_of", default=None,
                        help="snapshot time for time-dependent jobs")
    args = parser.parse_args(argv)
    job = getattr(plans, args.job, None)
    if job is None or not callable(job):
        parser.error(f"unknown job {args.job!r}")
    spark = SparkSession.builder.appName(f"slotwise-{args.job}").getOrCreate()
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(job).parameters:
        kwargs["as_of"] = _dt.datetime.fromisoformat(args.as_of)
    with temporary_tables(spark):
        job(spark, args.tables_dir, **kwargs).write.mode("overwrite").parquet(args.output_dir)


if __name__ == "__main__":
    main()
