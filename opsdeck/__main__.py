"""Run one job from the command line and store its result.

    python -m opsdeck JOB TABLE_FOLDER OUTPUT [--as-of YYYY-MM-DD] [--format parquet|csv]

``spark.checkpoint.dir`` must be set (for example with ``--conf`` under
spark-submit, or ``--checkpoint-dir`` here) when the job stores tables.
"""

from __future__ import annotations

import argparse
import inspect

from . import jobs
from .session import build_session
from .sources.csv import write_csv


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m opsdeck", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding one {table}.parquet per table")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--as-of", help="report date for jobs that take one")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--checkpoint-dir", help="shared work folder, when the session has none")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(f"opsdeck-{args.job}", master=args.master, extra=extra)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    fn = getattr(jobs, args.job)
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.tables, **kwargs)
    if args.format == "csv":
        write_csv(result, args.output)
    else:
        result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
