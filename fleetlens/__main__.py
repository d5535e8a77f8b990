"""Run one job from the command line and write its result.

    python -m fleetlens <job> <folder of landed tables> <new output path> [--format parquet|csv]
        [--start DATE] [--end DATE] [--email-like PATTERN] [--state FOLDER] [--files FOLDER]
    python -m fleetlens --list
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.functions.columns import run_date
from fleetlens.session import build_session
from fleetlens.sources.csv import write_csv


# Reports are written in the order their readers expect.
ORDER = {
    "session_report": ("fqdn", "-event_time", "handset_id"),
    "viewer_gated_report": ("fqdn", "-event_time", "handset_id"),
    "last_activity_report": ("fqdn", "last_used", "username"),
    "token_ledger": ("fqdn", "-start_time", "handset_id"),
    "monthly_activity": ("fqdn", "year", "month"),
    "monthly_activity_by_role": ("fqdn", "role", "year", "month"),
}


# Daily jobs that run up to today unless told otherwise.
DAILY = ("incremental_export_run",)


def in_order(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Sorted by ``columns``; a minus sign means newest first, and empty values come last."""
    return df.orderBy(*(F.col(c[1:]).desc_nulls_last() if c[0] == "-" else F.col(c).asc_nulls_last() for c in columns))


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fleetlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="where to write the result; must not exist yet")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--start", type=dt.date.fromisoformat, help="first day of the report")
    parser.add_argument("--end", type=dt.date.fromisoformat, help="day after the last one (daily exports: today)")
    parser.add_argument("--email-like", help="SQL pattern that users' e-mail addresses must match")
    parser.add_argument("--state", help="folder that keeps export cursors from run to run")
    parser.add_argument("--files", help="new folder for the report's own files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.tables and args.output) or args.job not in job_names():
        parser.error("give a job from --list, a table folder and an output path")
    job = getattr(jobs, args.job)
    given = {name: value for name in ("start", "end", "email_like", "state", "files") if (value := getattr(args, name)) is not None}
    if unknown := given.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} does not take " + ", ".join(sorted(unknown)))
    if args.job in DAILY:
        given.setdefault("end", run_date())
    spark = build_session(app_name=f"fleetlens-{args.job}")
    result = job(spark, args.tables, **given)
    if args.job in ORDER:
        result = in_order(result, ORDER[args.job])
    if args.format == "csv":
        write_csv(result, args.output)
    else:
        result.write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
