"""Run one warehouse job from the command line.

    spark-submit --py-files salesmart.zip salesmart/__main__.py JOB FOLDER [--output PATH] [--show N]
    python -m salesmart JOB FOLDER [--output PATH] [--show N]

JOB is a function of ``salesmart.runs`` (for example ``order_revenue_backfill``
or ``top_products_monthly``); FOLDER holds the raw tables. The result is
written as Parquet to PATH, or its first N rows are printed.

    python -m salesmart daily_load FOLDER --warehouse PATH [--date YYYY-MM-DD]
    python -m salesmart monthly_load FOLDER --warehouse PATH [--date YYYY-MM-DD]

run the scheduled loads of one run day, today by default, into a lasting
warehouse. A failed load ends with an error.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from salesmart import runs
from salesmart.plans import scheduled
from salesmart.session import build_session
from salesmart.warehouse import Warehouse

SCHEDULED = {"daily_load": scheduled.daily_load, "monthly_load": scheduled.monthly_load}


def available_jobs() -> list[str]:
    """Names of the ready-to-run jobs in ``salesmart.runs``."""
    return sorted(
        name for name, fn in inspect.getmembers(runs, inspect.isfunction)
        if fn.__module__ == runs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "folder"]
        and name not in ("headers", "raw_headers", "raw_details", "product_list", "log_events", "run_dates")
    )


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job, then write or print its result."""
    parser = argparse.ArgumentParser(prog="salesmart", description="Run one sales-metrics warehouse job.")
    parser.add_argument("job", choices=[*SCHEDULED, *available_jobs()])
    parser.add_argument("folder", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--warehouse", help="warehouse folder of the scheduled loads")
    parser.add_argument("--date", type=dt.date.fromisoformat, help="run day of a scheduled load (default: today)")
    args = parser.parse_args(argv)
    if args.job in SCHEDULED and not args.warehouse:
        parser.error(f"{args.job} needs --warehouse")
    spark = build_session()
    if args.job in SCHEDULED:
        SCHEDULED[args.job](spark, args.folder, Warehouse(args.warehouse), args.date)
        return
    result = getattr(runs, args.job)(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
