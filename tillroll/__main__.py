"""Run one job over a warehouse folder and store its result.

    python -m tillroll report_customers /data/warehouse /data/results
    spark-submit --py-files tillroll.zip -m tillroll kpi_overview /data/warehouse /data/results

The result is written as a new committed version of the table named after
the job under the results folder (see :mod:`tillroll.sources.tables`).
``--show`` prints the first rows instead of writing. ``--year`` chooses the
year of a dashboard job and ``--as-of`` the reporting day of a report.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from tillroll.plans import jobs
from tillroll.session import build_session
from tillroll.sources.tables import write_table


def job_names() -> list[str]:
    """Names of the jobs in :mod:`tillroll.plans.jobs` that take (spark, folder)."""
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("warehouse", help="folder holding the warehouse tables")
    parser.add_argument("results", nargs="?", help="folder for result tables")
    parser.add_argument("--show", action="store_true", help="print the first rows instead of writing")
    parser.add_argument("--master", default=None, help="Spark master, such as local[8]")
    parser.add_argument("--year", type=int, help="year of a dashboard job")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="reporting day of a report, yyyy-mm-dd")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    chosen = {k: v for k, v in (("year", args.year), ("as_of", args.as_of)) if v is not None}
    if unknown := chosen.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no {' or '.join(sorted(unknown))}")
    if not args.show and not args.results:
        parser.error("give a results folder or --show")
    spark = build_session(args.master, app_name=f"tillroll-{args.job}")
    result = job(spark, args.warehouse, **chosen)
    if args.show:
        result.show(50, truncate=False)
    else:
        print(write_table(result, args.results, args.job))


if __name__ == "__main__":
    main()
