"""The command-line runner stores a job's result as a committed table."""

import os

from tillroll.__main__ import job_names, main
from tillroll.sources.tables import read_table


def test_every_job_is_offered():
    names = job_names()
    assert {"monthly_sales", "report_customers", "kpi_overview", "upload_rejects", "report_views"} <= set(names)


def test_runs_a_job_into_a_table(spark, sf001, scratch):
    main(["monthly_sales", sf001, scratch])
    stored = read_table(spark, scratch, "monthly_sales")
    assert stored.columns == ["order_date", "total_sales", "total_customers", "total_quantity"]
    assert stored.count() > 0 and os.path.isdir(os.path.join(scratch, "monthly_sales"))
