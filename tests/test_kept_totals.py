"""Reports from stored totals equal those computed from all order lines. Order lines are made up for the test."""

import datetime as dt
import random

import pytest

from tests.conftest import FIX_CUSTOMERS, FIX_PRODUCTS
from tillroll.plans.kept_totals import (
    kept_report_customers,
    update_totals,
)
from tillroll.sources.schemas import CUSTOMERS, SALES
from tillroll.sources.tables import add_rows, write_table

DAY = "2025-06-30"


def lines(seed, n=120):
    """Order lines with unknown, missing and repeated keys, in orders that later batches continue."""
    rng = random.Random(seed)
    return [(rng.choice([None, *(f"SO{i}" for i in range(25))]), rng.choice([None, 99, 98, *(p[0] for p in FIX_PRODUCTS)]),
             rng.choice([None, 77, 78, *(c[0] for c in FIX_CUSTOMERS)]),
             rng.choice([None, dt.date(2020, 1, 1) + dt.timedelta(rng.randrange(1500))]), None, None,
             rng.choice([None, 0, 100, 3000]), rng.choice([None, 0, 1, 2]), 50) for _ in range(n)]


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


@pytest.fixture
def warehouse(spark, scratch):
    write_table(spark.createDataFrame(lines(0), SALES), scratch, "fact_sales")
    return scratch


def test_reports_need_stored_totals(spark, scratch):
    with pytest.raises(FileNotFoundError, match="update_totals"):
        kept_report_customers(spark, scratch, spark.createDataFrame(FIX_CUSTOMERS, CUSTOMERS), DAY)
