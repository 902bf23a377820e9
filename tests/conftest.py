import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tillroll.sources.schemas import CUSTOMERS, PRODUCTS, SALES
from tillroll.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tillroll-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def scratch(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    return tempfile.mkdtemp(prefix="t-", dir=root)


def d(s):
    return dt.date.fromisoformat(s) if s else None


# A small warehouse that reaches every rule branch and boundary: see the
# notes beside each row. Values are made up for the tests.
FIX_CUSTOMERS = [
    # key, id, number, first, last, country, marital, gender, birthdate, created
    (1, 101, "C1", "Ada", "Stone", "Canada", "Single", "n/a", d("1994-06-18"), d("2011-01-01")),
    (2, 102, "C2", "Bo", "Reed", "France", "Married", "n/a", d("1980-01-01"), d("2011-01-01")),
    (3, 103, "C3", "Cy", "Lund", "Germany", "Single", "n/a", d("1970-03-10"), d("2011-01-01")),
    (4, 104, "C4", "Di", None, "Canada", "Single", "n/a", None, d("2011-01-01")),
    (5, 105, "C5", "Eli", "Moss", "France", "Single", "n/a", d("2000-01-01"), d("2011-01-01")),
    (6, 106, "C6", "Fen", "Park", "Germany", "Married", "n/a", d("1985-05-05"), d("2011-01-01")),
    (7, 107, "C7", "Gil", "Vega", "Canada", "Married", "n/a", d("1950-07-01"), d("2011-01-01")),
]
FIX_PRODUCTS = [
    (10, 210, "P10", "Racer", "BI", "Bikes", "Road", "Yes", 1001, "Road", d("2011-01-01")),
    (11, 211, "P11", "Racer", "BI", "Bikes", "Road", "Yes", 1000, "Road", d("2011-01-01")),
    (12, 212, "P12", "Helmet", "AC", "Accessories", "Helmets", "No", 100, "Other", d("2011-01-01")),
    (13, 213, "P13", "Bottle", "AC", "Accessories", "Bottles", "No", 99, "Other", d("2011-01-01")),
    (14, 214, "P14", "Jersey", "CL", "Clothing", "Jerseys", "No", 500, "Other", d("2011-01-01")),
    (15, 215, "P15", "Sticker", "AC", "Accessories", "Decals", "No", None, "Other", d("2011-01-01")),
]
FIX_SALES = [
    ("SO1", 10, 1, d("2012-01-15"), d("2012-01-22"), d("2012-01-27"), 25000, 1, 25000),
    ("SO1", 14, 1, d("2012-01-15"), d("2012-01-22"), d("2012-01-27"), 100, 2, 50),
    ("SO2", 10, 1, d("2013-02-15"), None, None, 25001, 1, 25001),
    ("SO3", 11, 2, d("2012-03-01"), None, None, 20000, 1, 20000),
    ("SO4", 11, 2, d("2013-03-01"), None, None, 30000, 2, 15000),
    ("SO5", 12, 3, d("2011-12-31"), None, None, 3000, 3, 1000),
    ("SO6", 12, 3, d("2013-01-05"), None, None, 2000, 2, 1000),
    ("SO7", 13, 4, d("2013-01-31"), None, None, 49, 4, 12),
    ("SO8", 14, 4, d("2013-02-28"), None, None, 100, 2, 50),
    ("SO9", 13, 5, d("2013-03-10"), None, None, 0, 0, 12),
    ("SO10", 14, 5, None, None, None, 70, 1, 70),
    ("SO11", 99, 7, d("2013-03-10"), None, None, 40, 1, 40),
    ("SO12", 98, 90, d("2013-03-11"), None, None, 10, 1, 10),
    ("SO13", 98, 91, d("2012-03-11"), None, None, 20, 1, 20),
]
FIX_AS_OF = dt.date(2014, 6, 15)
FIX_YEAR = 2013


@pytest.fixture(scope="session")
def fixture_warehouse(spark):
    return Warehouse(
        customers=spark.createDataFrame(FIX_CUSTOMERS, CUSTOMERS),
        products=spark.createDataFrame(FIX_PRODUCTS, PRODUCTS),
        sales=spark.createDataFrame(FIX_SALES, SALES),
    )


def rows(df):
    return [tuple(r) for r in df.collect()]
