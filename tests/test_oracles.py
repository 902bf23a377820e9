"""Each analysis against an independent DuckDB statement of its result."""

import decimal
import glob
import os
from functools import reduce

import duckdb
import pytest

from tillroll.operators import  quality
from tillroll.sources.warehouse import read_warehouse

YEAR = 2024


def normalise(rows):
    out = []
    for r in rows:
        out.append(tuple(round(float(x), 6) if isinstance(x, (float, decimal.Decimal)) else x for x in r))
    return sorted(out, key=repr)


def duck(folder):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return read_warehouse(spark, folder), duck(folder)


def test_upload_checks_match_duckdb(spark, data_root):
    from tillroll.sources.uploads import duckdb_fields

    for sample_name in ("sf0.01", "odd"):
        folder = os.path.join(data_root, sample_name)
        lines = spark.read.parquet(os.path.join(folder, "upload_lines.parquet"))
        con = duck(folder)
        rejected = {(r.file_name, r.line_no) for r in quality.upload_rejects(lines).collect()}
        expected = set()
        for table in ("dim_customers", "dim_products", "fact_sales"):
            _, cond, _ = duckdb_fields(table)
            expected |= set(con.execute(
                f"SELECT file_name, line_no FROM upload_lines WHERE line_no > 1 "
                f"AND starts_with(file_name, '{table}') AND NOT ({cond})").fetchall())
        assert rejected == expected
        summary = quality.upload_file_summary(lines)
        assert normalise(summary.collect()) == normalise(con.execute(quality.UPLOAD_FILE_SUMMARY_SQL).fetchall())
