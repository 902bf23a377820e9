"""The upload line rules against a plain Python statement of them.

Every line here is made up for the test: random mixes of valid values and
the kinds of damage hand-made exports carry.
"""

import datetime as dt
import random
import re

from pyspark.sql import types as T

from tillroll.sources.schemas import TABLES
from tillroll.sources.uploads import check_upload_lines

RANGES = {T.LongType(): (-2**63, 2**63 - 1), T.IntegerType(): (-2**31, 2**31 - 1), T.ByteType(): (-128, 127)}
NUMBERS = ["0", "7", "+5", "-0", "007", " 5", "5 ", "1.5", "12a", "", "\\N", "0000-00-00",
           "127", "128", "-128", "-129", "2147483647", "2147483648", "-2147483649",
           "9223372036854775807", "9223372036854775808", "-9223372036854775808", "-9223372036854775809"]
DATES = ["2024-02-29", "2023-02-29", "2023-02-30", "2023-13-01", "2023-1-05", "31/01/2023", "20230115",
         "0000-00-00", "", "\\N", "1999-12-31", "2025-01-28", " 2024-01-01"]
TEXTS = ["", "\\N", "Crème", "x" * 50, "x" * 51, "é" * 50, "é" * 51, '"quoted"', " blank ", "0000-00-00"]


def python_accepts(line: str, schema: T.StructType) -> bool:
    if line.endswith("\r"):
        line = line[:-1]
    fields = line.split(",")
    if len(fields) != len(schema.fields):
        return False
    for value, field in zip(fields, schema.fields):
        if value in ("", "\\N", "0000-00-00"):
            continue
        t = field.dataType
        if t in RANGES:
            lo, hi = RANGES[t]
            if not re.fullmatch(r"[+-]?[0-9]+", value) or not lo <= int(value) <= hi:
                return False
        elif t == T.DateType():
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
                return False
            try:
                dt.date.fromisoformat(value)
            except ValueError:
                return False
        elif len(value) > 50:
            return False
    return True


def random_line(rng: random.Random, schema: T.StructType) -> str:
    values = []
    for field in schema.fields:
        t = field.dataType
        pool = NUMBERS if t in RANGES else DATES if t == T.DateType() else TEXTS
        values.append(rng.choice(pool))
    if rng.random() < 0.1:
        values = values[:-1] if rng.random() < 0.5 else values + ["extra"]
    line = ",".join(values)
    return line + "\r" if rng.random() < 0.2 else line


def test_acceptance_matches_python(spark):
    rng = random.Random(5)
    for table, schema in TABLES.items():
        lines = [random_line(rng, schema) for _ in range(1500)] + ["", "\r"]
        rows = [(f"{table}_x.csv", i + 2, line) for i, line in enumerate(lines)]
        df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
        got = {r.line_no: r.reason is None for r in check_upload_lines(df, table).collect()}
        for file_name, line_no, line in rows:
            assert got[line_no] == python_accepts(line, schema), (table, repr(line))


def python_values(line: str, schema: T.StructType) -> tuple:
    fields = (line[:-1] if line.endswith("\r") else line).split(",")
    out = []
    for value, field in zip(fields, schema.fields):
        if value in ("", "\\N", "0000-00-00"):
            out.append(None)
        elif field.dataType in RANGES:
            out.append(int(value))
        elif field.dataType == T.DateType():
            out.append(dt.date.fromisoformat(value))
        else:
            out.append(value)
    return tuple(out)


def test_accepted_values_match_python(spark):
    rng = random.Random(9)
    for table, schema in TABLES.items():
        lines = [random_line(rng, schema) for _ in range(800)]
        rows = [(f"{table}_x.csv", i + 2, line) for i, line in enumerate(lines)]
        df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
        checked = check_upload_lines(df, table).where("reason IS NULL")
        got = {r.line_no: tuple(r[f.name] for f in schema.fields) for r in checked.collect()}
        for _, line_no, line in rows:
            if line_no in got:
                assert got[line_no] == python_values(line, schema), (table, repr(line))
        assert got, table
