"""Validation of uploaded CSV lines against the warehouse schemas.

Upload files are comma separated with no quoting, a header on line 1 and
fields bound by position. A data line is accepted only when it has exactly as
many fields as the target table has columns and every non-missing field is
valid for its column:

- whole numbers: an optional sign and decimal digits, within the column type
  (bigint, int or tinyint);
- dates: a real calendar date written ``yyyy-MM-dd``;
- text: at most 50 characters.

An empty field, ``\\N`` and ``0000-00-00`` mean NULL. A trailing CR (from
CRLF files) is dropped before splitting. Text keeps its case and blanks, and
quotes stay part of the value.

Two entry points share the same field rules: :func:`check_upload_lines` works
on a table of raw lines (file, line number, text) and keeps line numbers for
the quarantine; :func:`read_upload_csv` reads the lines of CSV files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.schemas import MAX_TEXT_LENGTH, TABLES

# Field values that stand for a missing value.
NULL_TOKENS = ("", "\\N", "0000-00-00")

_INTEGER_PATTERN = r"^[+-]?[0-9]+$"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

_KIND_OF_TYPE = {
    T.LongType(): "bigint",
    T.IntegerType(): "int",
    T.ByteType(): "tinyint",
    T.DateType(): "date",
    T.StringType(): "text",
}


def target_of(file_name: Column) -> Column:
    """Warehouse table an upload file loads into, from the start of its name."""
    expr = None
    for table in TABLES:
        cond = file_name.startswith(table)
        expr = F.when(cond, F.lit(table)) if expr is None else expr.when(cond, F.lit(table))
    return expr


def _missing_to_null(raw: Column) -> Column:
    return F.when(~raw.isin(*NULL_TOKENS), raw)


def _typed(value: Column, kind: str) -> Column:
    """The typed value of a field, NULL when missing or invalid."""
    if kind in ("bigint", "int", "tinyint"):
        return F.when(value.rlike(_INTEGER_PATTERN), value.try_cast(kind))
    if kind == "date":
        return F.when(value.rlike(_DATE_PATTERN), F.try_to_date(value, "yyyy-MM-dd"))
    return value


def _problem(value: Column, typed: Column, kind: str) -> Column:
    """Why a non-missing field is invalid, or NULL when it is fine."""
    present = value.isNotNull()
    if kind in ("bigint", "int", "tinyint"):
        return F.when(present & typed.isNull(), F.lit(f"not a whole number within {kind}"))
    if kind == "date":
        return F.when(present & typed.isNull(), F.lit("not a calendar date written yyyy-MM-dd"))
    return F.when(present & (F.char_length(value) > MAX_TEXT_LENGTH),
                  F.lit(f"longer than {MAX_TEXT_LENGTH} characters"))


def validate_fields(df: DataFrame, fields: Column, schema: T.StructType, keep: list[str]) -> DataFrame:
    """Typed columns for the text ``fields`` (an array bound by position) and a ``reason``.

    Runs as staged projections so the array, each normalised value and each
    typed value are computed once per line. ``reason`` is the first problem
    found, NULL for a valid line; a wrong field count is checked first.
    ``keep`` columns of ``df`` are carried along.
    """
    width = len(schema.fields)
    staged = df.select(*keep, fields.alias("_fields"))
    values = [_missing_to_null(F.get(F.col("_fields"), i)).alias(f"_v{i}") for i in range(width)]
    staged = staged.select(*keep, F.size("_fields").alias("_n"), *values)
    typed = [
        _typed(F.col(f"_v{i}"), _KIND_OF_TYPE[f.dataType]).cast(f.dataType).alias(f.name)
        for i, f in enumerate(schema.fields)
    ]
    staged = staged.select(*keep, "_n", *[f"_v{i}" for i in range(width)], *typed)
    problems = []
    for i, f in enumerate(schema.fields):
        problem = _problem(F.col(f"_v{i}"), F.col(f.name), _KIND_OF_TYPE[f.dataType])
        problems.append(F.when(problem.isNotNull(), F.concat(F.lit(f.name + ": "), problem)))
    count_problem = F.when(F.col("_n") != width, F.format_string(f"expected {width} fields, found %d", F.col("_n")))
    checked = staged.select(
        *[F.col(f.name) for f in schema.fields], *keep, F.coalesce(count_problem, *problems).alias("reason"))
    return _evaluated_once(checked)


def _evaluated_once(df: DataFrame) -> DataFrame:
    """``df`` behind a one-row generator.

    Later filters on ``reason`` would otherwise be pushed below the
    projections above, copying every field check into the filter condition;
    a filter cannot pass a generator, so each line is checked once.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def strip_cr(line: Column) -> Column:
    """A line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def check_upload_lines(lines: DataFrame, table: str) -> DataFrame:
    """Validate the data lines of one table's upload files.

    ``lines`` has ``file_name``, ``line_no`` and ``line``; line 1 of each file
    is a header and is dropped. Returns the typed table columns plus
    ``file_name``, ``line_no``, ``line`` and ``reason`` (NULL for an accepted
    line).
    """
    data = lines.where(F.col("line_no") > 1)
    fields = F.split(strip_cr(F.col("line")), ",", -1)
    return validate_fields(data, fields, TABLES[table], ["file_name", "line_no", "line"])


def check_all_upload_lines(lines: DataFrame) -> DataFrame:
    """Every line of every upload file with its target table and reason.

    Line 1 of a file is its header, which callers leave out. Output: ``file_name``, ``line_no``, ``line``, ``target``, ``reason``
    (NULL when accepted). Files whose name matches no table are rejected.

    One pass over the lines: each line is split once, every field value is
    normalised once, each (position, type) check runs once, and a line keeps
    the outcome of its own target table's rules.
    """
    keep = ["file_name", "line_no", "line"]
    widest = max(len(schema.fields) for schema in TABLES.values())
    staged = lines.select(
        *keep,
        target_of(F.col("file_name")).alias("target"),
        F.split(strip_cr(F.col("line")), ",", -1).alias("_fields"),
    )
    values = [_missing_to_null(F.get(F.col("_fields"), i)).alias(f"_v{i}") for i in range(widest)]
    staged = staged.select(*keep, "target", F.size("_fields").alias("_n"), *values)
    users: dict[tuple[int, str], list[str]] = {}
    for table, schema in TABLES.items():
        for i, f in enumerate(schema.fields):
            kind = _KIND_OF_TYPE[f.dataType]
            if kind != "text":
                users.setdefault((i, kind), []).append(table)
    # Each typed check runs only on lines whose table needs it.
    typed = [
        F.when(F.col("target").isin(*tables), _typed(F.col(f"_v{i}"), kind)).alias(f"_t{i}_{kind}")
        for (i, kind), tables in sorted(users.items())
    ]
    staged = staged.select(*keep, "target", "_n", *[f"_v{i}" for i in range(widest)], *typed)
    outcome = None
    for table, schema in TABLES.items():
        width = len(schema.fields)
        problems = [F.when(F.col("_n") != width,
                           F.format_string(f"expected {width} fields, found %d", F.col("_n")))]
        for i, f in enumerate(schema.fields):
            kind = _KIND_OF_TYPE[f.dataType]
            typed_value = F.col(f"_v{i}") if kind == "text" else F.col(f"_t{i}_{kind}")
            problem = _problem(F.col(f"_v{i}"), typed_value, kind)
            problems.append(F.when(problem.isNotNull(), F.concat(F.lit(f.name + ": "), problem)))
        reason = F.coalesce(*problems)
        is_target = F.col("target") == F.lit(table)
        outcome = F.when(is_target, reason) if outcome is None else outcome.when(is_target, reason)
    outcome = outcome.when(F.col("target").isNull(), F.lit("file name matches no warehouse table"))
    return _evaluated_once(staged.select(*keep, "target", outcome.alias("reason")))


def upload_text(text: DataFrame) -> DataFrame:
    """Lines of upload files with their ``source_file`` and the ``block_start`` of
    the part of the file they were read in, from a batch or streaming text read."""
    return text.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )


def upload_name(source_file: Column) -> Column:
    """The name of the file at a path of :func:`upload_text`. Such paths are percent-encoded, but for plus signs."""
    return F.url_decode(F.replace(F.element_at(F.split(source_file, "/"), -1), F.lit("+"), F.lit("%2B")))


def check_text_lines(text: DataFrame, table: str) -> DataFrame:
    """Validate every line of :func:`upload_text`, headers included.

    Returns the typed table columns plus ``source_file``, ``block_start``,
    ``position`` (ascending within a block), ``line`` and ``reason``.
    """
    lines = text.withColumn("position", F.monotonically_increasing_id())
    fields = F.split(strip_cr(F.col("line")), ",", -1)
    return validate_fields(lines, fields, TABLES[table], ["source_file", "block_start", "position", "line"])


def without_headers(checked: DataFrame) -> DataFrame:
    """The lines of :func:`check_text_lines` but for the first of each file, blank or not.

    The headers are one number per file, fewer bytes than the file listing that
    Spark's driver already holds, so they are broadcast.
    """
    headers = checked.groupBy("source_file").agg(
        F.min(F.when(F.col("block_start") == 0, F.col("position"))).alias("position"))
    return checked.join(F.broadcast(headers.select("position")), "position", "left_anti")


def read_upload_csv(spark: SparkSession, paths: str | list[str], table: str) -> DataFrame:
    """Every line of one table's upload files, checked as in :func:`check_text_lines`.

    Only LF ends a line: a CR elsewhere than at its end is part of the text.
    Large files are split between tasks.
    """
    return check_text_lines(upload_text(spark.read.option("lineSep", "\n").text(paths)), table)


def accepted_rows(checked: DataFrame, table: str) -> DataFrame:
    """Accepted lines of a checked upload, in the table's column order."""
    return checked.where(F.col("reason").isNull()).select(*TABLES[table].fieldNames())


# DuckDB text of the same checks, used by the test suite as an independent
# statement of which lines are accepted. ``{line}`` is the raw line text.

_DUCK_KIND = {
    "bigint": "regexp_full_match({v}, '[+-]?[0-9]+') AND try_cast({v} AS BIGINT) IS NOT NULL",
    "int": "regexp_full_match({v}, '[+-]?[0-9]+') AND try_cast({v} AS INTEGER) IS NOT NULL",
    "tinyint": "regexp_full_match({v}, '[+-]?[0-9]+') AND try_cast({v} AS TINYINT) IS NOT NULL",
    "date": "regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({v}, '%Y-%m-%d') IS NOT NULL",
    "text": "length({v}) <= " + str(MAX_TEXT_LENGTH),
}
_DUCK_TYPE = {"bigint": "BIGINT", "int": "INTEGER", "tinyint": "TINYINT", "date": "DATE", "text": "VARCHAR"}


def duckdb_fields(table: str, line: str = "line") -> tuple[str, str, list[str]]:
    """DuckDB expressions for one table's upload lines.

    Returns (field list expression, acceptance condition, typed column
    expressions) over the raw line column ``line``.
    """
    clean = f"(CASE WHEN suffix({line}, chr(13)) THEN left({line}, length({line}) - 1) ELSE {line} END)"
    parts = f"string_split({clean}, ',')"
    schema = TABLES[table]
    conds = [f"len({parts}) = {len(schema.fields)}"]
    typed = []
    for i, field in enumerate(schema.fields, start=1):
        kind = _KIND_OF_TYPE[field.dataType]
        raw = f"{parts}[{i}]"
        v = f"(CASE WHEN {raw} IN ('', '\\N', '0000-00-00') THEN NULL ELSE {raw} END)"
        conds.append(f"({v} IS NULL OR (" + _DUCK_KIND[kind].format(v=v) + "))")
        if kind == "date":
            typed.append(f"CAST(try_strptime({v}, '%Y-%m-%d') AS DATE) AS {field.name}")
        else:
            typed.append(f"try_cast({v} AS {_DUCK_TYPE[kind]}) AS {field.name}")
    return parts, " AND ".join(conds), typed
