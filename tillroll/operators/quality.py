"""Data-quality checks on the warehouse and on uploaded files.

The fact table is checked against the dimensions at the key level: lines are
first reduced to one row per key with its line count, and only those rows
meet the dimension keys. Orphan keys are few, so the line-level pass that
lists orphan lines joins against a small, counted key set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators import performance, reports, segments, trends
from tillroll.sources.uploads import check_all_upload_lines, duckdb_fields, target_of


def _check_rows(frame: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """One (check, value) row per named aggregate over ``frame``."""
    totals = frame.agg(*[agg.alias(f"_{i}") for i, (_, agg) in enumerate(checks)])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(f"_{i}").cast("bigint").alias("value"))
        for i, (name, _) in enumerate(checks)
    ])))


def orphan_keys(sales: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Non-NULL fact keys found on no dimension row, with their line counts (``lines``)."""
    per_key = sales.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
    dim_keys = dim.where(F.col(key).isNotNull()).select(key).distinct()
    return per_key.join(dim_keys, key, "left_anti")


def counted_rows(table: DataFrame, count: str) -> DataFrame:
    """Each distinct row of ``table`` and, as the column ``count``, how often it occurs; NULLs are equal.

    Rows are first told apart by a hash of 8 bytes, so that tasks need not hold whole rows. Only
    rows that share their hash with another are compared in full.
    """
    code = F.xxhash64(*table.columns)
    shared = table.groupBy(code.alias("_code")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_code")
    alone = table.join(shared, code == F.col("_code"), "left_anti").withColumn(count, F.lit(1).cast("long"))
    others = table.join(shared, code == F.col("_code"), "left_semi")
    return alone.unionByName(others.groupBy(*table.columns).agg(F.count(F.lit(1)).alias(count)))


def sales_quality_profile(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Counts of suspicious order lines and repeated dimension keys.

    Output: ``check``, ``value`` for lines, undated_lines,
    zero_quantity_lines, null_quantity_lines, null_customer_lines,
    orphan_customer_lines, null_product_lines, orphan_product_lines,
    repeated_lines (rows minus distinct rows), repeated_customer_keys,
    repeated_product_keys and total_sales (0 when there are no lines).

    Distinct lines are counted once (the repeat count needs it), and every line check is a count over those distinct rows weighted by how
    often each occurs.
    """
    rows = counted_rows(sales, "n")
    n = F.col("n")

    def lines_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0))

    line_checks = _check_rows(rows, [
        ("lines", F.coalesce(F.sum(n), F.lit(0))),
        ("undated_lines", lines_where(F.col("order_date").isNull())),
        ("zero_quantity_lines", lines_where(F.col("quantity") == 0)),
        ("null_quantity_lines", lines_where(F.col("quantity").isNull())),
        ("null_customer_lines", lines_where(F.col("customer_key").isNull())),
        ("null_product_lines", lines_where(F.col("product_key").isNull())),
        ("total_sales", F.coalesce(F.sum(F.col("sales_amount") * n), F.lit(0))),
        ("repeated_lines", F.coalesce(F.sum(n - 1), F.lit(0))),
    ])
    parts = [line_checks]
    # Orphan lines come from per-key line counts, folded map-side: a much
    # smaller shuffle than the whole-row grouping above.
    for name, dim, key in (("orphan_customer_lines", customers, "customer_key"),
                           ("orphan_product_lines", products, "product_key")):
        parts.append(_check_rows(orphan_keys(sales, dim, key), [(name, F.coalesce(F.sum("lines"), F.lit(0)))]))
    for name, dim, key in (("repeated_customer_keys", customers, "customer_key"),
                           ("repeated_product_keys", products, "product_key")):
        per_key = dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(_check_rows(per_key, [(name, F.count_if(F.col("n") > 1))]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def orphan_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose product or customer key is on no dimension row.

    NULL keys are not orphans. Output: the nine fact columns and
    ``missing`` ('product', 'customer' or 'both'); repeated lines each time.
    """
    known_products = products.select("product_key").distinct()
    known_customers = customers.select("customer_key").distinct()
    flagged = _flag_unknown(_flag_unknown(sales, known_products, "product_key", "_p"), known_customers, "customer_key", "_c")
    p, c = F.col("_p"), F.col("_c")
    missing = F.when(p & c, "both").when(p, "product").when(c, "customer")
    return flagged.where(p | c).select(*sales.columns, missing.alias("missing"))


def _flag_unknown(lines: DataFrame, known: DataFrame, key: str, flag: str) -> DataFrame:
    """``lines`` with ``flag`` true where ``key`` is given but not in ``known``."""
    marked = known.select(F.col(key).alias("_key"), F.lit(True).alias("_known"))
    joined = lines.join(marked, F.col(key) == F.col("_key"), "left")
    return joined.select(*lines.columns, (F.col(key).isNotNull() & F.col("_known").isNull()).alias(flag))


def duplicate_dimension_keys(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Dimension keys on two or more rows, which multiply order lines in joins.

    Output: ``dimension`` ('customers' or 'products'), ``key``, ``row_count``
    and ``distinct_rows`` (rows equal in every column, NULLs equal, count
    once; 1 means pure repeats).
    """
    def repeated(dim: DataFrame, key: str, label: str) -> DataFrame:
        whole_rows = dim.where(F.col(key).isNotNull()).groupBy(*dim.columns).agg(F.count(F.lit(1)).alias("n"))
        return (
            whole_rows.groupBy(key)
            .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("row_count") >= 2)
            .select(F.lit(label).alias("dimension"), F.col(key).alias("key"), "row_count", "distinct_rows")
        )

    return repeated(customers, "customer_key", "customers").unionByName(
        repeated(products, "product_key", "products"))


def upload_rejects(lines: DataFrame) -> DataFrame:
    """Every uploaded data line the CSV loads reject, with file, line number and reason.

    Output: ``file_name``, ``line_no``, ``line`` (raw text, CR included),
    ``reason``.
    """
    return check_all_upload_lines(lines.where(F.col("line_no") > 1)).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")


def upload_rejects_by_reason(lines: DataFrame) -> DataFrame:
    """Rejected lines per file and kind of fault: ``file_name``, ``reason``, ``rejected_lines``.

    ``reason`` is 'blank line', 'field count', or the kind of the leftmost
    invalid field: 'integer', 'date' or 'text length'; 'file name' for files
    that match no warehouse table.
    """
    why = F.col("reason")
    kind = (
        F.when(F.col("line").rlike(r"^\s*$"), "blank line")
        .when(why.startswith("expected "), "field count")
        .when(why.contains(": not a whole number"), "integer")
        .when(why.contains(": not a calendar date"), "date")
        .when(why.contains(": longer than"), "text length")
        .otherwise("file name")
    )
    return upload_rejects(lines).groupBy("file_name", kind.alias("reason")).agg(
        F.count(F.lit(1)).alias("rejected_lines"))


def upload_file_summary(lines: DataFrame) -> DataFrame:
    """Per uploaded file: target table, data, accepted and rejected lines,
    whether line 1 ends with a CR, and whether the file holds only a header."""
    is_data = F.col("line_no") > 1
    per_file = check_all_upload_lines(lines).groupBy("file_name").agg(
        F.count_if(is_data).alias("data"),
        F.count_if(is_data & F.col("reason").isNotNull()).alias("bad"),
        F.coalesce(F.bool_or((F.col("line_no") == 1) & F.col("line").endswith("\r")), F.lit(False)).alias("crlf"),
    )
    return per_file.select(
        "file_name",
        target_of(F.col("file_name")).alias("target"),
        F.col("data").alias("data_lines"),
        (F.col("data") - F.col("bad")).alias("accepted_lines"),
        F.col("bad").alias("rejected_lines"),
        "crlf",
        (F.col("data") == 0).alias("header_only"),
    )


def sales_reconciliation(
    sales: DataFrame, customers: DataFrame, products: DataFrame, as_of=None
) -> DataFrame:
    """Check that the analyses add up to the warehouse totals.

    D is the total sales of dated lines and A of all lines. One row per
    check: ``check``, ``actual`` (the analysis column summed, NULLs
    skipped), ``expected`` and ``ok`` (equal; false when either is NULL).
    Repeated dimension keys multiply lines in some analyses, so a failed
    check can be a correct finding about the data.
    """
    seg = segments.customer_segments(sales, customers)
    checks = [
        ("monthly_sales", trends.monthly_sales(sales), "total_sales", "dated"),
        ("yearly_cumulative_sales", trends.yearly_cumulative_sales(sales), "total_sales", "dated"),
        ("product_sales_vs_average", performance.product_sales_vs_average(sales, products),
         "current_sales", "dated"),
        ("report_customers", reports.report_customers(sales, customers, as_of, counts=False), "total_sales", "dated"),
        ("report_products", reports.report_products(sales, products, as_of, counts=False), "total_sales", "dated"),
        ("category_contribution", performance.category_contribution(sales, products), "total_sales", "all"),
        ("customer_segments", seg, "total_spending", "all"),
        ("customer_segment_counts", segments.customer_segment_counts(sales, customers),
         "total_customers", "segment_keys"),
    ]
    actual = None
    for name, frame, column, kind in checks:
        row = frame.agg(F.sum(column).cast("bigint").alias("actual")).select(
            F.lit(name).alias("check"), F.lit(kind).alias("kind"), "actual")
        actual = row if actual is None else actual.unionByName(row)
    totals = sales.agg(
        F.sum(F.when(F.col("order_date").isNotNull(), F.col("sales_amount"))).alias("dated"),
        F.sum("sales_amount").alias("all"),
    ).select(F.inline(F.array(
        F.struct(F.lit("dated").alias("kind"), F.col("dated").cast("bigint").alias("expected")),
        F.struct(F.lit("all").alias("kind"), F.col("all").cast("bigint").alias("expected")),
    )))
    keys = seg.agg(F.count("customer_key").alias("expected")).select(
        F.lit("segment_keys").alias("kind"), "expected")
    expected = totals.unionByName(keys)
    return actual.join(expected, "kind", "left").select(
        "check", "actual", "expected",
        F.coalesce(F.col("actual") == F.col("expected"), F.lit(False)).alias("ok"),
    )


def _upload_summary_sql() -> str:
    tables = ("dim_customers", "dim_products", "fact_sales")
    target = "CASE " + " ".join(f"WHEN starts_with(file_name, '{t}') THEN '{t}'" for t in tables) + " END"
    valid = "CASE " + " ".join(
        f"WHEN starts_with(file_name, '{t}') THEN ({duckdb_fields(t)[1]})" for t in tables) + " ELSE false END"
    return f"""
WITH l AS (SELECT file_name, line_no, line, {valid} AS ok FROM upload_lines)
SELECT file_name, {target} AS target,
       count(*) FILTER (WHERE line_no > 1) AS data_lines,
       count(*) FILTER (WHERE line_no > 1 AND ok) AS accepted_lines,
       count(*) FILTER (WHERE line_no > 1 AND NOT ok) AS rejected_lines,
       coalesce(bool_or(line_no = 1 AND suffix(line, chr(13))), false) AS crlf,
       count(*) FILTER (WHERE line_no > 1) = 0 AS header_only
FROM l GROUP BY file_name
"""


# DuckDB statement stating what upload_file_summary returns.
UPLOAD_FILE_SUMMARY_SQL = _upload_summary_sql()


# DuckDB statements stating what the warehouse checks return.

ORPHAN_SALES_SQL = """
WITH f AS (
  SELECT *,
         product_key IS NOT NULL
           AND product_key NOT IN (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL) AS p,
         customer_key IS NOT NULL
           AND customer_key NOT IN (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL) AS c
  FROM fact_sales
)
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date,
       sales_amount, quantity, price,
       CASE WHEN p AND c THEN 'both' WHEN p THEN 'product' ELSE 'customer' END AS missing
FROM f WHERE p OR c
"""

SALES_QUALITY_PROFILE_SQL = """
WITH f AS (SELECT * FROM fact_sales),
orphan_c AS (
  SELECT count(*) AS n FROM f WHERE customer_key IS NOT NULL
    AND customer_key NOT IN (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL)),
orphan_p AS (
  SELECT count(*) AS n FROM f WHERE product_key IS NOT NULL
    AND product_key NOT IN (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL)),
rep_c AS (SELECT count(*) AS n FROM (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL
                                      GROUP BY 1 HAVING count(*) > 1)),
rep_p AS (SELECT count(*) AS n FROM (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL
                                      GROUP BY 1 HAVING count(*) > 1))
SELECT 'lines' AS "check", CAST(count(*) AS BIGINT) AS value FROM f
UNION ALL SELECT 'undated_lines', count(*) FILTER (WHERE order_date IS NULL) FROM f
UNION ALL SELECT 'zero_quantity_lines', count(*) FILTER (WHERE quantity = 0) FROM f
UNION ALL SELECT 'null_quantity_lines', count(*) FILTER (WHERE quantity IS NULL) FROM f
UNION ALL SELECT 'null_customer_lines', count(*) FILTER (WHERE customer_key IS NULL) FROM f
UNION ALL SELECT 'null_product_lines', count(*) FILTER (WHERE product_key IS NULL) FROM f
UNION ALL SELECT 'total_sales', CAST(coalesce(sum(sales_amount), 0) AS BIGINT) FROM f
UNION ALL SELECT 'orphan_customer_lines', n FROM orphan_c
UNION ALL SELECT 'orphan_product_lines', n FROM orphan_p
UNION ALL SELECT 'repeated_lines', (SELECT count(*) FROM f) - (SELECT count(*) FROM (SELECT DISTINCT * FROM f))
UNION ALL SELECT 'repeated_customer_keys', n FROM rep_c
UNION ALL SELECT 'repeated_product_keys', n FROM rep_p
"""

DUPLICATE_DIMENSION_KEYS_SQL = """
SELECT 'customers' AS dimension, customer_key AS "key", count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_customers d WHERE d.customer_key = c.customer_key))
         AS distinct_rows
FROM dim_customers c WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) >= 2
UNION ALL
SELECT 'products', product_key, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_products d WHERE d.product_key = p.product_key))
FROM dim_products p WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) >= 2
"""
