"""Tables behind the sales dashboard: KPI tiles, monthly trend, extremes,
subcategory comparison and weekly performance.

CY is the chosen calendar year and PY the year before. Only dated lines take
part. A year (or month, or week) filter is written as a date range so it
reaches the Parquet scan. Values are compared and combined as exact whole
numbers or decimals and rounded half away from zero to 2 decimals only on
output, as doubles. A period without lines is NULL; so are changes and
directions that involve it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import in_years, sunday_week
from tillroll.functions.numbers import RATIO, ratio, round_ratio, to_double_2, whole
from tillroll.functions.rules import direction, versus_average
from tillroll.operators.performance import attach_attributes
from tillroll.operators.trends import dated
from tillroll.sources.schemas import ORDER_MONTH

METRICS = ("sales", "quantity", "aov")


def latest_year(sales: DataFrame) -> int | None:
    """Calendar year of the latest order date, or None without dated lines.

    Resolved with one small aggregate so that the year filter of the main
    query is a literal that prunes Parquet row groups.
    """
    row = sales.select(F.max("order_date").alias("d")).first()
    return row["d"].year if row is not None and row["d"] is not None else None


def _lines_where(sales: DataFrame, holds: Callable[[Column], Column]) -> DataFrame:
    """Lines whose order date lies in a range of whole months.

    Where lines are stored by month, their months must lie in it too, so that Spark opens no others.
    """
    lines = sales.where(holds(F.col("order_date")))
    return lines.where(holds(F.col(ORDER_MONTH))) if ORDER_MONTH in sales.columns else lines


def _lines_of(sales: DataFrame, year: int | None, years_back: int) -> DataFrame:
    if year is None:
        return sales.where(F.lit(False))
    return _lines_where(sales, lambda day: in_years(day, year, years_back))


def _period_totals() -> list[Column]:
    """Sales, units and distinct non-NULL orders of a group of lines."""
    return [
        F.sum("sales_amount").alias("s"),
        F.sum("quantity").alias("q"),
        F.count_distinct("order_number").alias("o"),
    ]


def _metric_fractions(s: Column, q: Column, o: Column) -> list[tuple[str, Column, Column]]:
    """Each metric as numerator and denominator: sales/1, units/1, sales/orders."""
    one = F.lit(1)
    return [("sales", s, F.when(s.isNotNull(), one)), ("quantity", q, F.when(q.isNotNull(), one)), ("aov", s, o)]


def _kpi_values(n1: Column, d1: Column, n2: Column, d2: Column) -> list[Column]:
    """CY value, PY value, percent change and direction from two fractions.

    ``(n1/d1 - n2/d2) / (n2/d2) = (n1*d2 - n2*d1) / (d1*n2)``: computed on
    whole numbers, then rounded once. Denominators are counts, never negative.
    """
    n1, d1, n2, d2 = whole(n1), whole(d1), whole(n2), whole(d2)
    cy_defined = n1.isNotNull() & (d1 > 0)
    py_defined = n2.isNotNull() & (d2 > 0)
    both = cy_defined & py_defined
    diff = n1 * d2 - n2 * d1
    return [
        F.when(cy_defined, to_double_2(round_ratio(n1, d1, 2))).alias("cy_value"),
        F.when(py_defined, to_double_2(round_ratio(n2, d2, 2))).alias("py_value"),
        F.when(both & (n2 != 0), to_double_2(round_ratio(diff * 100, d1 * n2, 2))).alias("pct_change"),
        F.when(both, direction(diff)).alias("direction"),
    ]


def _kpi_rows(wide: DataFrame, keep: list[str]) -> DataFrame:
    """Unpivot per-period totals (s1, q1, o1 for CY; s2, q2, o2 for PY) into metric rows."""
    cy = _metric_fractions(F.col("s1"), F.col("q1"), F.col("o1"))
    py = _metric_fractions(F.col("s2"), F.col("q2"), F.col("o2"))
    entries = [
        F.struct(
            F.lit(name).alias("metric"),
            whole(n1).alias("n1"), whole(d1).alias("d1"), whole(n2).alias("n2"), whole(d2).alias("d2"),
        )
        for (name, n1, d1), (_, n2, d2) in zip(cy, py)
    ]
    long = wide.select(*keep, F.inline(F.array(*entries)))
    return long.select(*keep, "metric", *_kpi_values(F.col("n1"), F.col("d1"), F.col("n2"), F.col("d2")))


def kpi_overview(sales: DataFrame, year: int | None = None) -> DataFrame:
    """Total sales, total quantity and average order value, CY against PY.

    ``year=None`` takes the latest year in the data. Output: ``metric``
    ('sales', 'quantity', 'aov'), ``cy_value``, ``py_value``, ``pct_change``,
    ``direction`` ('Up', 'Down', 'Flat').
    """
    if year is None:
        # Found when the query runs, and then pushed to the scan as a given year would be.
        newest = sales.agg(F.max("order_date").alias("day"))
        first = newest.select(F.add_months(F.trunc("day", "year"), -12)).scalar()
        lines = _lines_where(sales, lambda day: day >= first)
    else:
        lines = _lines_of(sales, year, 1)
    per_year = lines.groupBy(F.year("order_date").alias("y")).agg(*_period_totals())
    # At most two rows; the global aggregate always yields one row.
    if year is None:
        cy = {c: F.max_by(c, "y") for c in ("s", "q", "o")}
        py = {c: F.when(F.count(F.lit(1)) == 2, F.min_by(c, "y")) for c in ("s", "q", "o")}
    else:
        cy, py = ({c: F.max(F.when(F.col("y") == y, F.col(c))) for c in ("s", "q", "o")} for y in (year, year - 1))
    wide = per_year.agg(*[v.alias(f"{c}1") for c, v in cy.items()], *[v.alias(f"{c}2") for c, v in py.items()])
    return _kpi_rows(wide, [])


def kpi_overview_latest_year(sales: DataFrame) -> DataFrame:
    """KPI tiles for the latest year present in the data against the year before."""
    return kpi_overview(sales, None)


def kpi_overview_all_years(sales: DataFrame) -> DataFrame:
    """KPI tiles for every year with dated lines, each against its calendar year before.

    Output: ``year``, ``metric``, ``cy_value``, ``py_value``, ``pct_change``,
    ``direction``.
    """
    per_year = dated(sales).groupBy(F.year("order_date").alias("year")).agg(*_period_totals())
    # One row per year: the ordered window runs over a handful of rows.
    ordered = Window.orderBy("year")
    prev_is_calendar = F.lag("year").over(ordered) == F.col("year") - 1
    wide = per_year.select(
        "year",
        F.col("s").alias("s1"), F.col("q").alias("q1"), F.col("o").alias("o1"),
        *[F.when(prev_is_calendar, F.lag(c).over(ordered)).alias(f"{c}2") for c in ("s", "q", "o")],
    )
    return _kpi_rows(wide, ["year"])


def kpi_extreme_months(sales: DataFrame, year: int | None = None) -> DataFrame:
    """The year's highest and lowest months for sales, quantity and average order value.

    Output: ``metric``, ``extreme`` ('Highest', 'Lowest'), ``month`` (1-12),
    ``value``. Every tied month is listed; NULL values take no part.
    """
    if year is None:
        year = latest_year(sales)
    monthly = _lines_of(sales, year, 0).groupBy(F.month("order_date").alias("month")).agg(*_period_totals())
    s, q, o = F.col("s"), F.col("q"), F.col("o")
    values = F.array(
        F.struct(F.lit("sales").alias("metric"), s.cast(RATIO).alias("value")),
        F.struct(F.lit("quantity").alias("metric"), q.cast(RATIO).alias("value")),
        F.struct(F.lit("aov").alias("metric"), ratio(s, o).alias("value")),
    )
    long = monthly.select("month", F.inline(values)).where(F.col("value").isNotNull())
    per_metric = Window.partitionBy("metric")
    marked = long.select(
        "metric", "month", "value",
        F.max("value").over(per_metric).alias("hi"),
        F.min("value").over(per_metric).alias("lo"),
    )
    extremes = marked.select(
        "metric", "month", "value",
        F.inline(F.array(
            F.struct(F.lit("Highest").alias("extreme"), (F.col("value") == F.col("hi")).alias("hit")),
            F.struct(F.lit("Lowest").alias("extreme"), (F.col("value") == F.col("lo")).alias("hit")),
        )),
    ).where("hit")
    return extremes.select(
        "metric", "extreme", F.col("month").cast("int").alias("month"), to_double_2(F.col("value")).alias("value")
    )


def monthly_trend(sales: DataFrame, year: int | None = None) -> DataFrame:
    """Monthly sales of CY beside PY, with change and highest/lowest CY month flags.

    Output: ``month`` (1-12, months with a line in either year), ``cy_sales``,
    ``py_sales``, ``pct_change``, ``is_highest``, ``is_lowest``.
    """
    if year is None:
        year = latest_year(sales)
    lines = _lines_of(sales, year, 1)
    is_cy = F.year("order_date") == F.lit(year)
    by_month = lines.groupBy(F.month("order_date").alias("month")).agg(
        F.sum(F.when(is_cy, F.col("sales_amount"))).alias("cy_sales"),
        F.sum(F.when(~is_cy, F.col("sales_amount"))).alias("py_sales"),
    )
    # At most twelve rows.
    every_month = Window.partitionBy()
    cy = F.col("cy_sales")
    return by_month.select(
        F.col("month").cast("int").alias("month"),
        "cy_sales",
        "py_sales",
        to_double_2(round_ratio((cy - F.col("py_sales")) * 100, F.col("py_sales"), 2)).alias("pct_change"),
        F.coalesce(cy == F.max(cy).over(every_month), F.lit(False)).alias("is_highest"),
        F.coalesce(cy == F.min(cy).over(every_month), F.lit(False)).alias("is_lowest"),
    )


def subcategory_comparison(sales: DataFrame, products: DataFrame, year: int | None = None) -> DataFrame:
    """CY and PY sales and quantity per product subcategory (NULL is one group).

    Lines are summed per product key before the join to the product
    dimension; a key on several product rows counts once per row.
    """
    if year is None:
        year = latest_year(sales)
    lines = _lines_of(sales, year, 1)
    is_cy = F.year("order_date") == F.lit(year)
    per_key = lines.groupBy("product_key").agg(
        F.sum(F.when(is_cy, F.col("sales_amount"))).alias("cy_s"),
        F.sum(F.when(~is_cy, F.col("sales_amount"))).alias("py_s"),
        F.sum(F.when(is_cy, F.col("quantity"))).alias("cy_q"),
        F.sum(F.when(~is_cy, F.col("quantity"))).alias("py_q"),
    )
    joined = attach_attributes(per_key, products, "product_key", "subcategory")
    c = F.col("copies")
    return joined.groupBy("subcategory").agg(
        F.sum(F.col("cy_s") * c).alias("cy_sales"),
        F.sum(F.col("py_s") * c).alias("py_sales"),
        F.sum(F.col("cy_q") * c).alias("cy_quantity"),
        F.sum(F.col("py_q") * c).alias("py_quantity"),
    )


def weekly_performance(sales: DataFrame, year: int | None = None) -> DataFrame:
    """Weekly sales and average order value of CY against their weekly means.

    Weeks start on Sunday and week 1 holds 1 January. Output: ``week``,
    ``total_sales``, ``aov``, ``avg_weekly_sales``, ``avg_weekly_aov`` (plain
    means over the weeks, NULLs skipped), ``sales_vs_avg``, ``aov_vs_avg``.
    """
    if year is None:
        year = latest_year(sales)
    weekly = (
        _lines_of(sales, year, 0)
        .groupBy(sunday_week(F.col("order_date")).alias("week"))
        .agg(*_period_totals())
        .withColumn("aov", ratio(F.col("s"), F.col("o")))
    )
    # At most 54 rows.
    every_week = Window.partitionBy()
    avg_sales = ratio(F.sum("s").over(every_week), F.count("s").over(every_week))
    avg_aov = ratio(F.sum("aov").over(every_week), F.count("aov").over(every_week))
    with_means = weekly.select("week", "s", "aov", avg_sales.alias("avg_s"), avg_aov.alias("avg_aov"))
    return with_means.select(
        "week",
        F.col("s").alias("total_sales"),
        to_double_2(F.col("aov")).alias("aov"),
        to_double_2(F.col("avg_s")).alias("avg_weekly_sales"),
        to_double_2(F.col("avg_aov")).alias("avg_weekly_aov"),
        versus_average(F.col("s") - F.col("avg_s")).alias("sales_vs_avg"),
        versus_average(F.col("aov") - F.col("avg_aov")).alias("aov_vs_avg"),
    )


# DuckDB statements stating what the dashboard tables return; ``{year}`` is the CY.

def _r2(n: str, d: str) -> str:
    """n / d rounded half away from zero to 2 decimals, as a double (NULL for d = 0)."""
    return (f"(CASE WHEN ({d}) <> 0 THEN sign({n}) * sign({d}) * "
            f"((2 * abs(({n})::HUGEINT) * 100 + abs(({d})::HUGEINT)) // (2 * abs(({d})::HUGEINT))) / 100.0 END)")


_KPI_SELECT = """
  SELECT {keep} metric,
         CASE WHEN n1 IS NOT NULL AND d1 > 0 THEN """ + _r2("n1", "d1") + """ END AS cy_value,
         CASE WHEN n2 IS NOT NULL AND d2 > 0 THEN """ + _r2("n2", "d2") + """ END AS py_value,
         CASE WHEN n1 IS NOT NULL AND d1 > 0 AND n2 IS NOT NULL AND d2 > 0 AND n2 <> 0
              THEN """ + _r2("(n1 * d2 - n2 * d1) * 100", "d1 * n2") + """ END AS pct_change,
         CASE WHEN n1 IS NOT NULL AND d1 > 0 AND n2 IS NOT NULL AND d2 > 0 THEN
              CASE WHEN n1 * d2 - n2 * d1 > 0 THEN 'Up' WHEN n1 * d2 - n2 * d1 < 0 THEN 'Down' ELSE 'Flat' END
         END AS direction
  FROM ({unpivot})
"""

_UNPIVOT = """
  SELECT {keep} 'sales' AS metric, s1::HUGEINT AS n1, CASE WHEN s1 IS NOT NULL THEN 1 END::HUGEINT AS d1,
         s2::HUGEINT AS n2, CASE WHEN s2 IS NOT NULL THEN 1 END::HUGEINT AS d2 FROM w
  UNION ALL
  SELECT {keep} 'quantity', q1, CASE WHEN q1 IS NOT NULL THEN 1 END, q2, CASE WHEN q2 IS NOT NULL THEN 1 END FROM w
  UNION ALL
  SELECT {keep} 'aov', s1, o1, s2, o2 FROM w
"""


def _kpi_sql(wide: str, keep: str = "") -> str:
    return ("WITH w AS (" + wide + ")" + _KPI_SELECT.replace("{unpivot}", _UNPIVOT).replace("{keep}", keep))


KPI_OVERVIEW_SQL = _kpi_sql("""
  WITH y AS (
    SELECT year(order_date) AS y, sum(sales_amount) AS s, sum(quantity) AS q,
           count(DISTINCT order_number) AS o
    FROM fact_sales WHERE year(order_date) IN ({year}, {year} - 1) GROUP BY 1
  )
  SELECT max(s) FILTER (WHERE y = {year}) AS s1, max(q) FILTER (WHERE y = {year}) AS q1,
         max(o) FILTER (WHERE y = {year}) AS o1,
         max(s) FILTER (WHERE y = {year} - 1) AS s2, max(q) FILTER (WHERE y = {year} - 1) AS q2,
         max(o) FILTER (WHERE y = {year} - 1) AS o2
  FROM y
""")

KPI_OVERVIEW_LATEST_YEAR_SQL = KPI_OVERVIEW_SQL.replace(
    "{year}", "(SELECT max(year(order_date)) FROM fact_sales)")

KPI_OVERVIEW_ALL_YEARS_SQL = _kpi_sql("""
  WITH y AS (
    SELECT year(order_date) AS year, sum(sales_amount) AS s, sum(quantity) AS q,
           count(DISTINCT order_number) AS o
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
  )
  SELECT a.year, a.s AS s1, a.q AS q1, a.o AS o1, b.s AS s2, b.q AS q2, b.o AS o2
  FROM y a LEFT JOIN y b ON b.year = a.year - 1
""", keep="CAST(year AS INTEGER) AS year,")

KPI_EXTREME_MONTHS_SQL = """
WITH m AS (
  SELECT month(order_date) AS month, sum(sales_amount)::HUGEINT AS s, sum(quantity)::HUGEINT AS q,
         count(DISTINCT order_number)::HUGEINT AS o
  FROM fact_sales WHERE year(order_date) = {year} GROUP BY 1
), v AS (
  SELECT month, 'sales' AS metric, s AS n, 1::HUGEINT AS d FROM m WHERE s IS NOT NULL
  UNION ALL SELECT month, 'quantity', q, 1 FROM m WHERE q IS NOT NULL
  UNION ALL SELECT month, 'aov', s, o FROM m WHERE s IS NOT NULL AND o > 0
), best AS (
  SELECT a.metric, a.month, a.n, a.d,
         NOT EXISTS (SELECT 1 FROM v b WHERE b.metric = a.metric AND b.n * a.d > a.n * b.d) AS is_hi,
         NOT EXISTS (SELECT 1 FROM v b WHERE b.metric = a.metric AND b.n * a.d < a.n * b.d) AS is_lo
  FROM v a
)
SELECT metric, 'Highest' AS extreme, CAST(month AS INTEGER) AS month, """ + _r2("n", "d") + """ AS value
FROM best WHERE is_hi
UNION ALL
SELECT metric, 'Lowest', CAST(month AS INTEGER), """ + _r2("n", "d") + """ FROM best WHERE is_lo
"""

MONTHLY_TREND_SQL = """
WITH m AS (
  SELECT month(order_date) AS month,
         sum(sales_amount) FILTER (WHERE year(order_date) = {year}) AS cy_sales,
         sum(sales_amount) FILTER (WHERE year(order_date) = {year} - 1) AS py_sales
  FROM fact_sales WHERE year(order_date) IN ({year}, {year} - 1) GROUP BY 1
)
SELECT CAST(month AS INTEGER) AS month, CAST(cy_sales AS BIGINT) AS cy_sales,
       CAST(py_sales AS BIGINT) AS py_sales,
       """ + _r2("(cy_sales - py_sales) * 100", "py_sales") + """ AS pct_change,
       coalesce(cy_sales = max(cy_sales) OVER (), false) AS is_highest,
       coalesce(cy_sales = min(cy_sales) OVER (), false) AS is_lowest
FROM m
"""

SUBCATEGORY_COMPARISON_SQL = """
SELECT p.subcategory,
       CAST(sum(f.sales_amount) FILTER (WHERE year(f.order_date) = {year}) AS BIGINT) AS cy_sales,
       CAST(sum(f.sales_amount) FILTER (WHERE year(f.order_date) = {year} - 1) AS BIGINT) AS py_sales,
       CAST(sum(f.quantity) FILTER (WHERE year(f.order_date) = {year}) AS BIGINT) AS cy_quantity,
       CAST(sum(f.quantity) FILTER (WHERE year(f.order_date) = {year} - 1) AS BIGINT) AS py_quantity
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
WHERE year(f.order_date) IN ({year}, {year} - 1)
GROUP BY 1
"""

WEEKLY_PERFORMANCE_SQL = """
WITH l AS (
  SELECT *, CAST(floor((dayofyear(order_date) + dayofweek(date_trunc('year', order_date)) + 1 - 2) / 7) + 1
                 AS INTEGER) AS week
  FROM fact_sales WHERE year(order_date) = {year}
), w AS (
  SELECT week, sum(sales_amount) AS s, count(DISTINCT order_number) AS o FROM l GROUP BY 1
), a AS (
  SELECT *, CASE WHEN o > 0 THEN s::DECIMAL(38, 18) / o END AS aov FROM w
), m AS (
  SELECT *, avg(s::DECIMAL(38, 18)) OVER () AS avg_s, avg(aov) OVER () AS avg_aov FROM a
)
SELECT week, CAST(s AS BIGINT) AS total_sales, round(aov, 2)::DOUBLE AS aov,
       round(avg_s, 2)::DOUBLE AS avg_weekly_sales, round(avg_aov, 2)::DOUBLE AS avg_weekly_aov,
       CASE WHEN s - avg_s > 0 THEN 'Above Avg' WHEN s - avg_s < 0 THEN 'Below Avg' ELSE 'Avg' END
         AS sales_vs_avg,
       CASE WHEN aov - avg_aov > 0 THEN 'Above Avg' WHEN aov - avg_aov < 0 THEN 'Below Avg' ELSE 'Avg' END
         AS aov_vs_avg
FROM m
"""
