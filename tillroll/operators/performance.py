"""Product performance: yearly sales per product name and category shares.

Order lines are summed per product key first and only then joined to the
product dimension, so the join sees one row per key (and year) instead of
one per order line. A line matches every dimension row with its key; the
per-key sums are multiplied by the number of such rows, which gives the same
result as joining line by line. Unmatched keys, and NULL keys, fall into the
NULL-attribute group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import percent_label, round_ratio
from tillroll.functions.rules import versus_average, versus_previous
from tillroll.operators.joins import key_multiplicity
from tillroll.operators.trends import dated


def attach_attributes(per_key: DataFrame, dim: DataFrame, key: str, *attrs: str) -> DataFrame:
    """Join per-key fact aggregates to the dimension's attributes.

    Adds ``attrs`` (NULL when the key matches no dimension row) and
    ``copies`` (how many dimension rows carry that key and those attributes;
    1 for unmatched keys). A key with several distinct attribute values
    yields one row per value, as a line-level join would.
    """
    attributes = key_multiplicity(dim, key, *attrs).withColumnRenamed(key, "_dim_key")
    joined = per_key.join(attributes, per_key[key] == F.col("_dim_key"), "left")
    return joined.withColumn("copies", F.coalesce(F.col("copies"), F.lit(1))).drop("_dim_key")


def yearly_product_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales of dated lines per (order_year, product_name); NULL names form one group."""
    per_key = (
        dated(sales)
        .groupBy("product_key", F.year("order_date").alias("order_year"))
        .agg(F.sum("sales_amount").alias("key_sales"))
    )
    joined = attach_attributes(per_key, products, "product_key", "product_name")
    return joined.groupBy("order_year", "product_name").agg(
        F.sum(F.col("key_sales") * F.col("copies")).alias("current_sales")
    )


def _with_average(yearly: DataFrame) -> DataFrame:
    by_name = Window.partitionBy("product_name")
    avg_sales = round_ratio(
        F.sum("current_sales").over(by_name), F.count("current_sales").over(by_name), 0
    ).cast("bigint")
    return yearly.withColumn("avg_sales", avg_sales).withColumn(
        "difference_in_avg", F.col("current_sales") - F.col("avg_sales")
    ).withColumn("avg_change", versus_average(F.col("difference_in_avg")))


_FIRST_SIX = ["order_year", "product_name", "current_sales", "avg_sales", "difference_in_avg", "avg_change"]


def product_sales_vs_average(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each product name's yearly sales against that name's average yearly sales.

    ``avg_sales`` is the mean over the name's years, rounded half away from
    zero; the difference and its label use the rounded mean. Names compare
    exactly. Sorted by name (NULL first), then year.
    """
    return (
        _with_average(yearly_product_sales(sales, products))
        .select(*_FIRST_SIX)
        .orderBy(F.col("product_name").asc_nulls_first(), "order_year")
    )


def product_sales_yoy(sales: DataFrame, products: DataFrame) -> DataFrame:
    """:func:`product_sales_vs_average` plus the change from the name's previous
    year with sales (not necessarily the calendar year before)."""
    previous = F.lag("current_sales").over(Window.partitionBy("product_name").orderBy("order_year"))
    return (
        _with_average(yearly_product_sales(sales, products))
        .withColumn("previous_year_sales", previous)
        .withColumn("difference_in_previous_year", F.col("current_sales") - F.col("previous_year_sales"))
        .withColumn("previous_year_comparison", versus_previous(F.col("difference_in_previous_year")))
        .select(*_FIRST_SIX, "previous_year_sales", "difference_in_previous_year", "previous_year_comparison")
        .orderBy(F.col("product_name").asc_nulls_first(), "order_year")
    )


def category_contribution(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's share of all sales, undated lines included.

    Output: ``category``, ``total_sales``, ``overall_sales`` (same on every
    row), ``percentage_of_total`` text such as ``4.79%`` (exact, rounded half
    away from zero; NULL when the overall total is 0 or NULL). Sorted by
    ``total_sales`` descending.
    """
    per_key = sales.groupBy("product_key").agg(F.sum("sales_amount").alias("key_sales"))
    joined = attach_attributes(per_key, products, "product_key", "category")
    by_category = joined.groupBy("category").agg(
        F.sum(F.col("key_sales") * F.col("copies")).alias("total_sales")
    )
    # The grand total is a scalar subquery: an aggregate like any other,
    # so no single task has to hold every category row.
    overall = by_category.select(F.sum("total_sales")).scalar()
    return (
        by_category.withColumn("overall_sales", overall)
        .withColumn(
            "percentage_of_total",
            percent_label(round_ratio(F.col("total_sales") * 100, F.col("overall_sales"), 2)),
        )
        .orderBy(F.col("total_sales").desc())
    )


PRODUCT_SALES_VS_AVERAGE_SQL = """
WITH y AS (
  SELECT year(f.order_date) AS order_year, p.product_name, sum(f.sales_amount) AS current_sales
  FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
  WHERE f.order_date IS NOT NULL
  GROUP BY 1, 2
), a AS (
  SELECT *, sum(current_sales) OVER (PARTITION BY product_name) AS s,
            count(current_sales) OVER (PARTITION BY product_name) AS n
  FROM y
), r AS (
  SELECT order_year, product_name, current_sales,
         CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) + n) // (2 * n)) END AS avg_sales
  FROM a
)
SELECT CAST(order_year AS INTEGER) AS order_year, product_name,
       CAST(current_sales AS BIGINT) AS current_sales, CAST(avg_sales AS BIGINT) AS avg_sales,
       CAST(current_sales - avg_sales AS BIGINT) AS difference_in_avg,
       CASE WHEN current_sales - avg_sales > 0 THEN 'Above Avg'
            WHEN current_sales - avg_sales < 0 THEN 'Below Avg' ELSE 'Avg' END AS avg_change
FROM r
ORDER BY product_name NULLS FIRST, order_year
"""

PRODUCT_SALES_YOY_SQL = """
WITH base AS (""" + PRODUCT_SALES_VS_AVERAGE_SQL.replace("ORDER BY product_name NULLS FIRST, order_year", "") + """),
p AS (
  SELECT *, lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year) AS previous_year_sales
  FROM base
)
SELECT *, CAST(current_sales - previous_year_sales AS BIGINT) AS difference_in_previous_year,
       CASE WHEN current_sales - previous_year_sales > 0 THEN 'Increase'
            WHEN current_sales - previous_year_sales < 0 THEN 'Decrease' ELSE 'No Change' END
         AS previous_year_comparison
FROM p
ORDER BY product_name NULLS FIRST, order_year
"""

CATEGORY_CONTRIBUTION_SQL = """
WITH c AS (
  SELECT p.category, sum(f.sales_amount) AS total_sales
  FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
  GROUP BY 1
), t AS (
  SELECT *, sum(total_sales) OVER () AS overall_sales FROM c
), r AS (
  SELECT *, CASE WHEN overall_sales <> 0 THEN
           sign(total_sales * overall_sales)
           * ((2 * abs(total_sales::HUGEINT) * 10000 + abs(overall_sales::HUGEINT))
              // (2 * abs(overall_sales::HUGEINT))) END AS hundredths
  FROM t
)
SELECT category, CAST(total_sales AS BIGINT) AS total_sales,
       CAST(overall_sales AS BIGINT) AS overall_sales,
       printf('%.2f', hundredths / 100.0) || '%' AS percentage_of_total
FROM r
ORDER BY total_sales DESC
"""
