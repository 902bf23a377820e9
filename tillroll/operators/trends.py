"""Sales over time: monthly and yearly totals with running sums.

Only dated order lines (non-NULL ``order_date``) take part. Months and years
without lines are absent, not zero-filled. Grouping uses the first day of
the month or year (a 4-byte date), formatted as text only after aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label, month_start, year_label
from tillroll.functions.numbers import round_ratio

# Precision (log2 of the register count) of the HyperLogLog sketches used for
# approximate distinct counts: about 0.8% relative standard error.
HLL_LG_K = 14


def dated(sales: DataFrame) -> DataFrame:
    """Order lines with a non-NULL order date."""
    return sales.where(F.col("order_date").isNotNull())


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Sales, distinct buyers and units per calendar month, sorted by month.

    Output: ``order_date`` (yyyy-MM), ``total_sales``, ``total_customers``
    (distinct non-NULL ``customer_key``), ``total_quantity``.

    One distinct count lets Spark aggregate by (month, customer) first and
    then by month, so even a customer holding a large share of all lines is
    folded map-side before any shuffle.
    """
    lines = dated(sales).select(
        month_start(F.col("order_date")).alias("month"),
        "customer_key",
        "sales_amount",
        "quantity",
    )
    return (
        lines.groupBy("month")
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            F.count_distinct("customer_key").alias("total_customers"),
            F.sum("quantity").alias("total_quantity"),
        )
        .orderBy("month")
        .select(
            month_label(F.col("month")).alias("order_date"),
            "total_sales",
            "total_customers",
            "total_quantity",
        )
    )


def monthly_sales_approx_customers(sales: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Monthly sales and units with an approximate count of distinct buyers.

    Buyers are counted with mergeable HyperLogLog sketches, so each task
    keeps one small sketch per month and no (month, customer) pairs are
    shuffled. Sums stay exact. Output columns as :func:`monthly_sales`.
    """
    lines = dated(sales).select(
        month_start(F.col("order_date")).alias("month"),
        "customer_key",
        "sales_amount",
        "quantity",
    )
    return (
        lines.groupBy("month")
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", lg_k)).alias("total_customers"),
            F.sum("quantity").alias("total_quantity"),
        )
        .orderBy("month")
        .select(
            month_label(F.col("month")).alias("order_date"),
            "total_sales",
            F.col("total_customers").cast("bigint").alias("total_customers"),
            "total_quantity",
        )
    )


RESETS = ("month", "year", "none")


def monthly_running_sales(sales: DataFrame, reset: str = "month") -> DataFrame:
    """Monthly sales with a running total.

    ``reset`` says where the running total starts again: ``'month'`` restarts
    it in every month, so it always equals the month's total (what existing
    reports expect); ``'year'`` gives year-to-date sales; ``'none'``
    accumulates from the first month onward.

    Output: ``order_date`` (yyyy-MM), ``total_sales``, ``running_total_sales``.
    The window runs over one row per month, after aggregation.
    """
    if reset not in RESETS:
        raise ValueError(f"reset must be one of {RESETS}, not {reset!r}")
    monthly = (
        dated(sales)
        .groupBy(month_start(F.col("order_date")).alias("month"))
        .agg(F.sum("sales_amount").alias("total_sales"))
    )
    if reset == "month":
        window = Window.partitionBy("month").orderBy("month")
    elif reset == "year":
        window = Window.partitionBy(F.year("month")).orderBy("month")
    else:
        window = Window.orderBy("month")
    return monthly.select(
        month_label(F.col("month")).alias("order_date"),
        "total_sales",
        F.sum("total_sales").over(window).alias("running_total_sales"),
    )


def monthly_cumulative_sales(sales: DataFrame) -> DataFrame:
    """Monthly sales with a running total over all months from the first."""
    return monthly_running_sales(sales, reset="none")


def year_to_date_monthly_sales(sales: DataFrame) -> DataFrame:
    """Monthly sales with a running total that restarts each January."""
    return monthly_running_sales(sales, reset="year")


def yearly_cumulative_sales(sales: DataFrame) -> DataFrame:
    """Yearly sales with a running total and an expanding mean of yearly mean prices.

    Output: ``order_date`` (yyyy), ``total_sales``, ``running_total_sales``,
    ``moving_average``: the unweighted mean of the yearly mean unit prices so
    far, each yearly mean kept to 4 decimals, rounded half away from zero to
    2 decimals.
    """
    yearly = (
        dated(sales)
        .groupBy(F.trunc("order_date", "year").alias("year"))
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            F.sum("price").alias("price_sum"),
            F.count("price").alias("price_count"),
        )
        .withColumn("mean_price", round_ratio(F.col("price_sum"), F.col("price_count"), 4))
    )
    so_far = Window.orderBy("year")
    # Means have 4 decimals, so scaling by 10^4 keeps the expanding mean exact.
    scaled_sum = (F.sum("mean_price").over(so_far) * 10_000).cast("decimal(38,0)")
    scaled_count = F.count("mean_price").over(so_far) * 10_000
    return yearly.select(
        year_label(F.col("year")).alias("order_date"),
        "total_sales",
        F.sum("total_sales").over(so_far).alias("running_total_sales"),
        round_ratio(scaled_sum, scaled_count, 2).cast("double").alias("moving_average"),
    )


# DuckDB statements over views named after the warehouse tables that state
# what the functions above return; the test suite compares the two.

MONTHLY_SALES_SQL = """
SELECT strftime(order_date, '%Y-%m') AS order_date,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales
WHERE order_date IS NOT NULL
GROUP BY 1
ORDER BY 1
"""

MONTHLY_RUNNING_SALES_SQL = """
SELECT strftime(order_date, '%Y-%m') AS order_date,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(sales_amount) AS BIGINT) AS running_total_sales
FROM fact_sales
WHERE order_date IS NOT NULL
GROUP BY 1
"""

MONTHLY_CUMULATIVE_SALES_SQL = """
WITH m AS (
  SELECT strftime(order_date, '%Y-%m') AS order_date, sum(sales_amount) AS total_sales
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT order_date, CAST(total_sales AS BIGINT) AS total_sales,
       CAST(sum(total_sales) OVER (ORDER BY order_date) AS BIGINT) AS running_total_sales
FROM m
"""

YEAR_TO_DATE_MONTHLY_SALES_SQL = """
WITH m AS (
  SELECT strftime(order_date, '%Y-%m') AS order_date, year(order_date) AS y,
         sum(sales_amount) AS total_sales
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2
)
SELECT order_date, CAST(total_sales AS BIGINT) AS total_sales,
       CAST(sum(total_sales) OVER (PARTITION BY y ORDER BY order_date) AS BIGINT)
         AS running_total_sales
FROM m
"""

YEARLY_CUMULATIVE_SALES_SQL = """
WITH y AS (
  SELECT strftime(order_date, '%Y') AS order_date,
         sum(sales_amount) AS total_sales,
         sum(price)::HUGEINT AS ps, count(price)::HUGEINT AS pc
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
), m AS (
  SELECT *, CASE WHEN pc > 0 THEN (2 * ps * 10000 + pc) // (2 * pc) END AS mean_e4
  FROM y
), c AS (
  SELECT order_date, total_sales,
         sum(total_sales) OVER (ORDER BY order_date) AS running_total_sales,
         sum(mean_e4) OVER (ORDER BY order_date) AS s,
         count(mean_e4) OVER (ORDER BY order_date) AS n
  FROM m
)
SELECT order_date, CAST(total_sales AS BIGINT) AS total_sales,
       CAST(running_total_sales AS BIGINT) AS running_total_sales,
       CASE WHEN n > 0 THEN ((2 * s + n * 100) // (2 * n * 100)) / 100.0 END AS moving_average
FROM c
"""
