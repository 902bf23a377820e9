"""Which customers are likely to buy again in the coming year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Days with a purchase beyond which customers count as equally keen.
MOST_DAYS = 40
# Customers of the average habit that are added to each group, so that small groups do not claim certainty.
DOUBT = 5


def _habit(days: Column) -> Column:
    """Groups of customers by days with a purchase: single days apart at first, then wider."""
    return F.floor(3 * F.sqrt(F.least(days, F.lit(MOST_DAYS)))).cast("int")


def next_year_buyers(sales: DataFrame, year: int) -> DataFrame:
    """Chance that each past customer buys in ``year``, beside what happened.

    Customers are grouped by the days on which they had bought and by whether they
    bought in the last twelve months. A group's chance is the share that bought in
    the year before ``year`` among those who stood in the same group when it began.
    Lines dated in ``year`` or later do not touch the score.

    Output: ``customer_key``, ``score`` (0 to 1; one half without earlier years to
    learn from) and ``bought``, a row for each customer with a dated line before ``year``.
    """
    dated = sales.where(F.col("customer_key").isNotNull() & (F.col("order_date") <= F.lit(f"{year}-12-31").cast("date")))
    # A customer's many lines fold to one row a day before they are counted.
    days = dated.select("customer_key", "order_date").distinct().withColumn("year", F.year("order_date"))

    def as_of(start: int) -> list[Column]:
        return [_habit(F.count_if(F.col("year") < start)), F.bool_or(F.col("year") == start - 1), F.bool_or(F.col("year") == start)]

    names = ["habit", "recent", "bought"]
    customers = days.groupBy("customer_key").agg(
        *[c.alias(n) for c, n in zip(as_of(year), names, strict=True)],
        *[c.alias(f"past_{n}") for c, n in zip(as_of(year - 1), names, strict=True)])
    learnt = customers.where("past_habit > 0").groupBy("past_habit", "past_recent").agg(
        F.count_if("past_bought").alias("buyers"), F.count(F.lit(1)).alias("size"))
    average = learnt.select(F.try_divide(F.sum("buyers"), F.sum("size"))).scalar()
    chances = learnt.select(F.col("past_habit").alias("habit"), F.col("past_recent").alias("recent"), "buyers", "size")
    # There are at most 2 * 3 * sqrt(MOST_DAYS) groups.
    rated = customers.where("habit > 0").join(F.broadcast(chances), ["habit", "recent"], "left")
    none = F.lit(0)
    score = (F.coalesce("buyers", none) + DOUBT * F.coalesce(average, F.lit(0.5))) / (F.coalesce("size", none) + DOUBT)
    return rated.select("customer_key", score.alias("score"), "bought")


NEXT_YEAR_BUYERS_SQL = """
WITH days AS (
    SELECT DISTINCT customer_key, order_date, year(order_date) AS y FROM fact_sales
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
), states AS (
    SELECT customer_key, start, floor(3 * sqrt(least(count(*) FILTER (y < start), 40))) AS habit,
           bool_or(y = start - 1) AS recent, bool_or(y = start) AS bought
    FROM days, (VALUES ({year}), ({year} - 1)) AS starts(start)
    GROUP BY customer_key, start HAVING count(*) FILTER (y < start) > 0
), past AS (
    SELECT habit, recent, count(*) FILTER (bought) AS buyers, count(*) AS size
    FROM states WHERE start = {year} - 1 GROUP BY habit, recent
)
SELECT customer_key,
       (coalesce(buyers, 0) + 5 * coalesce((SELECT sum(buyers) / sum(size) FROM past), 0.5)) / (coalesce(size, 0) + 5) AS score, bought
FROM states LEFT JOIN past USING (habit, recent) WHERE start = {year}
"""
