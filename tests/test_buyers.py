"""Chances that customers buy again."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillroll.operators.buyers import next_year_buyers
from tillroll.sources.schemas import SALES


def line(customer, day):
    return ("SO", 1, customer, dt.date.fromisoformat(day) if day else None, None, None, 1, 1, 1)


def test_groups_learn_from_the_year_before(spark):
    # Three customers stood at one day, bought the year before, when 2023 began; two of them came back.
    lines = [line(1, "2022-05-01"), line(1, "2023-05-01"), line(2, "2022-06-01"), line(2, "2023-06-01"), line(3, "2022-07-01"),
             line(4, "2023-07-01"), line(4, "2023-07-01"), line(4, "2024-01-01"), line(None, "2023-01-01"), line(5, None), line(6, "2024-02-01")]
    got = {r.customer_key: (round(r.score, 6), r.bought) for r in next_year_buyers(spark.createDataFrame(lines, SALES), 2024).collect()}
    average = 2 / 3
    assert got[4] == (round((2 + 5 * average) / 8, 6), True)
    assert got[1] == got[2] == got[3] == (round(average, 6), False)
    assert set(got) == {1, 2, 3, 4}
    assert next_year_buyers(spark.createDataFrame([], SALES), 2024).count() == 0
    assert [r.score for r in next_year_buyers(spark.createDataFrame([line(1, "2023-05-01")], SALES), 2024).collect()] == [0.5]


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01", "odd"])
def test_scores_beat_one_score_for_all(spark, data_root, sample):
    sales = spark.read.parquet(os.path.join(data_root, sample, "fact_sales.parquet"))
    rated = next_year_buyers(sales, 2024)
    hit = F.col("bought").cast("int")
    miss, share = rated.agg(F.avg((F.col("score") - hit) ** 2), F.avg(hit)).first()
    assert miss <= 0.9 * share * (1 - share)
    before = next_year_buyers(sales.where("order_date < '2024-01-01'"), 2024)
    assert rated.select("customer_key", "score").exceptAll(before.select("customer_key", "score")).count() == 0
