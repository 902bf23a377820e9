"""Column rules at their boundaries, checked against plain Python."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tillroll.functions import dates, numbers, rules


def months_python(a, b):
    total = (b.year - a.year) * 12 + b.month - a.month
    if total > 0 and b.day < a.day:
        total -= 1
    elif total < 0 and b.day > a.day:
        total += 1
    return total


def test_complete_months_against_brute_force(spark):
    rng = random.Random(7)
    start = dt.date(2019, 1, 1)
    pairs = [(start + dt.timedelta(rng.randrange(0, 2500)), start + dt.timedelta(rng.randrange(0, 2500)))
             for _ in range(3000)]
    pairs += [(dt.date(2020, 1, 31), dt.date(2020, 2, 29)), (dt.date(2020, 1, 31), dt.date(2020, 3, 31)),
              (dt.date(2021, 2, 28), dt.date(2021, 1, 31)), (dt.date(2020, 2, 29), dt.date(2021, 2, 28))]
    df = spark.createDataFrame(pairs, "a date, b date")
    got = df.select("a", "b", dates.complete_months(F.col("a"), F.col("b")).alias("m")).collect()
    assert all(r.m == months_python(r.a, r.b) for r in got)


def test_sunday_week(spark):
    days = [dt.date(2013, 1, 1) + dt.timedelta(i) for i in range(0, 366 * 3)]
    df = spark.createDataFrame([(x,) for x in days], "d date")
    got = {r.d: r.w for r in df.select("d", dates.sunday_week(F.col("d")).alias("w")).collect()}
    for x in days:
        jan1 = dt.date(x.year, 1, 1)
        w = (jan1.isoweekday() % 7) + 1  # Sunday 1 .. Saturday 7
        assert got[x] == (x.timetuple().tm_yday + w - 2) // 7 + 1
    assert got[dt.date(2012 + 1, 1, 1)] == 1
    assert max(got.values()) <= 54


@pytest.mark.parametrize("num,den,places,expected", [
    (23 * 100, 160, 2, "14.38"), (1, 8, 2, "0.13"), (-1, 8, 2, "-0.13"), (149, 2, 0, "75"),
    (5, 0, 2, None), (None, 3, 2, None), (10**20 + 1, 2 * 10**19, 2, "5.00"), (2, -4, 1, "-0.5"),
])
def test_round_ratio_is_exact(spark, num, den, places, expected):
    import decimal

    def dec(x):
        return None if x is None else decimal.Decimal(x)

    df = spark.createDataFrame([(dec(num), dec(den))], "n decimal(38,0), d decimal(38,0)")
    got = df.select(numbers.round_ratio(F.col("n"), F.col("d"), places).cast("string")).first()[0]
    assert got == expected


def test_percent_label_and_half_even(spark):
    df = spark.createDataFrame([(4.79, 12.25, 0.05, 17500.0)], "p double, a double, b double, c double")
    r = df.select(
        numbers.percent_label(F.col("p").cast("decimal(10,2)")).alias("label"),
        numbers.round_half_even_1(F.col("a")).alias("a"),
        numbers.round_half_even_1(F.col("c")).alias("c"),
    ).first()
    assert r.label == "4.79%" and r.a == 12.2 and r.c == 17500.0


def test_labels_at_boundaries(spark):
    df = spark.createDataFrame([(c,) for c in [None, 99, 100, 500, 501, 1000, 1001]], "cost int")
    got = [r[0] for r in df.select(rules.cost_range(F.col("cost"))).collect()]
    assert got == ["Above 1000", "Below 100", "100-500", "100-500", "500-1000", "500-1000", "Above 1000"]
    seg = spark.createDataFrame([(13, 5001), (12, 5001), (12, 5000), (13, 5000), (None, 9999), (13, None)],
                                "l int, s int")
    got = [r[0] for r in seg.select(rules.customer_segment(F.col("l"), F.col("s"))).collect()]
    assert got == ["VIP", "New", "Regular", "Regular", "New", "New"]
    ages = spark.createDataFrame([(a,) for a in [None, 19, 20, 29, 30, 49, 50]], "a int")
    got = [r[0] for r in ages.select(rules.age_group(F.col("a"))).collect()]
    assert got == ["50+", "Under 20", "20 - 29", "20 - 29", "30 - 39", "40 - 49", "50+"]
    ps = spark.createDataFrame([(50001,), (50000,), (49999,), (None,)], "s bigint")
    assert [r[0] for r in ps.select(rules.product_segment(F.col("s"))).collect()] == [
        "High Performer", "Mid-Range", "Low Performer", "Low Performer"]


def test_value_guards(spark):
    df = spark.createDataFrame([(0, 0, 0), (100, 0, 0), (149, 2, 0), (50101, 2, 13)], "s bigint, o bigint, l bigint")
    got = df.select(rules.avg_order_value(F.col("s"), F.col("o")), rules.avg_order_revenue(F.col("s"), F.col("o")),
                    rules.monthly_rate(F.col("s"), F.col("l"))).collect()
    assert [tuple(r) for r in got] == [(0, 0, 0), (None, 0, 100), (75, 75, 149), (25051, 25051, 3854)]


def test_age_turns_early_by_leap_days(spark):
    df = spark.createDataFrame([(dt.date(1994, 6, 18),)], "b date")
    assert df.select(rules.age(F.col("b"), F.lit(dt.date(2014, 6, 15)))).first()[0] == 20


def test_round_ratio_matches_exact_fractions(spark):
    import decimal
    from fractions import Fraction

    rng = random.Random(11)
    cases = []
    for _ in range(3000):
        n = rng.choice([rng.randint(-10**6, 10**6), rng.randint(-10**20, 10**20)])
        d = rng.choice([rng.randint(-50, 50), rng.randint(1, 10**12)])
        places = rng.randint(0, 4)
        cases.append((decimal.Decimal(n), decimal.Decimal(d), places))
    # Ties at every number of places.
    cases += [(decimal.Decimal(k * 5), decimal.Decimal(10 ** (p + 1)), p) for k in (-3, -1, 1, 3) for p in range(4)]
    df = spark.createDataFrame(cases, "n decimal(38,0), d decimal(38,0), p int")
    exprs = [F.when(F.col("p") == p, numbers.round_ratio(F.col("n"), F.col("d"), p).cast("string")) for p in range(5)]
    got = df.select("n", "d", "p", F.coalesce(*exprs).alias("r")).collect()

    def expected(n, d, p):
        if d == 0:
            return None
        q = Fraction(int(n), int(d)) * 10**p
        mag = (abs(q.numerator) * 2 + q.denominator) // (2 * q.denominator)
        value = Fraction(-mag if q < 0 else mag, 10**p)
        return f"{decimal.Decimal(value.numerator) / decimal.Decimal(value.denominator):.{p}f}"

    for r in got:
        assert r.r == expected(r.n, r.d, r.p), (r.n, r.d, r.p, r.r)
