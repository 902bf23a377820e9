"""Business rules as functions from Columns to a Column.

Branches are tested in the order written; the first true one wins and a NULL
condition falls through to the next, so NULL inputs take the final label.
Thresholds are keyword arguments with the project's defaults.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.dates import complete_months
from tillroll.functions.numbers import round_ratio

# Labels used by the rules below.
ABOVE_AVG, BELOW_AVG, AVG = "Above Avg", "Below Avg", "Avg"
INCREASE, DECREASE, NO_CHANGE = "Increase", "Decrease", "No Change"
VIP, REGULAR, NEW = "VIP", "Regular", "New"
HIGH, MID, LOW = "High Performer", "Mid-Range", "Low Performer"
# Cost bands, lowest first.
COST_BANDS = ("Below 100", "100-500", "500-1000", "Above 1000")
# Age groups, youngest first.
AGE_GROUPS = ("Under 20", "20 - 29", "30 - 39", "40 - 49", "50+")


def versus_average(diff: Column) -> Column:
    """'Above Avg' for a positive difference, 'Below Avg' for a negative one, else 'Avg'."""
    return F.when(diff > 0, ABOVE_AVG).when(diff < 0, BELOW_AVG).otherwise(AVG)


def versus_previous(diff: Column) -> Column:
    """'Increase', 'Decrease' or 'No Change' (zero or NULL) by the sign of ``diff``."""
    return F.when(diff > 0, INCREASE).when(diff < 0, DECREASE).otherwise(NO_CHANGE)


def direction(diff: Column) -> Column:
    """'Up', 'Down' or 'Flat' by the sign of ``diff``; NULL when it is NULL."""
    return F.when(diff > 0, "Up").when(diff < 0, "Down").when(diff == 0, "Flat")


def cost_range(cost: Column) -> Column:
    """Cost band: under 100; 100 to 500; above 500 up to 1000; else (NULL too) above 1000."""
    return (
        F.when(cost < 100, COST_BANDS[0])
        .when(cost.between(100, 500), COST_BANDS[1])
        .when((cost > 500) & (cost <= 1000), COST_BANDS[2])
        .otherwise(COST_BANDS[3])
    )


def lifespan(first: Column, last: Column) -> Column:
    """Complete months from the first to the last order."""
    return complete_months(first, last)


def customer_segment(
    lifespan_months: Column, spending: Column, *, months: int = 12, spend: int = 5000
) -> Column:
    """'VIP' above ``months`` and ``spend``; 'Regular' from ``months`` up with at most
    ``spend``; otherwise, NULL inputs included, 'New'.

    Exactly ``months`` months with spending above ``spend`` is therefore 'New'.
    """
    return (
        F.when((lifespan_months > months) & (spending > spend), VIP)
        .when((lifespan_months >= months) & (spending <= spend), REGULAR)
        .otherwise(NEW)
    )


def age(birthdate: Column, as_of: Column) -> Column:
    """``floor(days from birthdate to as_of / 365)``; leap days make it turn early."""
    return F.floor(F.datediff(as_of, birthdate) / 365).cast("bigint")


def age_group(age_years: Column) -> Column:
    """Ten-year age bands; NULL age falls into '50+'."""
    return (
        F.when(age_years < 20, AGE_GROUPS[0])
        .when(age_years.between(20, 29), AGE_GROUPS[1])
        .when(age_years.between(30, 39), AGE_GROUPS[2])
        .when(age_years.between(40, 49), AGE_GROUPS[3])
        .otherwise(AGE_GROUPS[4])
    )


def recency(last_date: Column, as_of: Column) -> Column:
    """Complete months from the last order to ``as_of``."""
    return complete_months(last_date, as_of)


def rounded_ratio_bigint(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to a whole number; NULL if undefined."""
    return round_ratio(num, den, 0).cast("bigint")


def avg_order_value(sales: Column, orders: Column) -> Column:
    """0 when sales are 0, else sales per order rounded (guard tests the sales)."""
    return F.when(sales == 0, F.lit(0).cast("bigint")).otherwise(rounded_ratio_bigint(sales, orders))


def avg_order_revenue(sales: Column, orders: Column) -> Column:
    """0 when there are no orders, else sales per order rounded (guard tests the orders)."""
    return F.when(orders == 0, F.lit(0).cast("bigint")).otherwise(rounded_ratio_bigint(sales, orders))


def monthly_rate(sales: Column, lifespan_months: Column) -> Column:
    """Sales when the lifespan is 0 months, else sales per month rounded."""
    return F.when(lifespan_months == 0, sales.cast("bigint")).otherwise(
        rounded_ratio_bigint(sales, lifespan_months)
    )


def product_segment(sales: Column, *, high: int = 50000, mid: int = 50000) -> Column:
    """'High Performer' above ``high``, 'Mid-Range' from ``mid``, else (NULL too) 'Low Performer'.

    With both thresholds at 50000, 'Mid-Range' means exactly 50000.
    """
    return F.when(sales > high, HIGH).when(sales >= mid, MID).otherwise(LOW)
