"""Totals per customer and product that are kept in the warehouse and grow with new order lines.

The two reports group all order lines ever stored. Here the sums, first and last
dates and distinct counts of each key are stored once, and an update reads only
the order lines added since. Distinct orders, products and buyers are counted by
the pairs of key and value seen so far: a new line counts only if its pair is new,
so lines that come late, or twice, give what a full computation gives.

The totals remember which writes of the order-line table they cover. If that table
was replaced, as by a reload or a clean-up, they are computed anew.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.entity import MATCHED_KEY, MERGED_BY, Totals, described_totals, matched_keys
from tillroll.operators.reports import (
    PRODUCT_IDENTITY,
    AsOf,
    customer_identities,
    customer_kpis,
    customer_totals,
    product_kpis,
    product_totals,
)
from tillroll.operators.trends import dated
from tillroll.sources.schemas import SALES
from tillroll.sources.tables import committed_versions, current_paths, write_table

LINES = "fact_sales"


@dataclass(frozen=True)
class KeptTotals:
    """The stored totals of one report: their ``totals`` per ``key`` of the order lines."""

    key: str
    totals: Totals

    @property
    def table(self) -> str:
        return f"totals_by_{self.key}"

    def pairs(self, name: str) -> str:
        """Table of the pairs of key and value that the distinct count ``name`` has seen."""
        return f"{self.table}_{name}"


def by_customer() -> KeptTotals:
    return KeptTotals("customer_key", customer_totals())


def by_product() -> KeptTotals:
    return KeptTotals("product_key", product_totals())


@dataclass(frozen=True)
class Covered:
    """What stored totals were made from: folders by the table that they belong to."""

    totals: str
    folders: dict[str, list[str]]


def covered(spark: SparkSession, warehouse: str, kept: KeptTotals) -> Covered | None:
    """The newest stored totals and what they cover; None if there are none."""
    stored = current_paths(spark, warehouse, kept.table)
    if not stored:
        return None
    stamp = stored[0].rsplit("-", 1)[1]
    notes = next(p for p in committed_versions(spark, warehouse, f"{kept.table}_sources") if p.endswith(f"-{stamp}"))
    folders: dict[str, list[str]] = {}
    for row in spark.read.parquet(notes).orderBy("place").collect():
        folders.setdefault(row["table"], []).append(row["folder"])
    return Covered(stored[0], folders)


def uncovered_folders(spark: SparkSession, warehouse: str, before: Covered | None) -> tuple[list[str], bool]:
    """Folders of order lines that stored totals lack, and whether these lines extend the totals or replace them."""
    now = current_paths(spark, warehouse, LINES)
    known = set(before.folders[LINES]) if before else set()
    if known and known <= set(now):
        return [p for p in now if p not in known], True
    return now, False


def update_totals(spark: SparkSession, warehouse: str, kept: KeptTotals) -> None:
    """Bring the stored totals up to date with the stored order lines.

    All writes carry a stamp of the lines covered, so a run that was stopped and
    starts again repeats nothing and counts nothing twice. The new totals are
    written last; until then readers see the old ones.
    """
    before = covered(spark, warehouse, kept)
    folders, extends = uncovered_folders(spark, warehouse, before)
    if extends and not folders:
        return
    now = current_paths(spark, warehouse, LINES)
    stamp = hashlib.sha256("\n".join(now).encode()).hexdigest()[:16]
    lines = dated(spark.read.schema(SALES).parquet(*folders))
    sources, key, totals = {LINES: now}, kept.key, kept.totals
    parts = [lines.groupBy(key).agg(*(a.alias(n) for n, a in totals.plain.items()),
                                    *(F.sum(e).alias(n) for n, e in totals.sums.items()))]
    for name, value in totals.distinct.items():
        seen = before.folders[kept.pairs(name)] if extends else []
        pairs = lines.where(F.col(value).isNotNull()).select(key, F.col(value).alias("value")).distinct()
        if seen:
            # The stored pairs are many and the new ones few: Spark sends the new ones to where the others are read.
            same = F.col("value").eqNullSafe(F.col("_value")) & F.col(key).eqNullSafe(F.col("_key"))
            old = spark.read.parquet(*seen).withColumnsRenamed({key: "_key", "value": "_value"})
            pairs = pairs.join(old.join(pairs, same, "left_semi"), same, "left_anti")
        new = write_table(pairs, warehouse, kept.pairs(name), stamp)
        sources[kept.pairs(name)] = [*seen, new]
        parts.append(spark.read.schema(pairs.schema).parquet(new).groupBy(key).agg(F.count(F.lit(1)).alias(name)))
    if extends:
        parts.append(spark.read.parquet(before.totals))
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part, allowMissingColumns=True)
    names = [*totals.distinct, *totals.sums, *totals.plain]
    merged = merged.groupBy(key).agg(*(MERGED_BY.get(n, F.sum)(n).alias(n) for n in names)).fillna(0, list(totals.distinct))
    notes = [(n, table, folder) for table, own in sources.items() for n, folder in enumerate(own)]
    write_table(spark.createDataFrame(notes, "place int, table string, folder string").coalesce(1),
                warehouse, f"{kept.table}_sources", stamp)
    write_table(merged, warehouse, kept.table, stamp)


def per_identity(spark: SparkSession, warehouse: str, kept: KeptTotals, identities: DataFrame) -> DataFrame:
    """The stored totals per identity row of a dimension, as :func:`~tillroll.operators.entity.entity_totals` gives them.

    Keys that the dimension lacks share one row. Their distinct values are counted
    over all of them, as one value may occur under several keys.
    """
    state = covered(spark, warehouse, kept)
    if state is None:
        raise FileNotFoundError(f"no totals by {kept.key} under {warehouse}; run update_totals first")
    key, totals, keys = kept.key, kept.totals, matched_keys(identities, kept.key)
    stored = spark.read.parquet(state.totals)
    known = F.col(key) == F.col(MATCHED_KEY)
    names = [*totals.sums, *totals.plain]
    rest = stored.join(keys, known, "left_anti").agg(
        F.count(F.lit(1)).alias("_keys"), *(MERGED_BY.get(n, F.sum)(n).alias(n) for n in names)).where("_keys > 0")
    for name in totals.distinct:
        values = spark.read.parquet(*state.folders[kept.pairs(name)]).join(keys, known, "left_anti")
        rest = rest.join(values.agg(F.count_distinct("value").alias(name)))
    columns = [MATCHED_KEY, *totals.distinct, *names]
    per_key = stored.join(keys, known).select(columns).unionByName(
        rest.withColumn(MATCHED_KEY, F.lit(None).cast("long")).select(columns))
    return described_totals(per_key, identities, key, totals)


def kept_report_customers(spark: SparkSession, warehouse: str, customers: DataFrame, as_of: AsOf = None) -> DataFrame:
    """The customer report from the stored totals, without reading order lines."""
    return customer_kpis(per_identity(spark, warehouse, by_customer(), customer_identities(customers, as_of)), as_of)


def kept_report_products(spark: SparkSession, warehouse: str, products: DataFrame, as_of: AsOf = None) -> DataFrame:
    """The product report from the stored totals, without reading order lines."""
    return product_kpis(per_identity(spark, warehouse, by_product(), products.select(*PRODUCT_IDENTITY)), as_of)
