"""Reading the three warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.schemas import TABLES
from tillroll.sources.tables import read_table, table_exists


@dataclass(frozen=True)
class Warehouse:
    """The customer dimension, the product dimension and the order-line fact."""

    customers: DataFrame
    products: DataFrame
    sales: DataFrame


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One warehouse table stored as ``{folder}/{name}.parquet``, with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One warehouse table: as loads and streams have stored it (see
    :mod:`tillroll.sources.tables`), else as delivered in ``{name}.parquet``."""
    if table_exists(spark, folder, name):
        return read_table(spark, folder, name)
    return read_parquet_table(spark, folder, name)


def read_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The current content of the three tables of a warehouse folder."""
    return Warehouse(
        customers=read_stored(spark, folder, "dim_customers"),
        products=read_stored(spark, folder, "dim_products"),
        sales=read_stored(spark, folder, "fact_sales"),
    )
