"""The loaded state: raw files turned into the stored tables, built lazily.

``LoadedState(spark, root)`` reads the raw tables under ``root`` and exposes
the results of the first load (products, customers, zips, orders, lines and
their rejects) as DataFrames. Until a job acts on them, only rows are counted.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators import ingest, pricing
from tillpoint.session import saved, work_dir
from tillpoint.sources.raw import read_table
from tillpoint.sources.tables import TableStore


def default_warehouse(spark: SparkSession, root: str) -> str:
    """The warehouse folder jobs write to for one input folder."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return work_dir(spark, "warehouse", tag)


class LoadedState:
    """Tables of the first load over the raw files in ``root``."""

    def __init__(self, spark: SparkSession, root: str, warehouse: str | None = None):
        self.spark = spark
        self.root = root
        self.warehouse = warehouse or default_warehouse(spark, root)

    @cached_property
    def store(self) -> TableStore:
        return TableStore(self.spark, self.warehouse)

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def product_load(self) -> ingest.Loaded:
        return ingest.load_products(self.raw("product_file"))

    @cached_property
    def customer_load(self) -> ingest.Loaded:
        return ingest.load_customers(self.raw("customer_file"))

    @cached_property
    def order_load(self) -> ingest.Loaded:
        return ingest.load_orders(self.raw("order_file"), self.customers_full)

    @cached_property
    def line_load(self) -> ingest.Loaded:
        return ingest.rollup_order_lines(self.raw("order_unit_file"), self.orders, self.products)

    @property
    def products(self) -> DataFrame:
        """(product_id, app, price)"""
        return self.product_load.rows.select("product_id", "app", "price")

    @property
    def customers_full(self) -> DataFrame:
        """Loaded customers including the city and state they gave."""
        return self.customer_load.rows.drop("src_file", "line_no")

    @property
    def customers(self) -> DataFrame:
        """The stored customer table (no city and state)."""
        return ingest.customer_table(self.customers_full)

    @property
    def zips(self) -> DataFrame:
        return ingest.extract_zips(self.customers_full)

    @property
    def orders(self) -> DataFrame:
        """(order_id, customer_id)"""
        return self.order_load.rows.select("order_id", "customer_id")

    @property
    def lines(self) -> DataFrame:
        """(order_id, product_id, quantity)"""
        return self.line_load.rows

    @property
    def rejects(self) -> DataFrame:
        return (self.product_load.rejects
                .unionByName(self.customer_load.rejects)
                .unionByName(self.order_load.rejects)
                .unionByName(self.line_load.rejects))

    @cached_property
    def totals(self) -> tuple[DataFrame, DataFrame]:
        """(priced lines, orders with totals) after the batch totals job."""
        return pricing.calculate_totals(self.lines, self.orders, self.products)

    @property
    def priced_lines(self) -> DataFrame:
        return self.totals[0]

    @property
    def totalled_orders(self) -> DataFrame:
        return self.totals[1]

    def count_rows(self, name: str, df: DataFrame) -> DataFrame:
        """(table, rows) for one DataFrame, as a one-row aggregate."""
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")


class StoredLoad(LoadedState):
    """The loaded state for jobs that read its tables many times: each is written once, when first needed."""

    @cached_property
    def products(self) -> DataFrame:
        return saved(super().products, "products")

    @cached_property
    def customers_full(self) -> DataFrame:
        return saved(super().customers_full, "customers")

    @cached_property
    def zips(self) -> DataFrame:
        return saved(super().zips, "zips")

    @cached_property
    def orders(self) -> DataFrame:
        return saved(super().orders, "orders")

    @cached_property
    def priced_lines(self) -> DataFrame:
        return saved(pricing.price_lines(super().lines, self.products), "lines")

    @property
    def lines(self) -> DataFrame:
        return self.priced_lines.select("order_id", "product_id", "quantity")

    @cached_property
    def totalled_orders(self) -> DataFrame:
        return saved(pricing.total_orders(self.orders, self.priced_lines), "order-totals")
