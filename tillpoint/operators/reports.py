"""Who-bought-what reports over the stored tables.

Inputs use the stored shapes: products (product_id, app, price), customers
(customer_id, first_name, last_name, ...), orders (order_id, customer_id, ...)
and lines (order_id, product_id, quantity, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.text import full_name


def buyer_names(lines: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (product_id, last_name, first_name) of each product's named buyers.

    Only buyers whose first and last names are both set count. The distinct
    runs as a partial aggregation, so a hot product is reduced map-side.
    """
    named = customers.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
    return (lines.select("order_id", "product_id")
            .join(orders.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id"),
                  "order_id")
            .join(named.select("customer_id", "first_name", "last_name"), "customer_id")
            .select("product_id", "last_name", "first_name")
            .distinct())


def buyer_lists(names: DataFrame) -> DataFrame:
    """(product_id, customers): 'First Last' texts sorted by last, then first name.

    Equal texts appear once, at their first position.
    """
    return (names.groupBy("product_id")
            .agg(F.array_sort(F.collect_list(F.struct("last_name", "first_name"))).alias("_n"))
            .select("product_id",
                    F.array_join(F.array_distinct(F.transform(
                        "_n", lambda x: full_name(x["first_name"], x["last_name"]))),
                        ",").alias("customers")))


def product_customers(products: DataFrame, lines: DataFrame, orders: DataFrame,
                      customers: DataFrame) -> DataFrame:
    """One row per product: app, product_id and its ordered buyer list (NULL if none)."""
    lists = buyer_lists(buyer_names(lines, orders, customers))
    return (products.select("product_id", "app")
            .join(lists, "product_id", "left")
            .select("app", "product_id", "customers"))


def customer_products(products: DataFrame, lines: DataFrame, orders: DataFrame,
                      customers: DataFrame) -> DataFrame:
    """One row per distinct (last_name, first_name); apps bought, sorted and distinct.

    Namesakes merge and NULL name parts group together. apps is NULL when
    nothing was bought. Rows come ordered by last then first name, NULLs first.
    """
    bought = (lines.select("order_id", "product_id")
              .join(orders.select("order_id", "customer_id"), "order_id")
              .join(products.where(F.col("app").isNotNull()).select("product_id", "app"),
                    "product_id")
              .select("customer_id", "app")
              .distinct())
    by_name = (customers.select("customer_id", "last_name", "first_name")
               .join(bought, "customer_id", "left")
               .select("last_name", "first_name", "app")
               .distinct())
    return (by_name.groupBy("last_name", "first_name")
            .agg(F.array_sort(F.collect_list("app")).alias("_apps"))
            .select("last_name", "first_name",
                    F.when(F.size("_apps") > 0, F.array_join("_apps", ",")).alias("apps"))
            .orderBy(F.col("last_name").asc_nulls_first(), F.col("first_name").asc_nulls_first()))


def customer_directory(customers: DataFrame, zips: DataFrame) -> DataFrame:
    """Customers with city and state from the zip table; NULL or unknown zips drop out."""
    return (customers.join(zips, "zip")
            .select("last_name", "first_name", "email", "address", "city", "state", "zip"))


def customer_purchase_paths(products: DataFrame, lines: DataFrame, orders: DataFrame,
                            customers: DataFrame) -> DataFrame:
    """Customer -> order -> line -> product, keeping customers without orders and
    orders without lines."""
    return (customers.select("customer_id", "last_name", "first_name")
            .join(orders.select("order_id", "customer_id"), "customer_id", "left")
            .join(lines.select("order_id", "product_id", "quantity"), "order_id", "left")
            .join(products.select("product_id", "app"), "product_id", "left")
            .select("customer_id", "last_name", "first_name", "order_id", "product_id",
                    "quantity", "app"))


def product_buyer_paths(products: DataFrame, lines: DataFrame, orders: DataFrame,
                        customers: DataFrame) -> DataFrame:
    """Product -> line -> order -> buyer, keeping unsold products."""
    return (products.select("product_id", "app")
            .join(lines.select("order_id", "product_id", "quantity"), "product_id", "left")
            .join(orders.select("order_id", "customer_id"), "order_id", "left")
            .join(customers.select("customer_id", "first_name", "last_name"), "customer_id", "left")
            .select("product_id", "app", "order_id", "quantity", "customer_id",
                    "first_name", "last_name"))


def order_line_detail(products: DataFrame, lines: DataFrame, orders: DataFrame,
                      customers: DataFrame) -> DataFrame:
    """Each line with its buyer's name, the order's stored total and the app name."""
    return (lines.select("order_id", "product_id", "quantity")
            .join(orders.select("order_id", "customer_id", "total_price"), "order_id")
            .join(customers.select("customer_id", "first_name", "last_name"), "customer_id")
            .join(products.select("product_id", "app"), "product_id")
            .select("customer_id", "first_name", "last_name", "order_id", "total_price",
                    "quantity", "app"))
