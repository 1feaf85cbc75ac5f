"""Sales analysis: products bought together, sales by place, and what customers are worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bought_together(lines: DataFrame, k: int) -> DataFrame:
    """Per product, its ``k`` companions with the most shared orders, ties by smaller companion id.

    Each pair of an order is made and counted once, then listed under both products.
    """
    one = lines.select("order_id", F.col("product_id").alias("a"))
    other = lines.select("order_id", F.col("product_id").alias("b"))
    pairs = (one.join(other, "order_id").where(F.col("a") < F.col("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders")))
    sides = F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("companion_id")),
                    F.struct(F.col("b").alias("product_id"), F.col("a").alias("companion_id")))
    best = Window.partitionBy("product_id").orderBy(F.desc("orders"), "companion_id")
    return (pairs.select("orders", F.inline(sides))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("product_id", "rank", "companion_id", "orders"))


def recommend_apps(companions: DataFrame, lines: DataFrame, orders: DataFrame, products: DataFrame, n: int) -> DataFrame:
    """Per customer, the ``n`` products that most shared orders link to what they have, ties by smaller id.

    ``companions`` comes from :func:`bought_together`. What a customer has is never offered.
    """
    has = (lines.select("order_id", "product_id").join(orders.where("customer_id is not null").select("order_id", "customer_id"),
                                                       "order_id").select("customer_id", "product_id").distinct())
    scored = (has.join(companions.select("product_id", "companion_id", "orders"), "product_id")
              .groupBy("customer_id", F.col("companion_id").alias("product_id")).agg(F.sum("orders").alias("score")))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return (scored.join(has, ["customer_id", "product_id"], "left_anti")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .join(products.select("product_id", "app"), "product_id", "left")
            .select("customer_id", "rank", "product_id", "app", "score"))


def sales_by_region(orders: DataFrame, customers: DataFrame, zips: DataFrame) -> DataFrame:
    """Orders, buyers and revenue per zip code, city, state and in all; no orders give no rows.

    A buyer has one place, so that buyers are counted by summing one row for each.
    """
    per_buyer = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"),
                                                  F.sum("total_price").alias("revenue"))
    placed = (per_buyer.join(customers.select("customer_id", "zip"), "customer_id", "left")
              .join(zips, "zip", "left"))
    level = F.grouping_id()
    return (placed.rollup("state", "city", "zip")
            .agg(level.alias("_level"), F.sum("orders").alias("orders"),
                 F.count("customer_id").alias("customers"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"))
            .select(F.when(F.col("_level") == 0, "zip").when(F.col("_level") == 1, "city")
                    .when(F.col("_level") == 3, "state").otherwise("all").alias("level"),
                    "state", "city", "zip", "orders", "customers", "revenue"))


def customer_lifetime_value(products: DataFrame, lines: DataFrame, orders: DataFrame,
                            customers: DataFrame) -> DataFrame:
    """Per customer: the sum of their line totals, their orders, and the distinct apps they bought."""
    owned = orders.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    placed = owned.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"))
    # Each app name goes by the smallest id that has it, which moves and groups faster than text.
    names = products.where("app is not null").groupBy("app").agg(F.min("product_id").alias("_app"))
    apps = products.select("product_id", "app").join(names, "app").select("product_id", "_app")
    bought = (lines.select("order_id", "product_id", "total_price").join(owned, "order_id")
              .join(apps, "product_id", "left")
              .groupBy("customer_id", "_app").agg(F.sum("total_price").alias("_spent"))
              .groupBy("customer_id").agg(F.sum("_spent").alias("_spent"), F.count("_app").alias("_apps")))
    none = F.lit(0)
    return (customers.select("customer_id").join(placed, "customer_id", "left").join(bought, "customer_id", "left")
            .select("customer_id", F.coalesce("_spent", none).cast("decimal(18,2)").alias("lifetime_value"),
                    F.coalesce("_orders", none).cast("bigint").alias("orders"),
                    F.coalesce("_apps", none).cast("bigint").alias("apps")))
