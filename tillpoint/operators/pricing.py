"""Pricing order lines and totalling orders, as set-based batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.text import extend_price


def price_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with the catalogue unit price and the extended total (NULL without a price)."""
    priced = lines.select("order_id", "product_id", "quantity").join(
        products.select("product_id", F.col("price").alias("unit_price")), "product_id", "left")
    return priced.select("order_id", "product_id", "quantity",
                         F.col("unit_price").cast("decimal(12,2)").alias("unit_price"),
                         extend_price(F.col("unit_price"), F.col("quantity")).alias("total_price"))


def order_totals(lines: DataFrame) -> DataFrame:
    """Per order with lines: sum of non-NULL line totals (NULL if none), lines, units."""
    return lines.groupBy("order_id").agg(
        F.sum("total_price").cast("decimal(18,2)").alias("total"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"))


def total_orders(orders: DataFrame, lines: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Orders with total_price set from their lines.

    Orders without lines get NULL, or keep their stored total when
    ``keep_empty`` is set (the overwrite job's rule).
    """
    sums = order_totals(lines).select("order_id", F.col("total").alias("_sum"),
                                      F.lit(True).alias("_has_lines"))
    joined = orders.select("order_id", "customer_id",
                           *(["total_price"] if keep_empty else [])).join(sums, "order_id", "left")
    total = F.col("_sum")
    if keep_empty:
        total = F.when(F.col("_has_lines"), F.col("_sum")).otherwise(F.col("total_price"))
    return joined.select("order_id", "customer_id", total.cast("decimal(18,2)").alias("total_price"))


def calculate_totals(lines: DataFrame, orders: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Price every line from the catalogue and total every order.

    Returns (priced lines, orders with totals). Running it again on its own
    output gives the same tables.
    """
    priced = price_lines(lines, products)
    return priced, total_orders(orders, priced)


def fill_missing_totals(lines: DataFrame, orders: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fill-only job: price only unpriced lines, fill only NULL line totals.

    A NULL unit price takes the catalogue price; a NULL line total becomes
    catalogue price times quantity; other values stay. Every order total is
    then the sum of its lines, NULL for orders without lines.
    """
    cat = products.select("product_id", F.col("price").alias("_price"))
    j = lines.join(cat, "product_id", "left")
    filled = j.select(
        "order_id", "product_id", "quantity",
        F.coalesce("unit_price", "_price").cast("decimal(12,2)").alias("unit_price"),
        F.coalesce(F.col("total_price"), extend_price(F.col("_price"), F.col("quantity")))
        .cast("decimal(18,2)").alias("total_price"))
    return filled, total_orders(orders, filled)


def recalculate_totals(lines: DataFrame, orders: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Overwrite job: fill missing unit prices, overwrite every line total.

    A line total becomes its stored (or newly filled) unit price times
    quantity. Orders with lines get the sum of their totals; orders without
    lines keep their stored total.
    """
    cat = products.select("product_id", F.col("price").alias("_price"))
    j = lines.join(cat, "product_id", "left")
    unit = F.coalesce("unit_price", "_price").cast("decimal(12,2)")
    repriced = j.select("order_id", "product_id", "quantity", unit.alias("unit_price"),
                        extend_price(unit, F.col("quantity")).alias("total_price"))
    return repriced, total_orders(orders, repriced, keep_empty=True)


def unpriceable_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose product has no catalogue price."""
    return (lines.select("order_id", "product_id", "quantity")
            .join(products.where(F.col("price").isNull()).select("product_id", "app"), "product_id")
            .select("order_id", "product_id", "app", "quantity"))


def total_drift(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose stored total differs from the sum of their line totals.

    An order without lines may store NULL or 0.00.
    """
    summed = orders.select("order_id", F.col("total_price").alias("stored_total")).join(
        order_totals(lines).select("order_id", F.col("total").alias("line_total"), "lines"), "order_id", "left")
    empty = F.col("lines").isNull() & (F.coalesce("stored_total", F.lit(0)) == 0)
    return (summed.where(~F.col("stored_total").eqNullSafe(F.col("line_total")) & ~empty)
            .select("order_id", "stored_total", "line_total"))
