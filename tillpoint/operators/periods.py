"""Periods in which a product held one price, and what it sold in them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.scan import Scan, as_of, chunk_width, prefix_scan

#: Comes after every negated seq.
AT_LOAD = 1 << 60


def price_periods(products: DataFrame, events: DataFrame, width: Column) -> DataFrame:
    """Each longest stretch of changes over which a product exists at one price.

    ``products`` is the table before the changes, ``events`` the replayed product events. A period that
    began before the changes has no from_seq and from_time, one that lasts no to_seq and to_time. NULL
    is a price of its own.
    """
    begins = F.col("exists_after") & (~F.col("exists_before") | ~F.col("value_before.price").eqNullSafe(F.col("value_after.price")))
    ends = F.col("exists_before") & ~F.col("exists_after")
    bounds = events.where(F.col("applied") & (begins | ends)).select(
        "product_id", "seq", "ts", F.col("exists_after").alias("held"),
        F.when(F.col("exists_after"), F.col("value_after.price")).alias("price"), (-F.col("seq")).alias("backwards"))
    loaded = products.select("product_id", F.lit(None).cast("long").alias("seq"), F.lit(None).cast("timestamp").alias("ts"),
                             F.lit(True).alias("held"), "price", F.lit(AT_LOAD).alias("backwards"))
    # Going backwards, the last bound seen is the next one in time.
    found = prefix_scan(bounds.unionByName(loaded), ["product_id"], "backwards", [Scan("next", F.when(
        F.col("seq").isNotNull(), F.struct("seq", "ts")))], width)
    return found.where("held").select(
        "product_id", F.col("seq").alias("from_seq"), F.col("next.seq").alias("to_seq"),
        F.col("ts").alias("from_time"), F.col("next.ts").alias("to_time"), F.col("price").cast("decimal(12,2)").alias("price"))


def in_force(periods: DataFrame, queries: DataFrame, width: Column) -> DataFrame:
    """``queries`` (product_id, seq, ...) with ``state``: from_seq and price of the period they fall in."""
    state = F.struct("from_seq", "price").alias("state")
    later = periods.where("from_seq is not null").select("product_id", F.col("from_seq").alias("seq"), state)
    first = periods.where("from_seq is null").select("product_id", state)
    return as_of(queries, later, first, ["product_id"], "seq", width)


def sales_per_price(periods: DataFrame, line_events: DataFrame, width: Column) -> DataFrame:
    """The periods with the number of lines inserted for the product in each, and their units."""
    inserts = line_events.where("applied and role = 'ins'").select("product_id", "seq", F.col("value.quantity").alias("quantity"))
    sold = (in_force(periods, inserts, width).groupBy("product_id", F.col("state.from_seq").alias("sold_from"))
            .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units")).withColumnRenamed("product_id", "sold_product"))
    joined = periods.join(sold, (F.col("product_id") == F.col("sold_product"))
                          & F.col("from_seq").eqNullSafe(F.col("sold_from")), "left")
    return joined.select(*periods.columns, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lines", "units")))


def late_price_corrections(products: DataFrame, product_events: DataFrame, line_events: DataFrame, lines: DataFrame,
                           orders: DataFrame, chunks: int) -> DataFrame:
    """Lines whose price would have been another if all changes had arrived in the order they were made.

    ``products`` is the catalogue before the changes, ``lines`` and ``orders`` are as the changes left them.
    A line's sale is the last change that set it; lines that none set are left out.
    """
    moment = F.struct(F.unix_micros("ts").alias("us"), "seq").alias("moment")
    sets = F.col("applied") & F.col("role").isin("ins", "upd", "in")
    price = F.struct(F.col("value.price").cast("decimal(12,2)").alias("price")).alias("state")
    prices = product_events.where(sets).select("product_id", moment, price)
    sales = (line_events.where(sets).select("order_id", "product_id", "seq", moment)
             .groupBy("order_id", "product_id").agg(F.max_by("moment", "seq").alias("moment")))
    loaded = products.select("product_id", F.struct(F.col("price").cast("decimal(12,2)").alias("price")).alias("state"))
    width = chunk_width(prices.select("moment").unionByName(sales.select("moment")), "moment.us", chunks)
    due = as_of(sales, prices, loaded, ["product_id"], "moment", width, position="moment.us")
    charged = lines.select("order_id", "product_id", "quantity", F.col("unit_price").alias("charged"))
    return (due.select("order_id", "product_id", F.col("state.price").alias("due")).join(charged, ["order_id", "product_id"])
            .where("charged <> due").join(orders.select("order_id", "customer_id"), "order_id", "left")
            .select("order_id", "product_id", "customer_id", "charged", "due",
                    ((F.col("charged") - F.col("due")) * F.col("quantity")).cast("decimal(18,2)").alias("refund")))
