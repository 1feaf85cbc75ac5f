"""First load: typed, key-checked tables from the raw file contents.

Every step returns the accepted rows and the rejected rows (in the rejects
shape), so accepted plus rejected always equals the input.

Duplicate keys are resolved without a per-key window: identical rows are
counted first (map-side partial aggregation), the winner of each key is a
``min`` over a struct, and losers are re-expanded to one reject row per
input row. A key that repeats on a third of all rows therefore never lands
in one task as a sorted group.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.text import empty_to_null, parse_money, parse_us_date, parse_zip

POSITION = ["src_file", "line_no"]


@dataclass
class Loaded:
    """Accepted rows of a load step and the rejects it produced."""

    rows: DataFrame
    rejects: DataFrame


def reject_rows(df: DataFrame, source: str, id_col: str, reason: Column,
                positioned: bool = True) -> DataFrame:
    """Rows of ``df`` in the rejects shape."""
    src = F.col("src_file") if positioned else F.lit(None).cast("string")
    line = F.col("line_no") if positioned else F.lit(None).cast("bigint")
    return df.select(F.lit(source).alias("source"), src.alias("src_file"),
                     line.alias("line_no"), F.col(id_col).cast("bigint").alias("id"),
                     reason.alias("reason"))


def _null_safe_equal(cols: list[str], prefix: str) -> Column:
    return reduce(lambda a, b: a & b,
                  [F.col(c).eqNullSafe(F.col(f"{prefix}.{c}")) for c in cols])


def keep_first(df: DataFrame, key: list[str], source: str, id_col: str,
               order: list[str] = POSITION) -> Loaded:
    """One row per key: the one with the smallest ``order``; the rest are duplicates.

    Exact copies of the winning row are duplicates too. Rows with a NULL key
    are rejected as such.
    """
    cols = df.columns
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    counted = (df.where(~null_key)
               .groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")))
    rest = [c for c in cols if c not in key and c not in order]
    # The winners need one aggregation of the rows themselves; only the rejects need copies counted.
    first = df.where(~null_key).groupBy(*key).agg(F.min(F.struct(*order, *rest)).alias("_first"))
    winners = first.select(*key, "_first.*").select(*cols)
    joined = counted.join(first, key)
    is_first = _null_safe_equal(order + rest, "_first")
    losers = (joined
              .withColumn("_n", F.when(is_first, F.col("_copies") - 1).otherwise(F.col("_copies")))
              .where(F.col("_n") > 0)
              .withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int")))))
    rejects = reject_rows(losers, source, id_col, F.lit("duplicate key")).unionByName(
        reject_rows(df.where(null_key), source, id_col, F.lit("NULL key")))
    return Loaded(winners, rejects)


def parse_product_rows(product_file: DataFrame) -> DataFrame:
    """Raw catalogue rows with app normalised and price parsed (``price_ok``)."""
    price, ok = parse_money(F.col("price"))
    return product_file.select(
        "product_id", empty_to_null(F.col("app")).alias("app"),
        F.col("price").alias("price_raw"), price.alias("price"), ok.alias("price_ok"),
        "src_file", "line_no")


def load_products(product_file: DataFrame) -> Loaded:
    """Typed catalogue, one row per product id; bad prices and duplicates rejected."""
    parsed = parse_product_rows(product_file)
    bad = reject_rows(parsed.where(~F.col("price_ok")), "product_file", "product_id",
                      F.lit("bad price"))
    kept = keep_first(parsed.where(F.col("price_ok"))
                      .select("product_id", "app", "price", "src_file", "line_no"),
                      ["product_id"], "product_file", "product_id")
    return Loaded(kept.rows, bad.unionByName(kept.rejects))


def parse_customer_rows(customer_file: DataFrame) -> DataFrame:
    """Raw customer rows with empty text as NULL and zip and birth date parsed."""
    zip_value, zip_ok = parse_zip(F.col("zip"))
    birth, birth_ok = parse_us_date(F.col("birth_date"))
    text = ["first_name", "last_name", "email", "address", "city", "state"]
    return customer_file.select(
        "customer_id", *[empty_to_null(F.col(c)).alias(c) for c in text],
        zip_value.alias("zip"), birth.alias("birth_date"),
        zip_ok.alias("zip_ok"), birth_ok.alias("birth_ok"), "src_file", "line_no")


def load_customers(customer_file: DataFrame) -> Loaded:
    """Typed customers (with city and state), one row per customer id."""
    parsed = parse_customer_rows(customer_file)
    good = F.col("zip_ok") & F.col("birth_ok")
    reason = F.concat_ws("; ", F.when(~F.col("zip_ok"), F.lit("bad zip")),
                         F.when(~F.col("birth_ok"), F.lit("bad date")))
    bad = reject_rows(parsed.where(~good), "customer_file", "customer_id", reason)
    cols = ["customer_id", "first_name", "last_name", "email", "address", "city", "state",
            "zip", "birth_date", "src_file", "line_no"]
    kept = keep_first(parsed.where(good).select(*cols), ["customer_id"],
                      "customer_file", "customer_id")
    return Loaded(kept.rows, bad.unionByName(kept.rejects))


#: Rows that one task looks up or counts. What it keeps in memory then doesn't grow with the files.
TASK_ROWS = 1_000_000


def dealt(rows: DataFrame, key: str) -> DataFrame:
    """Rows dealt by ``key`` over as many tasks as set, or more if there are too many rows for these.

    Ids shrink so well when shuffled that Spark, going by bytes, would merge
    partitions until one task counts tens of millions of orders.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(tasks, -(-rows.count() // TASK_ROWS)), key)


def dealt_by_order(units: DataFrame) -> DataFrame:
    return dealt(units, "order_id")


def load_orders(order_file: DataFrame, customers: DataFrame) -> Loaded:
    """Orders whose buyer is NULL or a loaded customer, one row per order id."""
    buyers = customers.select(F.col("customer_id").alias("_buyer")).withColumn("_known", F.lit(True))
    # Orders without a buyer need no look-up, for which they would all meet in one task.
    checked = (dealt(order_file.where(F.col("customer_id").isNotNull()), "customer_id")
               .join(buyers, F.col("customer_id") == F.col("_buyer"), "left")
               .unionByName(order_file.where(F.col("customer_id").isNull()), allowMissingColumns=True))
    orphan = F.col("customer_id").isNotNull() & F.col("_known").isNull()
    bad = reject_rows(checked.where(orphan), "order_file", "order_id", F.lit("missing parent customer"))
    kept = keep_first(checked.where(~orphan).select(*order_file.columns), ["order_id"],
                      "order_file", "order_id")
    return Loaded(kept.rows.select("order_id", "customer_id", "src_file", "line_no"),
                  bad.unionByName(kept.rejects))


def rollup_order_lines(units: DataFrame, orders: DataFrame, products: DataFrame) -> Loaded:
    """One line per (order, product) with quantity = number of accepted unit rows.

    Unit rows are counted per pair before any join, so the joins see one row
    per distinct pair. They are dealt by order first: most pairs are rare, so
    that counting them while reading would only fill memory, and the lines of
    an order then lie where its order row is joined.
    """
    pairs = dealt_by_order(units).groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("_units"))
    known_orders = orders.select(F.col("order_id").alias("_o")).withColumn("_order_ok", F.lit(True))
    known_products = products.select(F.col("product_id").alias("_p")).withColumn("_product_ok", F.lit(True))
    checked = (pairs
               .join(known_orders, pairs.order_id == known_orders._o, "left")
               .join(known_products, pairs.product_id == known_products._p, "left"))
    null_key = F.col("order_id").isNull() | F.col("product_id").isNull()
    reason = (F.when(null_key, F.lit("NULL key"))
              .when(F.col("_order_ok").isNull(), F.lit("missing parent order"))
              .when(F.col("_product_ok").isNull(), F.lit("missing parent product")))
    checked = checked.withColumn("_reason", reason)
    lines = (checked.where(F.col("_reason").isNull())
             .select("order_id", "product_id", F.col("_units").cast("int").alias("quantity")))
    bad = (checked.where(F.col("_reason").isNotNull())
           .withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_units").cast("int")))))
    rejects = reject_rows(bad, "order_unit_file", "order_id", F.col("_reason"), positioned=False)
    return Loaded(lines, rejects)


def sold_products(units: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """The product ids for which :func:`rollup_order_lines` makes a line, found without making any."""
    ordered = (dealt_by_order(units).join(orders.select("order_id"), "order_id", "left_semi")
               .select("product_id").distinct())
    return ordered.join(products.select("product_id"), "product_id", "left_semi")


def _zip_pair_order() -> Column:
    # NULL sorts after any text, for city first, then state.
    return F.struct(F.col("city").isNull(), F.col("city"), F.col("state").isNull(), F.col("state"))


def extract_zips(customers: DataFrame) -> DataFrame:
    """One (zip, city, state) per zip: the smallest pair among its customers."""
    pairs = customers.where(F.col("zip").isNotNull()).select("zip", "city", "state")
    best = pairs.groupBy("zip").agg(F.min(_zip_pair_order()).alias("_p"))
    return best.select("zip", F.col("_p.city").alias("city"), F.col("_p.state").alias("state"))


def zip_conflicts(customers: DataFrame, zips: DataFrame) -> DataFrame:
    """Each (zip, city, state) spelling that lost to the kept one, with its customer count."""
    counted = (customers.where(F.col("zip").isNotNull())
               .groupBy("zip", "city", "state").agg(F.count(F.lit(1)).alias("customers")))
    kept = zips.select("zip", F.col("city").alias("_kc"), F.col("state").alias("_ks"))
    joined = counted.join(kept, "zip")
    same = F.col("city").eqNullSafe(F.col("_kc")) & F.col("state").eqNullSafe(F.col("_ks"))
    return joined.where(~same).select("zip", "city", "state", "customers")


def customer_table(customers: DataFrame) -> DataFrame:
    """The stored customer table: loaded customers without city and state."""
    return customers.select("customer_id", "first_name", "last_name", "email", "address",
                            "birth_date", "zip")
