"""Report, pricing, export and search jobs over the loaded state.

Every job takes ``(spark, root)`` plus optional parameters and returns a
DataFrame. Jobs that publish a table write it as a new version in the
warehouse and return what was written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint import schemas
from tillpoint.operators import export, pricing, reports, sales, search
from tillpoint.plans.state import LoadedState
from tillpoint.session import fresh_dir
from tillpoint.sources.tables import TableStore


def _tables(state: LoadedState):
    return state.products, state.lines, state.orders, state.customers


# --- who bought what ---

def product_customers(spark: SparkSession, root: str) -> DataFrame:
    """Per product, its distinct buyer names sorted by last then first name."""
    return reports.product_customers(*_tables(LoadedState(spark, root)))


def customer_products(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_products(*_tables(LoadedState(spark, root)))


def customer_directory(spark: SparkSession, root: str) -> DataFrame:
    state = LoadedState(spark, root)
    return reports.customer_directory(state.customers, state.zips)


def customer_purchase_paths(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_purchase_paths(*_tables(LoadedState(spark, root)))


def product_buyer_paths(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_buyer_paths(*_tables(LoadedState(spark, root)))


def order_line_detail(spark: SparkSession, root: str) -> DataFrame:
    state = LoadedState(spark, root)
    return reports.order_line_detail(state.products, state.lines, state.totalled_orders,
                                     state.customers)


def refresh_product_summary(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the stored buyer summary as a whole new version and return it."""
    state = LoadedState(spark, root, warehouse)
    summary = reports.product_customers(*_tables(state))
    version = state.store.write("product_summary", summary, schemas.PRODUCT_SUMMARY)
    return state.store.read("product_summary", schemas.PRODUCT_SUMMARY, version)


def publish_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the reports as temporary views; returns (view, rows) per view."""
    state = LoadedState(spark, root)
    products, lines, orders, customers = _tables(state)
    priced, totalled = state.totals
    views = {
        "customer_directory": reports.customer_directory(customers, state.zips),
        "customer_products": reports.customer_products(products, lines, orders, customers),
        "product_customers": reports.product_customers(products, lines, orders, customers),
        "order_totals": pricing.order_totals(priced),
        "order_line_detail": reports.order_line_detail(products, lines, totalled, customers),
    }
    counts = []
    for name, df in views.items():
        df.createOrReplaceTempView(name)
        counts.append(spark.table(name).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("view"), "rows"))
    return reduce(DataFrame.unionByName, counts)


# --- pricing and totals ---

def priced_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return LoadedState(spark, root).priced_lines


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    return pricing.order_totals(LoadedState(spark, root).priced_lines)


def unpriceable_lines(spark: SparkSession, root: str) -> DataFrame:
    state = LoadedState(spark, root)
    return pricing.unpriceable_lines(state.lines, state.products)


def calculate_totals(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Price every line and total every order; writes order_line and orders."""
    state = LoadedState(spark, root, warehouse)
    priced, totalled = state.totals
    state.store.write("order_line", priced, schemas.ORDER_LINE)
    version = state.store.write("orders", totalled, schemas.ORDERS)
    return state.store.read("orders", schemas.ORDERS, version).select(
        "order_id", "customer_id", "total_price")


def _write_totals(store: TableStore, lines: DataFrame, orders: DataFrame) -> DataFrame:
    store.write("order_line", lines, schemas.ORDER_LINE)
    version = store.write("orders", orders, schemas.ORDERS)
    return store.read("orders", schemas.ORDERS, version).select(
        "order_id", "customer_id", "total_price")


def fill_missing_totals(store: TableStore, lines: DataFrame, orders: DataFrame,
                        products: DataFrame) -> DataFrame:
    """Fill-only totals job on stored, partly priced tables.

    ``lines`` and ``orders`` are the stored order_line and orders tables;
    only their gaps are filled from the catalogue ``products``. Writes new
    order_line and orders versions and returns the orders written.
    """
    filled, totalled = pricing.fill_missing_totals(lines, orders, products)
    return _write_totals(store, filled, totalled)


def recalculate_totals(store: TableStore, lines: DataFrame, orders: DataFrame,
                       products: DataFrame) -> DataFrame:
    """Overwrite totals job on stored, partly priced tables.

    Missing unit prices come from the catalogue, every line total is
    recomputed from the stored unit price, and orders without lines keep
    their stored total. Writes new order_line and orders versions.
    """
    repriced, totalled = pricing.recalculate_totals(lines, orders, products)
    return _write_totals(store, repriced, totalled)


# --- sales analysis ---

def bought_together(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per product, the ``k`` products most often bought in the same order."""
    return sales.bought_together(LoadedState(spark, root).lines, k)


def recommend_apps(spark: SparkSession, root: str, n: int = 5, k: int = 10) -> DataFrame:
    """The ``n`` apps to offer each customer next, from the ``k`` best companions of what they have."""
    state = LoadedState(spark, root)
    return sales.recommend_apps(sales.bought_together(state.lines, k), state.lines, state.orders, state.products, n)


def sales_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Orders, buyers and revenue by state, city and zip code, with subtotals."""
    state = LoadedState(spark, root)
    return sales.sales_by_region(state.totalled_orders, state.customers, state.zips)


# --- documents ---

def order_items(spark: SparkSession, root: str) -> DataFrame:
    state = LoadedState(spark, root)
    return export.order_items(state.orders, state.lines, state.products)


def customer_documents(spark: SparkSession, root: str) -> DataFrame:
    state = LoadedState(spark, root)
    return export.customer_documents(state.customers, state.totalled_orders, state.lines,
                                     state.products)


def export_customer_json(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the documents as JSON Lines into a new folder and read them back.

    Without ``target``, a new folder in the shared work folder is used.
    """
    target = target or fresh_dir(spark, "customer-json")
    export.export_json_lines(customer_documents(spark, root), target)
    return spark.read.text(target)


# --- lookup and search ---

def find_products(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    products = LoadedState(spark, root).products
    wanted = F.lit(name) if name is not None else search.first_product_app(products)
    return search.find_products(products, wanted)


def find_products_prefix(spark: SparkSession, root: str, prefix: str | None = None) -> DataFrame:
    products = LoadedState(spark, root).products
    wanted = (F.lit(prefix) if prefix is not None
              else F.substring(search.first_product_app(products), 1, 3))
    return search.find_products_prefix(products, wanted)


def buyer_token_index(spark: SparkSession, root: str) -> DataFrame:
    return search.buyer_token_index(product_customers(spark, root))


def _terms(spark: SparkSession, state: LoadedState, terms: list[str] | None) -> DataFrame:
    if terms is not None:
        words = spark.createDataFrame([(t,) for t in terms], "word string")
    else:
        first = state.customers.agg(F.min_by(F.struct("first_name", "last_name"),
                                             "customer_id").alias("c"))
        words = first.select(F.explode(F.array("c.first_name", "c.last_name")).alias("word"))
    return search.search_terms(words.where(F.col("word").isNotNull()))


def search_buyers_any(spark: SparkSession, root: str, terms: list[str] | None = None) -> DataFrame:
    """Products whose buyer list has any of the words (default: the first customer's name)."""
    state = LoadedState(spark, root)
    index = search.buyer_token_index(reports.product_customers(*_tables(state)))
    return search.search_any(index, _terms(spark, state, terms))


def search_buyers_all(spark: SparkSession, root: str, terms: list[str] | None = None) -> DataFrame:
    state = LoadedState(spark, root)
    index = search.buyer_token_index(reports.product_customers(*_tables(state)))
    return search.search_all(index, _terms(spark, state, terms))


def approx_buyers_per_product(spark: SparkSession, root: str) -> DataFrame:
    state = LoadedState(spark, root)
    return search.approx_buyers(state.lines, state.orders)
