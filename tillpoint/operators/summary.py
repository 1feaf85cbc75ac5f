"""Keeping the stored buyer summary current without rebuilding it.

A batch of changes can only alter the summary rows of certain products (the
affected set). Those rows are recomputed from the new state, restricted to
the affected products by a semi-join before any aggregation; all other rows
are carried over. The result equals a full rebuild whenever the stored
summary was current before the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillpoint.operators.reports import buyer_lists, buyer_names, product_customers


def refresh_rows(summary: DataFrame, affected: DataFrame, products: DataFrame, lines: DataFrame,
                 orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``summary`` with the rows of ``affected`` product ids recomputed.

    Affected ids missing from ``products`` disappear; new ones appear.
    """
    ids = affected.select("product_id").distinct()
    touched_lines = lines.join(ids, "product_id", "left_semi")
    lists = buyer_lists(buyer_names(touched_lines, orders, customers))
    fresh = (products.join(ids, "product_id", "left_semi").select("product_id", "app")
             .join(lists, "product_id", "left")
             .select("app", "product_id", "customers"))
    kept = summary.join(ids, "product_id", "left_anti").select("app", "product_id", "customers")
    return kept.unionByName(fresh)


def rebuilt_rows(affected: DataFrame, before: tuple[DataFrame, ...], after: tuple[DataFrame, ...]) -> DataFrame:
    """The buyer summary after changes, for callers that have no stored one.

    ``before`` and ``after`` hold the products, lines, orders and customers. The rows of ``affected``
    product ids come from ``after`` and all others from ``before``, so that each product's row is built once.
    ``affected`` is read several times.
    """
    ids = affected.select("product_id").distinct()

    def rows(tables: tuple[DataFrame, ...], how: str) -> DataFrame:
        products, lines, orders, customers = tables
        return product_customers(products.join(ids, "product_id", how), lines.join(ids, "product_id", how), orders, customers)

    return rows(before, "left_anti").unionByName(rows(after, "left_semi"))


def products_of_orders(order_ids: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct product ids with a line in one of ``order_ids``."""
    return (lines.join(order_ids.select("order_id").distinct(), "order_id", "left_semi")
            .select("product_id").distinct())


def orders_of_customers(customer_ids: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct order ids of the given customers."""
    return (orders.join(customer_ids.select("customer_id").distinct(), "customer_id", "left_semi")
            .select("order_id").distinct())
