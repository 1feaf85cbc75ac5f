"""Buyer summary rows after changes, each built once."""

from __future__ import annotations

from tillpoint.operators import summary


def test_rebuilt_rows_take_affected_products_from_the_new_tables(spark):
    products = spark.createDataFrame([(1, "Chess"), (2, "Notes"), (3, "Maps")], "product_id long, app string")
    lines = spark.createDataFrame([(10, 1), (10, 2), (11, 3)], "order_id long, product_id long")
    orders = spark.createDataFrame([(10, 7), (11, 8)], "order_id long, customer_id long")
    names = "customer_id long, first_name string, last_name string"
    old = spark.createDataFrame([(7, "Ann", "Nash"), (8, "Bo", "Reed")], names)
    new = spark.createDataFrame([(7, "Ann", "Moor"), (8, "Bo", "Reed")], names)
    left = products.where("product_id <> 3").union(spark.createDataFrame([(4, "Radio")], products.schema))
    affected = spark.createDataFrame([(1,), (1,), (3,), (4,)], "product_id long")
    rows = summary.rebuilt_rows(affected, (products, lines, orders, old), (left, lines, orders, new))
    # Product 2 is not affected and keeps its row, 3 is gone, 4 is new.
    assert sorted(map(tuple, rows.collect())) == [("Chess", 1, "Ann Moor"), ("Notes", 2, "Ann Nash"), ("Radio", 4, None)]
