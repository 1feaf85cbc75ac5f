"""Which products have lines, and how order rows are dealt."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillpoint.operators import ingest


def test_sold_products_are_those_with_lines(spark):
    units = spark.createDataFrame([(1, 5), (1, 5), (2, 6), (9, 7), (None, 7), (1, None), (1, 8)], "order_id long, product_id long")
    orders = spark.createDataFrame([(1,), (2,)], "order_id long")
    products = spark.createDataFrame([(5,), (6,), (7,)], "product_id long")
    found = {r.product_id for r in ingest.sold_products(units, orders, products).collect()}
    assert found == {5, 6} == {r.product_id for r in ingest.rollup_order_lines(units, orders, products).rows.collect()}


def test_order_rows_are_looked_up_in_a_set_number_of_tasks(spark):
    customers = spark.range(1000).select(F.col("id").alias("customer_id"))
    order_file = spark.range(5000).select(F.col("id").alias("order_id"), F.when(F.col("id") % 5 > 0, F.col("id") % 1001).alias("customer_id"),
                                          F.lit("a").alias("src_file"), F.col("id").alias("line_no"))
    loaded = ingest.load_orders(order_file, customers)
    assert loaded.rows.count() + loaded.rejects.count() == 5000
    assert loaded.rows.where("customer_id is null").count() == 1000
    plan = loaded.rows._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan


def test_more_rows_take_more_tasks(spark, monkeypatch):
    units = spark.range(200).selectExpr("id % 50 AS order_id", "1L AS product_id")
    monkeypatch.setattr(ingest, "TASK_ROWS", 10)
    dealt = ingest.dealt_by_order(units)
    assert dealt.rdd.getNumPartitions() == 20
    assert dealt.count() == 200
