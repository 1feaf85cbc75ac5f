"""Price periods and their sales against a row-at-a-time application of all changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import brute
from helpers import rows_of
from tillpoint import schemas
from tillpoint.operators.periods import late_price_corrections
from tillpoint.plans import changes
from tillpoint.plans.state import LoadedState
from tillpoint.sources.tables import TableStore


def test_sales_per_price(spark, sf0001, tmp_path):
    state = LoadedState(spark, sf0001)
    products = {r.product_id: r.asDict() for r in state.products.collect()}
    trace: list[tuple] = []
    brute.apply_all(sf0001, products, {(r.customer_id,): r.asDict() for r in state.customers.collect()},
                    {(r.order_id,): r.asDict() for r in state.orders.collect()},
                    {(r.order_id, r.product_id): r.asDict() for r in state.priced_lines.collect()},
                    {r.zip for r in state.zips.collect()}, trace=trace)
    periods = [[p, None, None, None, None, r["price"], 0, 0] for p, r in products.items()]
    current = {period[0]: period for period in periods}
    for kind, seq, ts, product, value in trace:
        now = current.get(product)
        if kind == "line":
            now[6:] = now[6] + 1, now[7] + (value or 0)
        elif kind == "gone" or now is None or now[5] != value:
            if now is not None:
                now[2], now[4] = seq, ts
                del current[product]
            if kind == "price":
                current[product] = [product, seq, None, ts, None, value, 0, 0]
                periods.append(current[product])
    found = changes.sales_per_price(spark, sf0001, str(tmp_path))
    assert rows_of(found.collect()) == rows_of(map(tuple, periods))
    assert sum(p[6] for p in periods) > 0 and len(periods) > len(products)
    stored = TableStore(spark, str(tmp_path)).read("price_period", schemas.PRICE_PERIOD)
    assert rows_of(stored.collect()) == rows_of(tuple(p[:6]) for p in periods)


def test_late_price_corrections(spark, sf001):
    """Each line's price looked up among all changes in the order in which they were made."""
    state = LoadedState(spark, sf001)
    products = {r.product_id: r.asDict() for r in state.products.collect()}
    sales: dict[tuple, tuple] = {}
    trace: list[tuple] = []
    *_, orders, lines, _ = brute.apply_all(
        sf001, products, {(r.customer_id,): r.asDict() for r in state.customers.collect()},
        {(r.order_id,): r.asDict() for r in state.orders.collect()},
        {(r.order_id, r.product_id): r.asDict() for r in state.priced_lines.collect()},
        {r.zip for r in state.zips.collect()}, trace=trace, sales=sales)
    want = []
    for key, (ts, seq) in sales.items():
        if key not in lines:
            continue
        earlier = [(t[2], t[1], t[4]) for t in trace if t[0] == "price" and t[3] == key[1] and (t[2], t[1]) < (ts, seq)]
        due = max(earlier)[2] if earlier else products.get(key[1], {}).get("price")
        charged, quantity = lines[key]["unit_price"], lines[key]["quantity"]
        if None not in (due, charged) and due != charged:
            want.append((*key, orders[key[:1]]["customer_id"], charged, due,
                         None if quantity is None else (charged - due) * quantity))
    assert rows_of(changes.late_price_corrections(spark, sf001).collect()) == rows_of(want)
    assert want


def test_refund_when_a_price_change_arrives_late(spark):
    """Invented changes: line (1, 5) was sold after the price fell to 2, which became known later."""
    def at(minute):
        return dt.datetime(2026, 1, 1, 12, minute)

    def events(rows, value):
        return spark.createDataFrame(rows, f"applied boolean, role string, seq long, ts timestamp, {value}")

    prices = events([(True, "upd", 20, at(1), 5, (2,)), (True, "upd", 30, at(9), 5, (9,)), (False, "upd", 31, at(2), 5, (7,)),
                     (True, "upd", 21, at(3), 6, (4,))], "product_id long, value struct<price: int>")
    sold = events([(True, "ins", 10, at(3), 1, 5), (True, "ins", 11, at(0), 2, 5), (True, "ins", 22, at(3), 3, 6),
                   (True, "ins", 12, at(3), 4, 5)], "order_id long, product_id long")
    products = spark.createDataFrame([(5, 3), (6, 4)], "product_id long, price int")
    lines = spark.createDataFrame([(1, 5, 2, 3), (2, 5, 1, 3), (3, 6, 1, 4), (4, 5, None, 3), (9, 5, 1, 8)],
                                  "order_id long, product_id long, quantity int, unit_price int").withColumn(
        "unit_price", F.col("unit_price").cast("decimal(12,2)"))
    orders = spark.createDataFrame([(1, 100), (2, 100), (3, None)], "order_id long, customer_id long")
    found = late_price_corrections(products, prices, sold, lines, orders, 4)
    assert rows_of(found.collect()) == rows_of([(1, 5, 100, 3, 2, 2), (4, 5, None, 3, 2, None)])
