"""Runs over kept tables against a row-at-a-time application, with the changes split over more runs."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest

import brute
from tillpoint.plans import admission
from tillpoint.plans.state import LoadedState


@pytest.fixture(scope="module")
def start(spark, sf0001):
    state = LoadedState(spark, sf0001)
    return ({r.product_id: r.asDict() for r in state.products.collect()},
            {(r.customer_id,): r.asDict() for r in state.customers.collect()},
            {(r.order_id,): r.asDict() for r in state.orders.collect()},
            {(r.order_id, r.product_id): r.asDict() for r in state.priced_lines.collect()},
            {r.zip for r in state.zips.collect()})


def test_admission(spark, sf0001, start):
    products, customers, orders, lines, _ = start
    decisions, units, new_customers, new_orders, new_lines = brute.admit(sf0001, products, customers, orders)
    warehouse = tempfile.mkdtemp(prefix="admission-test-")
    for _ in range(2):  # a second run finds the rows stored and adds nothing
        found = admission.admit_transactions(spark, sf0001, warehouse).collect()
        assert {r.txn_id: tuple(r)[1:] for r in found} == decisions
        stored = {t: spark.read.parquet(max(Path(warehouse, t).glob("v=*"), key=lambda p: int(p.name[2:])).as_posix())
                  for t in ("customer", "orders", "order_line", "rejected_units")}
        assert stored["customer"].count() == len(customers) + len(new_customers)
        assert stored["orders"].count() == len(orders) + len(new_orders)
        assert stored["order_line"].count() == len(lines) + len(new_lines)
        assert {r.txn_id for r in stored["rejected_units"].collect()} == {t for t, d in decisions.items() if not d[0]}
