"""Change-set jobs against a sequential row-at-a-time application."""

from __future__ import annotations

import pytest

import brute
from helpers import rows_of
from tillpoint.operators import reports
from tillpoint.plans import changes as jobs
from tillpoint.plans.state import LoadedState

FOLDERS = ["sf0001", "odd", "sf001"]


@pytest.fixture(scope="module", params=FOLDERS)
def world(request, spark):
    root = request.getfixturevalue(request.param)
    st = LoadedState(spark, root)
    products = {r.product_id: r.asDict() for r in st.products.collect()}
    customers = {(r.customer_id,): r.asDict() for r in st.customers.collect()}
    orders = {(r.order_id,): r.asDict() for r in st.orders.collect()}
    lines = {(r.order_id, r.product_id): r.asDict() for r in st.priced_lines.collect()}
    zips = {r.zip for r in st.zips.collect()}
    return {"root": root, "state": st, "products": products, "customers": customers,
            "orders": orders, "lines": lines, "zips": zips}


def _products(world):
    changes = brute.valid_changes(world["root"], "product_changes")
    sold = {k[1] for k in world["lines"]}
    return brute.apply_products(changes, world["products"], sold)


def test_apply_product_changes(spark, world):
    state, history, deletes, _ = _products(world)
    got = rows_of(jobs.apply_product_changes(spark, world["root"]).collect())
    assert got == rows_of((v["product_id"], v["app"], v["price"]) for v in state.values())


def test_price_history_log(spark, world):
    _, history, _, _ = _products(world)
    assert rows_of(jobs.price_history_log(spark, world["root"]).collect()) == rows_of(history)


def test_restrict_product_deletes(spark, world):
    _, _, deletes, _ = _products(world)
    assert rows_of(jobs.restrict_product_deletes(spark, world["root"]).collect()) == rows_of(deletes)


def test_apply_customer_changes(spark, world):
    buyers = {o["customer_id"] for o in world["orders"].values()}
    changes = brute.valid_changes(world["root"], "customer_changes")
    state, _ = brute.apply_keyed(changes, world["customers"], ("customer_id",),
                                 lambda k: k[0] not in buyers, lambda a, c: a["zip"] is None or a["zip"] in world["zips"])
    cols = ["customer_id", "first_name", "last_name", "email", "address", "birth_date", "zip"]
    got = rows_of(jobs.apply_customer_changes(spark, world["root"]).collect())
    assert got == rows_of(tuple(v[c] for c in cols) for v in state.values())


def test_apply_order_changes(spark, world):
    known = {k[0] for k in world["customers"]}
    with_lines = {k[0] for k in world["lines"]}
    changes = brute.valid_changes(world["root"], "order_changes")
    state, _ = brute.apply_keyed(changes, world["orders"], ("order_id",),
                                 lambda k: k[0] not in with_lines,
                                 lambda a, c: a["customer_id"] is None or a["customer_id"] in known)
    got = rows_of(jobs.apply_order_changes(spark, world["root"]).collect())
    assert got == rows_of((v["order_id"], v["customer_id"]) for v in state.values())


def _lines(world):
    _, _, _, timeline = _products(world)
    at = brute.product_state_at(timeline, world["products"])
    changes = brute.valid_changes(world["root"], "line_changes")
    orders = {k[0] for k in world["orders"]}
    return changes, at, brute.apply_lines(changes, world["lines"], orders, at)


def test_apply_line_changes(spark, world):
    _, _, (state, _) = _lines(world)
    cols = ["order_id", "product_id", "quantity", "unit_price", "total_price"]
    got = rows_of(jobs.apply_line_changes(spark, world["root"]).collect())
    assert got == rows_of(tuple(v[c] for c in cols) for v in state.values())


def test_price_in_force(spark, world):
    changes, at, _ = _lines(world)
    want = [(c["seq"], c["after"]["product_id"], at(c["after"]["product_id"], c["seq"])[1])
            for c in changes if c["op"] in ("I", "U")]
    assert rows_of(jobs.price_in_force_for_line_changes(spark, world["root"]).collect()) == rows_of(want)


def test_order_totals_after_line_changes(spark, world):
    _, _, (state, applied) = _lines(world)
    touched = set()
    for c in applied:
        for img in (c["before"], c["after"]):
            if img is not None:
                touched.add(img["order_id"])
    base = {r.order_id: r for r in world["state"].totalled_orders.collect()}
    sums = {}
    for (o, _), v in state.items():
        n, s = sums.get(o, (0, None))
        t = v["total_price"]
        sums[o] = (n + 1, s if t is None else (t if s is None else s + t))
    want = []
    for o, r in base.items():
        if o in touched:
            n, s = sums.get(o, (0, None))
            want.append((o, r.customer_id, s if n else 0))
        else:
            want.append((o, r.customer_id, r.total_price))
    got = rows_of(jobs.order_totals_after_line_changes(spark, world["root"]).collect())
    assert got == rows_of(want)


def test_summaries_equal_full_rebuild(spark, world):
    st = world["state"]
    root = world["root"]
    final_lines = jobs.apply_line_changes(spark, root)
    final_products = jobs.apply_product_changes(spark, root)
    final_customers = jobs.apply_customer_changes(spark, root)
    final_orders = jobs.apply_order_changes(spark, root)
    cases = [
        (jobs.summary_after_line_changes(spark, root),
         reports.product_customers(st.products, final_lines, st.orders, st.customers)),
        (jobs.summary_after_product_changes(spark, root),
         reports.product_customers(final_products, st.lines, st.orders, st.customers)),
        (jobs.summary_after_customer_changes(spark, root),
         reports.product_customers(st.products, st.lines, st.orders, final_customers)),
        (jobs.summary_after_order_changes(spark, root),
         reports.product_customers(st.products, st.lines, final_orders, st.customers)),
    ]
    for incremental, full in cases:
        assert rows_of(incremental.collect()) == rows_of(full.collect())


def test_summary_after_all_changes(spark, world):
    P, C, O, L, _ = brute.apply_all(world["root"], world["products"], world["customers"],
                                    world["orders"], world["lines"], world["zips"])
    frame = {
        "products": (P.values(), "product_id bigint, app string, price decimal(12,2)"),
        "customers": (C.values(), "customer_id bigint, first_name string, last_name string, "
                                  "email string, address string, birth_date date, zip int"),
        "orders": (O.values(), "order_id bigint, customer_id bigint"),
        "lines": (L.values(), "order_id bigint, product_id bigint, quantity int, "
                              "unit_price decimal(12,2), total_price decimal(18,2)"),
    }
    dfs = {}
    for name, (rows, schema) in frame.items():
        cols = [c.split()[0] for c in schema.split(", ")]
        dfs[name] = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    want = reports.product_customers(dfs["products"], dfs["lines"], dfs["orders"], dfs["customers"])
    got = jobs.summary_after_all_changes(spark, world["root"])
    assert rows_of(got.collect()) == rows_of(want.collect())
