"""Changes derived from a full delivery turn the stored tables into the delivered ones."""

from __future__ import annotations

import pyarrow.parquet as pq

import brute
from tillpoint.plans.delivery import DELIVERED, changes_from_delivery
from tillpoint.sources.tables import TableStore

# Invented tables. In the new ones, customer 1 leaves after order 10 goes to the new customer 3, product 6
# leaves with its line, and order 11 leaves with its lines.
OLD = {"product": [(5, "Maps", 1), (6, "Chess", None)],
       "customer": [(1, "Ann", None, None, None, None, 2135), (2, "Bo", "Li", "b@x", None, None, None)],
       "orders": [(10, 1), (11, 2), (12, None)], "order_line": [(10, 6, 1), (11, 5, 2), (12, 5, None)]}
NEW = {"product": [(5, "maps", 2), (7, None, 3)],
       "customer": [(2, "Bo", "Li", "b@x", None, None, None), (3, "Cy", None, None, None, None, 2135)],
       "orders": [(10, 3), (12, None), (13, 3)], "order_line": [(10, 7, 1), (12, 5, 4), (13, 5, 1)]}


def _tables(spark, rows: dict) -> dict:
    shapes = {table: row for table, row in DELIVERED.values()}
    plain = {t: ", ".join(f"{f.name} {'int' if f.name == 'price' else f.dataType.simpleString()}" for f in s) for t, s in shapes.items()}
    return {t: spark.createDataFrame(rows[t], plain[t]) for t in rows}


def test_delivery(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    found = changes_from_delivery(store, _tables(spark, OLD), _tables(spark, NEW), after_seq=50)
    assert {(r.source, r.id, r.id2, r.op, tuple(r.changed or ())) for r in found.collect()} == {
        ("product", 5, None, "U", ("app", "price")), ("product", 6, None, "D", ()), ("product", 7, None, "I", ()),
        ("customer", 1, None, "D", ()), ("customer", 3, None, "I", ()), ("orders", 10, None, "U", ("customer_id",)),
        ("orders", 11, None, "D", ()), ("orders", 13, None, "I", ()), ("order_line", 10, 6, "D", ()),
        ("order_line", 10, 7, "I", ()), ("order_line", 11, 5, "D", ()), ("order_line", 12, 5, "U", ("quantity",)),
        ("order_line", 13, 5, "I", ())}

    # Applied one at a time, none is refused.
    for source in DELIVERED:
        pq.write_table(store.read(source).drop("changed").toArrow(), tmp_path / f"{source}.parquet")
    names = {table: row.fieldNames() for table, row in DELIVERED.values()}
    keyed = {t: {tuple(r[:2 if t == "order_line" else 1]): dict(zip(names[t], r)) for r in rows} for t, rows in OLD.items()}
    products = {k[0]: r for k, r in keyed["product"].items()}
    after = brute.apply_all(str(tmp_path), products, keyed["customer"], keyed["orders"], keyed["order_line"], {2135})
    for table, rows in zip(("product", "customer", "orders", "order_line"), after):
        assert sorted(tuple(r[c] for c in names[table]) for r in rows.values()) == sorted(NEW[table]), table


def test_equal_delivery_gives_no_changes(spark, tmp_path):
    tables = _tables(spark, OLD)
    assert changes_from_delivery(TableStore(spark, str(tmp_path)), tables, tables).isEmpty()
