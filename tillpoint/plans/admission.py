"""Jobs that admit new customers, orders and lines in units (txn_id)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint import schemas
from tillpoint.operators import admission, pricing
from tillpoint.plans.state import StoredLoad
from tillpoint.plans.upkeep import LINE_KEY, accepted_rows, decide


def admit_transactions(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Admit each unit whole or reject it whole against the loaded state.

    Adds the accepted rows to the newest stored customer, orders and order_line tables, or to the loaded
    ones if nothing is stored yet; rows that are there already stay as they are. New lines are priced from
    the catalogue and new orders totalled. Rejected units' rows are written with their reasons.
    """
    state = StoredLoad(spark, root, warehouse)
    store, txn = state.store, state.raw("txn_rows")
    decisions, rejected = decide(txn, state.customers, state.orders, state.products)
    new_customers, new_orders, new_lines = accepted_rows(txn, decisions)
    lines, orders = pricing.calculate_totals(new_lines, new_orders, state.products)
    for name, loaded, new, keys in (("customer", state.customers, new_customers, ["customer_id"]),
                                    ("orders", state.totalled_orders, orders, ["order_id"]),
                                    ("order_line", state.priced_lines, lines, LINE_KEY)):
        schema = schemas.STORED_TABLES[name]
        stored = store.read(name, schema) if store.exists(name) else loaded
        store.write(name, stored.unionByName(new.join(stored.select(keys), keys, "left_anti"), allowMissingColumns=True), schema)
    store.write("rejected_units", rejected)
    return decisions


def admit_dependent_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Admit units in rounds, letting a unit rely on customers admitted earlier."""
    state = StoredLoad(spark, root)
    return admission.admit_in_rounds(state.raw("txn_rows"), state.customers, state.orders,
                                     state.products)
