"""Derive change sets from a full delivery, for stores that send whole files instead of changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint import schemas
from tillpoint.sources.tables import TableStore, conform

#: Each change set with its table's name and row. Parents come before the rows that need them.
DELIVERED = {"product_changes": ("product", schemas.PRODUCT_ROW), "customer_changes": ("customer", schemas.CUSTOMER_ROW),
             "order_changes": ("orders", schemas.ORDER_ROW), "line_changes": ("order_line", schemas.LINE_ROW)}
#: More than the row ids that Spark gives within one table.
STEP = 10 ** 17


def row_changes(stored: DataFrame, delivered: DataFrame, keys: list[str]) -> DataFrame:
    """(op, before, after, changed) per key whose row differs; both tables have the same columns.

    ``changed`` names the columns that an update alters, in alphabetical order. NULL equals NULL.
    """
    columns = stored.columns
    old, new = (df.select(*keys, F.struct(*columns).alias(image)) for df, image in ((stored, "before"), (delivered, "after")))
    differing = F.array_compact(F.array(*(
        F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in sorted(columns))))
    op = F.when(F.col("before").isNull(), "I").when(F.col("after").isNull(), "D").otherwise("U")
    return (old.join(new, keys, "full").select(op.alias("op"), "before", "after", differing.alias("differing"))
            .where((F.col("op") != "U") | (F.size("differing") > 0))
            .select("op", "before", "after", F.when(F.col("op") == "U", F.col("differing")).alias("changed")))


def changes_from_delivery(store: TableStore, stored: dict[str, DataFrame], delivered: dict[str, DataFrame],
                          after_seq: int = 0) -> DataFrame:
    """Write the four change sets that turn the stored tables into the delivered ones; returns what they alter.

    Both dicts map product, customer, orders and order_line to tables. Inserts and updates of parents are numbered before those
    of the rows that need them, and deletes after these in reverse, all above ``after_seq``, so that no
    reference check refuses one.
    """
    reports = []
    for place, (source, (table, row)) in enumerate(DELIVERED.items()):
        keys = schemas.CHANGE_KEYS[source]
        found = row_changes(conform(stored[table], row), conform(delivered[table], row), keys)
        phase = F.when(F.col("op") == "D", 2 * len(DELIVERED) - 1 - place).otherwise(place)
        seq = F.lit(after_seq + 1) + phase * F.lit(STEP) + F.monotonically_increasing_id()
        numbered = found.select(seq.alias("seq"), F.current_timestamp().alias("ts"), "op", "before", "after", "changed")
        written = store.read(source, version=store.write(source, numbered))
        ids = [F.coalesce(f"after.{k}", f"before.{k}") for k in keys]
        second = ids[1] if len(ids) > 1 else F.lit(None).cast("long")
        reports.append(written.select(F.lit(table).alias("source"), ids[0].alias("id"), second.alias("id2"), "op", "changed"))
    return reduce(DataFrame.unionByName, reports)
