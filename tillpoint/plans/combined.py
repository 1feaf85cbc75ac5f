"""All four change sets applied together, in one global seq order.

When the product, customer, order and line changes interleave, a change's
checks read the state that every earlier change of every table left:

* a line insert or update needs its order and its product to exist at that
  moment, and takes the product's price in force then;
* an order insert or update needs a NULL buyer or a customer existing then;
* a customer insert or update needs a NULL zip or one in the zip table, which
  no change alters;
* a product delete (or key move) is refused while the product has a line,
  or once it has a logged price change; a customer delete while the
  customer has an order; an order delete while the order has a line.

Each table is replayed on its own (see :mod:`tillpoint.operators.replay`)
given its ``ok`` flags; the flags are then recomputed from the other
tables' replays by lookups (existence, price) and running counts
(lines per product and per order, orders per customer) over the global seq
axis. This repeats until no flag changes. A flag at seq ``s`` depends only
on changes before ``s``, so the stable flags are exactly those of applying
the changes one at a time, and they are reached after as many rounds as the
longest chain of dependent decisions.

What the start tables say about a change, such as the starting row of its
key, is joined to it once, before the first round. The rounds then read
changes only, however large the tables are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint import schemas
from tillpoint.functions.text import extend_price
from tillpoint.operators import summary
from tillpoint.operators.replay import Replayed, change_events, replay, with_start
from tillpoint.operators.scan import Scan, last_before, prefix_scan, width_for
from tillpoint.session import checkpoint_dir

ADDS = ("ins", "upd", "in")
REMOVES = ("del", "out")


def price_changed(before: Column, after: Column) -> Column:
    return before["price"].isNotNull() & after["price"].isNotNull() & (before["price"] != after["price"])


def logged_prices(events: DataFrame) -> DataFrame:
    """Price history rows of the applied updates in replayed product events.

    An update that also changes the product id is logged under the new id.
    """
    logged = events.where(F.col("role").isin("upd", "out") & F.col("applied")
                          & price_changed(F.col("value_before"), F.col("value")))
    return logged.select(F.col("seq").alias("id"), F.col("value.product_id").alias("product_id"),
                         F.col("ts").alias("change_time"),
                         F.col("value_before.price").alias("old_price"),
                         F.col("value.price").alias("new_price"))


@dataclass
class Tables:
    """A state of the stored tables (lines priced) and the history's products."""

    products: DataFrame
    customers: DataFrame
    orders: DataFrame
    lines: DataFrame
    zips: DataFrame
    history_products: DataFrame | None = None


def count_before(queries: DataFrame, deltas: DataFrame, key: str, width: Column | dict[str, Column] | None) -> DataFrame:
    """``queries`` with ``n``: the sum of ``d`` over deltas (seq, <key>, d) of their key with a smaller seq."""
    moment, width = F.col("seq") * 2, width_for(width, [key])
    deltas = deltas.join(queries.select(key).distinct(), key, "left_semi")
    both = queries.withColumns({"_o": moment, "_q": F.lit(True)}).unionByName(
        deltas.select(key, "d", (moment + 1).alias("_o"), F.lit(False).alias("_q")), allowMissingColumns=True)
    scanned = prefix_scan(both, [key], "_o", [Scan("n", F.coalesce("d", F.lit(0)), "sum")],
                          width if width is None else width * 2)
    return scanned.where("_q").drop("_o", "_q", "d")


def _timeline(rep: Replayed, key: str, state: Column) -> DataFrame:
    """(<key>, seq, state) of every applied event: what the key holds from then on."""
    return rep.events.where(F.col("applied")).select(key, "seq", state.alias("state"))


def _line_deltas(lines: Replayed) -> DataFrame:
    role = F.col("role")
    return lines.events.where(F.col("applied") & role.isin("ins", "in", "del", "out")).select(
        "seq", "order_id", "product_id",
        F.when(role.isin("ins", "in"), F.lit(1)).otherwise(F.lit(-1)).cast("bigint").alias("d"))


def _order_deltas(orders: Replayed) -> DataFrame:
    """What applied order events add to their old and new buyers' numbers of orders."""
    role = F.col("role")
    applied = orders.events.where(F.col("applied"))

    def side(value: str, roles: tuple[str, ...], d: int) -> DataFrame:
        return applied.where(role.isin(*roles)).select(
            "seq", F.col(f"{value}.customer_id").alias("customer_id"), F.lit(d).cast("bigint").alias("d"))

    return (side("value", ("ins", "in", "upd"), 1).unionByName(side("value_before", ("del", "out", "upd"), -1))
            .where(F.col("customer_id").isNotNull()))


#: The tables whose replays the checks of each table read, in the order in which tables are replayed.
READS = {"product_changes": {"line_changes"},
         "customer_changes": {"order_changes"},
         "order_changes": {"customer_changes", "line_changes"},
         "line_changes": {"order_changes", "product_changes"}}


class CombinedReplay:
    """Replay the valid changes of all four tables over ``start``."""

    def __init__(self, start: Tables, valid: dict[str, DataFrame], width: Column | dict[str, Column] | None):
        self.start = start
        self.width = width
        self.valid = valid
        checkpoint_dir(start.products.sparkSession)

    # --- the start ---

    def _start_rows(self, source: str) -> DataFrame:
        """(<keys>, row) of the table that ``source`` changes."""
        rows, schema = {"product_changes": (self.start.products, schemas.PRODUCT),
                        "customer_changes": (self.start.customers, schemas.CUSTOMER),
                        "order_changes": (self.start.orders, schemas.ORDER_ROW),
                        "line_changes": (self.start.lines, schemas.ORDER_LINE)}[source]
        return rows.select(*schemas.CHANGE_KEYS[source], F.struct(*schema.fieldNames()).alias("row"))

    def _begin(self, source: str) -> DataFrame:
        """The events of one table with all that their checks need of the start tables.

        ``held`` counts the start rows that forbid removing the key; ``known``
        says whether the parent that an insert or update names was there.
        """
        s, keys = self.start, schemas.CHANGE_KEYS[source]
        events = with_start(change_events(self.valid[source], keys), self._start_rows(source), keys,
                            source in ("product_changes", "order_changes"))

        def held(rows: DataFrame, key: str) -> DataFrame:
            counts = (rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("held")))
            return events.join(counts, key, "left").withColumn("held", F.coalesce("held", F.lit(0)))

        def named(rows: DataFrame, key: str, to: DataFrame) -> DataFrame:
            parents = rows.select(F.col(key).alias("_parent"), F.lit(True).alias("known"))
            return (to.join(parents, F.col(f"value.{key}") == F.col("_parent"), "left").drop("_parent")
                    .withColumn("known", F.coalesce("known", F.col(f"value.{key}").isNull())))

        if source == "product_changes":
            holders = s.lines.select("product_id")
            if s.history_products is not None:
                holders = holders.unionByName(s.history_products.select("product_id"))
            events = held(holders, "product_id")
        elif source == "customer_changes":
            events = named(s.zips, "zip", held(s.orders, "customer_id"))
        elif source == "order_changes":
            events = named(s.customers, "customer_id", held(s.lines, "order_id"))
        else:
            orders = s.orders.select("order_id", F.lit(True).alias("known"))
            products = s.products.select("product_id", F.struct(
                F.lit(True).alias("exists"), F.col("price").alias("price")).alias("catalogue"))
            events = (events.join(orders, "order_id", "left").join(products, "product_id", "left")
                      .withColumn("known", F.coalesce("known", F.lit(False))))
        return events.checkpoint(eager=True)

    # --- one round ---

    def _removable(self, events: DataFrame, key: str, deltas: DataFrame | None) -> DataFrame:
        """Deletes and key moves with ``ok``: no row refers to the key at that moment."""
        removes = events.where(F.col("role").isin(*REMOVES))
        removes = (removes.withColumn("n", F.lit(0)) if deltas is None
                   else count_before(removes, deltas, key, self.width))
        return removes.withColumn("ok", F.col("held") + F.col("n") == 0).drop("n")

    def _checked_lines(self, events: DataFrame, reps: dict[str, Replayed]) -> DataFrame:
        """Inserts, updates and move targets need their order and product, and take the product's price."""
        role = F.col("role")
        adds = events.where(role.isin(*ADDS))
        catalogue = F.struct(F.col("exists_after").alias("exists"),
                             F.when(F.col("exists_after"), F.col("value_after.price")).alias("price"))
        adds = last_before(adds, _timeline(reps["order_changes"], "order_id", F.col("exists_after")),
                           ["order_id"], "seq", self.width, "state").withColumnRenamed("state", "_order")
        adds = last_before(adds, _timeline(reps["product_changes"], "product_id", catalogue),
                           ["product_id"], "seq", self.width).withColumn("state", F.coalesce("state", "catalogue"))
        price = F.col("state.price")
        value = F.struct(F.col("order_id"), F.col("product_id"), F.col("value.quantity").alias("quantity"),
                         price.cast("decimal(12,2)").alias("unit_price"),
                         extend_price(price, F.col("value.quantity")).alias("total_price"))
        adds = (adds.withColumn("ok", F.coalesce("_order", "known") & F.coalesce("state.exists", F.lit(False)))
                .withColumn("value", value).drop("_order", "state"))
        removes = events.where(role.isin(*REMOVES)).withColumn("ok", F.lit(True)).withColumn(
            "value", F.lit(None).cast(adds.schema["value"].dataType))
        return adds.unionByName(removes)

    def _checked(self, source: str, events: DataFrame, reps: dict[str, Replayed]) -> DataFrame:
        """``events`` with ``ok`` (and the price of lines) as the replays so far have it."""
        role = F.col("role")
        lines = _line_deltas(reps["line_changes"]) if "line_changes" in reps else None
        if source == "line_changes":
            return self._checked_lines(events, reps)
        adds = events.where(role.isin(*ADDS))
        if source == "product_changes":
            return adds.withColumn("ok", F.lit(True)).unionByName(self._removable(events, "product_id", lines))
        if source == "customer_changes":
            orders = _order_deltas(reps["order_changes"]) if "order_changes" in reps else None
            return adds.withColumn("ok", F.col("known")).unionByName(self._removable(events, "customer_id", orders))
        buyer = F.col("value.customer_id")
        buyers = _timeline(reps["customer_changes"], "customer_id", F.col("exists_after")).withColumnRenamed(
            "customer_id", "_buyer")
        bought = (last_before(adds.where(buyer.isNotNull()).withColumn("_buyer", buyer), buyers, ["_buyer"], "seq",
                              width_for(self.width, ["customer_id"]))
                  .withColumn("ok", F.coalesce("state", "known")).drop("_buyer", "state"))
        return (bought.unionByName(adds.where(buyer.isNull()).withColumn("ok", F.lit(True)))
                .unionByName(self._removable(events, "order_id", lines)))

    def _replay(self, source: str, events: DataFrame) -> Replayed:
        return replay(events, self._start_rows(source), schemas.CHANGE_KEYS[source], self.width,
                      log_condition=price_changed if source == "product_changes" else None,
                      with_values=source == "order_changes")

    @cached_property
    def replays(self) -> dict[str, Replayed]:
        """Replays under stable flags.

        A table is checked again once a table that its checks read was
        replayed, and replayed again only if that changed a flag or a price.
        """
        reps: dict[str, Replayed] = {}
        present, waiting = set(), set(READS)
        while waiting:  # ends: every decision depends on changes with a smaller seq only
            for source in [s for s in READS if s in waiting]:
                waiting.discard(source)
                if source not in reps:
                    events = self._begin(source)
                    if not events.isEmpty():
                        present.add(source)
                    events = self._checked(source, events, reps)
                else:
                    before = F.struct("ok", "value").alias("_before")
                    events = reps[source].events.select("*", before).drop(
                        "ok", "exists_before", "applied", "exists_after", "value_before", "value_after")
                    events = self._checked(source, events, reps).checkpoint(eager=True)
                    if events.where(~F.col("_before").eqNullSafe(F.struct("ok", "value"))).isEmpty():
                        continue
                    events = events.drop("_before")
                reps[source] = self._replay(source, events)
                waiting |= {s for s in present if source in READS[s]}
        return reps

    # --- results ---

    def table(self, source: str) -> DataFrame:
        return self.replays[source].table.select("row.*")

    @cached_property
    def final(self) -> Tables:
        """The four tables after the last change; order totals kept current."""
        return self.final_with(self.table("line_changes"))

    def final_with(self, lines: DataFrame) -> Tables:
        """The four tables after the last change, for callers that have stored its ``lines``."""
        return Tables(self.table("product_changes"), self.table("customer_changes"), self._totalled_orders(lines),
                      lines, self.start.zips)

    def _totalled_orders(self, lines: DataFrame) -> DataFrame:
        """Final orders with totals: those with changed lines re-summed (0.00 when emptied), others kept.

        An order key that was inserted or removed keeps no total. All that the changes say about an order is
        put together first, so that the start's orders are joined once.
        """
        role, orders = F.col("role"), self.replays["order_changes"]
        renewed = orders.events.where("applied").groupBy("order_id").agg(
            F.max(role.isin("ins", "in", "del", "out")).alias("_renewed"))
        touched = self.replays["line_changes"].events.where("applied").select("order_id").distinct()
        sums = (lines.join(touched, "order_id", "left_semi").groupBy("order_id")
                .agg(F.struct(F.sum("total_price").alias("total")).alias("_sum")))
        none = F.struct(F.lit(0).cast("decimal(18,2)").alias("total"))
        said = (orders.changed.join(renewed, "order_id").withColumn("_changed", F.lit(True))
                .join(touched.join(sums, "order_id", "left").withColumn("_sum", F.coalesce("_sum", none)), "order_id", "full"))
        start = self.start.orders.select("order_id", F.col("customer_id").alias("_buyer"), "total_price", F.lit(True).alias("_old"))
        total = (F.when(F.col("_sum").isNotNull(), F.col("_sum.total"))
                 .when(F.coalesce("_renewed", F.lit(False)), F.lit(None)).otherwise(F.col("total_price")))
        buyer = F.when(F.col("_changed"), F.col("row.customer_id")).otherwise(F.col("_buyer"))
        return (start.join(said, "order_id", "full")
                .where(F.when(F.col("_changed"), F.col("row").isNotNull()).otherwise(F.coalesce("_old", F.lit(False))))
                .select("order_id", buyer.alias("customer_id"), total.cast("decimal(18,2)").alias("total_price")))

    @property
    def price_history(self) -> DataFrame:
        return logged_prices(self.replays["product_changes"].events)

    def affected_products(self) -> DataFrame:
        """Products whose buyer summary row the applied changes can alter."""
        applied = F.col("applied")
        reps = self.replays
        lines = self.start.lines.select("order_id", "product_id").unionByName(
            reps["line_changes"].events.where(applied).select("order_id", "product_id"))
        orders = self.start.orders.select("order_id", "customer_id").unionByName(
            reps["order_changes"].changed.where("row is not null").select("row.order_id", "row.customer_id"))
        changed_customers = reps["customer_changes"].events.where(applied).select("customer_id")
        changed_orders = reps["order_changes"].events.where(applied).select("order_id").unionByName(
            summary.orders_of_customers(changed_customers, orders))
        return reduce(DataFrame.unionByName, [
            reps["line_changes"].events.where(applied).select("product_id"),
            reps["product_changes"].events.where(applied).select("product_id"),
            summary.products_of_orders(changed_orders, lines),
        ]).distinct()

    def summary(self, stored: DataFrame, final: Tables) -> DataFrame:
        """``stored`` buyer summary with the affected products' rows recomputed."""
        return summary.refresh_rows(stored, self.affected_products(), final.products, final.lines,
                                    final.orders, final.customers)
