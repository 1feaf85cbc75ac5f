"""Change-set jobs: validate, replay in seq order, and keep derived tables current.

Each table's valid changes are replayed on the loaded state with the rules
of single-row SQL statements (see :mod:`tillpoint.operators.replay`). The
reference checks each table needs are joins against the loaded state; a
line additionally needs its product to exist at the moment of the change,
which is an as-of lookup into the product replay's timeline.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint import schemas
from tillpoint.functions.text import extend_price
from tillpoint.operators import changes as ch
from tillpoint.operators import ingest, periods, pricing, reports, sales, search, summary
from tillpoint.operators.replay import Replayed, change_events, replay
from tillpoint.operators.scan import Scan, as_of, chunk_width, prefix_scan
from tillpoint.plans.combined import CombinedReplay, Tables, logged_prices, price_changed
from tillpoint.plans.state import LoadedState, StoredLoad
from tillpoint.session import saved

SOURCES = ["product_changes", "customer_changes", "order_changes", "line_changes"]


def _flag(df: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct key values of ``df`` with a True marker column."""
    return df.select(key).where(F.col(key).isNotNull()).distinct().withColumn(name, F.lit(True))


class ChangeState(StoredLoad):
    """The loaded state plus its change sets and their replays."""

    #: Whether line events carry the line as it was before.
    line_values = False

    def __init__(self, spark: SparkSession, root: str, warehouse: str | None = None,
                 chunks: int | None = None):
        super().__init__(spark, root, warehouse)
        parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        self.chunks = chunks or max(64, 4 * parts)

    def changes(self, source: str) -> DataFrame:
        return self.raw(source)

    def valid(self, source: str) -> DataFrame:
        return ch.valid_changes(self.changes(source), schemas.CHANGE_KEYS[source])

    @cached_property
    def width(self) -> Column | None:
        return ch.key_width({s: self.changes(s) for s in SOURCES}, self.chunks)

    # --- products ---

    @cached_property
    def sold_products(self) -> DataFrame:
        """Ids of the products that have a line."""
        return self.lines.select("product_id")

    @cached_property
    def product_replay(self) -> Replayed:
        events = change_events(self.valid("product_changes"), ["product_id"])
        sold = _flag(self.sold_products, "product_id", "_sold")
        events = (events.join(sold, "product_id", "left")
                  .withColumn("ok", F.when(F.col("role").isin("del", "out"), F.col("_sold").isNull())
                              .otherwise(F.lit(True)))
                  .drop("_sold"))
        initial = self.products.select("product_id", F.struct("product_id", "app", "price").alias("row"))
        return replay(events, initial, ["product_id"], self.width, log_condition=price_changed)

    @property
    def final_products(self) -> DataFrame:
        return self.product_replay.table.select("row.*")

    @property
    def price_history(self) -> DataFrame:
        return logged_prices(self.product_replay.events)

    @property
    def product_timeline(self) -> DataFrame:
        """(product_id, seq, state) for every applied product event."""
        ev = self.product_replay.events.where(F.col("applied"))
        state = F.struct(F.col("exists_after").alias("exists"),
                         F.when(F.col("exists_after"), F.col("value_after.price")).alias("price"))
        return ev.select("product_id", "seq", state.alias("state"))

    # --- customers and orders ---

    @cached_property
    def customer_replay(self) -> Replayed:
        events = change_events(self.valid("customer_changes"), ["customer_id"])
        buyers = _flag(self.orders, "customer_id", "_buyer")
        zips = self.zips.select(F.col("zip").alias("_zip"))
        events = (events.join(buyers, "customer_id", "left")
                  .join(zips, F.col("value.zip") == F.col("_zip"), "left")
                  .withColumn("ok", F.when(F.col("role").isin("del", "out"), F.col("_buyer").isNull())
                              .otherwise(F.col("value.zip").isNull() | F.col("_zip").isNotNull()))
                  .drop("_buyer", "_zip"))
        initial = self.customers.select("customer_id", F.struct(*schemas.CUSTOMER.fieldNames()).alias("row"))
        return replay(events, initial, ["customer_id"], self.width)

    @property
    def final_customers(self) -> DataFrame:
        return self.customer_replay.table.select("row.*")

    @cached_property
    def order_replay(self) -> Replayed:
        events = change_events(self.valid("order_changes"), ["order_id"])
        with_lines = _flag(self.lines, "order_id", "_has_lines")
        known = self.customers.select(F.col("customer_id").alias("_c")).withColumn("_known", F.lit(True))
        events = (events.join(with_lines, "order_id", "left")
                  .join(known, F.col("value.customer_id") == F.col("_c"), "left")
                  .withColumn("ok", F.when(F.col("role").isin("del", "out"), F.col("_has_lines").isNull())
                              .otherwise(F.col("value.customer_id").isNull() | F.col("_known").isNotNull()))
                  .drop("_has_lines", "_c", "_known"))
        initial = self.orders.select("order_id", F.struct("order_id", "customer_id").alias("row"))
        return replay(events, initial, ["order_id"], self.width)

    @property
    def final_orders(self) -> DataFrame:
        return self.order_replay.table.select("row.*")

    @property
    def final_orders_with_totals(self) -> DataFrame:
        """Final orders with the totals that the stored orders have; new orders have none."""
        if not self.store.exists("orders"):
            return self.final_orders
        renewed = (self.order_replay.events
                   .where(F.col("applied") & F.col("role").isin("ins", "in", "del", "out"))
                   .select("order_id").distinct())
        totals = (self.store.read("orders", schemas.ORDERS).select("order_id", "total_price")
                  .join(renewed, "order_id", "left_anti"))
        return self.final_orders.join(totals, "order_id", "left")

    # --- lines ---

    @cached_property
    def line_queries(self) -> DataFrame:
        """Line events of inserts and updates with the price in force (``state``)."""
        events = change_events(self.valid("line_changes"), ["order_id", "product_id"])
        needs = events.where(F.col("role").isin("ins", "upd", "in"))
        initial = self.products.select("product_id", F.struct(
            F.lit(True).alias("exists"), F.col("price").alias("price")).alias("state"))
        return as_of(needs, self.product_timeline, initial, ["product_id"], "seq", self.width)

    @property
    def price_in_force(self) -> DataFrame:
        return (self.line_queries.dropDuplicates(["seq"])
                .select("seq", "product_id", F.col("state.price").cast("decimal(12,2)").alias("price")))

    @cached_property
    def line_replay(self) -> Replayed:
        events = change_events(self.valid("line_changes"), ["order_id", "product_id"])
        removals = events.where(F.col("role").isin("del", "out")).withColumn("ok", F.lit(True))
        orders = _flag(self.orders, "order_id", "_order_ok")
        priced = self.line_queries.join(orders, "order_id", "left")
        price = F.col("state.price")
        value = F.struct(F.col("order_id"), F.col("product_id"), F.col("value.quantity").alias("quantity"),
                         price.cast("decimal(12,2)").alias("unit_price"),
                         extend_price(price, F.col("value.quantity")).alias("total_price"))
        additions = (priced.withColumn("ok", F.col("_order_ok").isNotNull()
                                       & F.coalesce(F.col("state.exists"), F.lit(False)))
                     .withColumn("value", value)
                     .drop("_order_ok", "state"))
        removals = removals.withColumn("value", F.lit(None).cast(additions.schema["value"].dataType))
        initial = self.priced_lines.select("order_id", "product_id", F.struct(
            *schemas.ORDER_LINE.fieldNames()).alias("row"))
        return replay(removals.unionByName(additions), initial, ["order_id", "product_id"], self.width,
                      with_values=self.line_values)

    @cached_property
    def final_lines(self) -> DataFrame:
        return self.line_replay.table.select("row.*")

    @property
    def totals_after_line_changes(self) -> DataFrame:
        touched = (self.line_replay.events.where(F.col("applied"))
                   .select("order_id").distinct().withColumn("_touched", F.lit(True)))
        sums = (self.final_lines.groupBy("order_id")
                .agg(F.sum("total_price").alias("_sum"), F.count(F.lit(1)).alias("_n")))
        j = (self.totalled_orders.join(touched, "order_id", "left").join(sums, "order_id", "left"))
        total = (F.when(F.col("_touched").isNull(), F.col("total_price"))
                 .when(F.col("_n").isNull(), F.lit(0).cast("decimal(18,2)"))
                 .otherwise(F.col("_sum")))
        return j.select("order_id", "customer_id", total.cast("decimal(18,2)").alias("total_price"))

    # --- all four change sets together ---

    @cached_property
    def combined(self) -> CombinedReplay:
        # Totals are made when a step asks for them, since not all do.
        orders = pricing.total_orders(self.orders, self.priced_lines)
        start = Tables(self.products, self.customers, orders, self.priced_lines, self.zips)
        return CombinedReplay(start, {s: self.valid(s) for s in SOURCES}, self.width)

    # --- summary ---

    @cached_property
    def loaded_summary(self) -> DataFrame:
        return reports.product_customers(self.products, self.lines, self.orders, self.customers)

    def images(self, source: str, column: str) -> DataFrame:
        """Distinct non-NULL ``column`` values of both images of valid changes."""
        v = self.valid(source)
        return (v.select(F.col(f"before.{column}").alias(column))
                .unionByName(v.select(F.col(f"after.{column}").alias(column)))
                .where(F.col(column).isNotNull()).distinct())

    @property
    def affected_products(self) -> DataFrame:
        from_lines = self.images("line_changes", "product_id")
        from_products = self.images("product_changes", "product_id")
        line_keys = self.lines.select("order_id", "product_id").unionByName(
            self.valid("line_changes").select("before.order_id", "before.product_id")).unionByName(
            self.valid("line_changes").select("after.order_id", "after.product_id"))
        changed_orders = self.images("order_changes", "order_id")
        from_orders = summary.products_of_orders(changed_orders, line_keys)
        order_keys = self.orders.select("order_id", "customer_id").unionByName(
            self.valid("order_changes").select("before.order_id", "before.customer_id")).unionByName(
            self.valid("order_changes").select("after.order_id", "after.customer_id"))
        customer_orders = summary.orders_of_customers(self.images("customer_changes", "customer_id"),
                                                      order_keys.where(F.col("order_id").isNotNull()))
        from_customers = summary.products_of_orders(customer_orders, line_keys)
        return (reduce(DataFrame.unionByName, [from_lines, from_products, from_orders, from_customers])
                .where(F.col("product_id").isNotNull()).distinct())

    def _summary_after(self, affected: DataFrame, products: DataFrame | None = None, lines: DataFrame | None = None,
                       orders: DataFrame | None = None, customers: DataFrame | None = None) -> DataFrame:
        """The buyer summary after changes to the given tables, which alter the rows of ``affected`` products."""
        before = (self.products, self.lines, self.orders, self.customers)
        after = tuple(old if new is None else new for old, new in zip(before, (products, lines, orders, customers)))
        return summary.rebuilt_rows(saved(affected.select("product_id").distinct(), "affected"), before, after)

    def summary_after_lines(self) -> DataFrame:
        affected = self.line_replay.events.where(F.col("applied"))
        return self._summary_after(affected, lines=self.final_lines)

    def summary_after_products(self) -> DataFrame:
        return self._summary_after(self.images("product_changes", "product_id"), products=self.final_products)

    def summary_after_customers(self) -> DataFrame:
        changed = self.customer_replay.events.where(F.col("applied")).select("customer_id")
        affected = summary.products_of_orders(summary.orders_of_customers(changed, self.orders),
                                              self.lines)
        return self._summary_after(affected, customers=self.final_customers)

    def summary_after_orders(self) -> DataFrame:
        changed = self.order_replay.events.where(F.col("applied")).select("order_id")
        affected = summary.products_of_orders(changed, self.lines)
        return self._summary_after(affected, orders=self.final_orders)

    def summary_after_all(self, final: Tables) -> DataFrame:
        return self._summary_after(self.combined.affected_products(), final.products, final.lines, final.orders, final.customers)


# --- jobs ---

def validate_change_sets(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Mark every change row valid or not and replay or not; quarantine invalid rows."""
    state = ChangeState(spark, root, warehouse)
    marked = reduce(DataFrame.unionByName, [
        ch.mark_changes(state.changes(s), s, schemas.CHANGE_KEYS[s])
        .select("source", "seq", "ts", "op", F.to_json("before").alias("before"),
                F.to_json("after").alias("after"), "valid", "replay")
        for s in SOURCES]).checkpoint(eager=True)
    state.store.write("change_quarantine", marked.where(~F.col("valid")))
    return marked.select("source", "seq", "op", "valid", "replay")


def late_changes(spark: SparkSession, root: str) -> DataFrame:
    state = ChangeState(spark, root)
    stamped = reduce(DataFrame.unionByName, [
        state.changes(s).select(F.lit(s).alias("source"), "seq", "ts") for s in SOURCES]).distinct()
    return ch.late_changes(stamped, chunk_width(stamped, "seq", state.chunks))


def latest_change_per_key(spark: SparkSession, root: str) -> DataFrame:
    state = ChangeState(spark, root)
    touches = reduce(DataFrame.unionByName, [
        ch.key_touches(state.valid(s), s, schemas.CHANGE_KEYS[s]) for s in SOURCES])
    return ch.latest_per_key(touches)


def _product_state(spark: SparkSession, root: str, warehouse: str | None = None) -> ChangeState:
    """The state for jobs that replay product changes alone. They ask which products have lines, but read no line."""
    state, loaded = ChangeState(spark, root, warehouse), LoadedState(spark, root)
    state.sold_products = ingest.sold_products(loaded.raw("order_unit_file"), loaded.orders, loaded.products)
    return state


def restrict_product_deletes(spark: SparkSession, root: str) -> DataFrame:
    ev = _product_state(spark, root).product_replay.events
    return ev.where(F.col("role") == "del").select("seq", "product_id", F.col("applied").alias("allowed"))


def apply_product_changes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Replay product changes; writes product, price history and summary versions."""
    state = ChangeState(spark, root, warehouse)
    store = state.store
    version = store.write("product", state.final_products, schemas.PRODUCT)
    store.append_new("price_history", state.price_history, schemas.PRICE_HISTORY, "id")
    store.write("product_summary", state.summary_after_products(), schemas.PRODUCT_SUMMARY)
    return store.read("product", schemas.PRODUCT, version)


def price_history_log(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Price changes of applied updates, appended once to the price history."""
    state = _product_state(spark, root, warehouse)
    history = state.price_history.checkpoint(eager=True)
    state.store.append_new("price_history", history, schemas.PRICE_HISTORY, "id")
    return history


def price_history_from_feed(spark: SparkSession, root: str) -> DataFrame:
    """History from a feed of new prices: each feed price against the product's previous one."""
    state = ChangeState(spark, root)
    feed = (state.valid("product_changes").where(F.col("op").isin("I", "U"))
            .select("seq", "ts", F.col("after.product_id").alias("product_id"),
                    F.col("after.price").alias("price")))
    scanned = prefix_scan(feed, ["product_id"], "seq",
                          [Scan("_prev", F.struct(F.col("price").alias("p")))], state.width)
    loaded = state.products.select("product_id", F.col("price").alias("_loaded"))
    prev = F.when(F.col("_prev").isNotNull(), F.col("_prev.p")).otherwise(F.col("_loaded"))
    rows = scanned.join(loaded, "product_id", "left").withColumn("old_price", prev)
    return (rows.where(F.col("price").isNotNull() & F.col("old_price").isNotNull()
                       & (F.col("price") != F.col("old_price")))
            .select(F.col("seq").alias("id"), "product_id", F.col("ts").alias("change_time"),
                    "old_price", F.col("price").alias("new_price")))


def apply_customer_changes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    state = ChangeState(spark, root, warehouse)
    version = state.store.write("customer", state.final_customers, schemas.CUSTOMER)
    state.store.write("product_summary", state.summary_after_customers(), schemas.PRODUCT_SUMMARY)
    return state.store.read("customer", schemas.CUSTOMER, version)


def apply_order_changes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    state = ChangeState(spark, root, warehouse)
    version = state.store.write("orders", state.final_orders_with_totals, schemas.ORDERS)
    state.store.write("product_summary", state.summary_after_orders(), schemas.PRODUCT_SUMMARY)
    return state.store.read("orders", schemas.ORDERS, version).select("order_id", "customer_id")


def apply_line_changes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    state = ChangeState(spark, root, warehouse)
    version = state.store.write("order_line", state.final_lines, schemas.ORDER_LINE)
    # Totals and summary follow from the lines as stored, which need no second replay.
    state.final_lines = state.store.read("order_line", schemas.ORDER_LINE, version)
    state.store.write("orders", state.totals_after_line_changes, schemas.ORDERS)
    state.store.write("product_summary", state.summary_after_lines(), schemas.PRODUCT_SUMMARY)
    return state.final_lines


def price_in_force_for_line_changes(spark: SparkSession, root: str) -> DataFrame:
    return _product_state(spark, root).price_in_force


def order_totals_after_line_changes(spark: SparkSession, root: str) -> DataFrame:
    return ChangeState(spark, root).totals_after_line_changes


def affected_products(spark: SparkSession, root: str) -> DataFrame:
    return ChangeState(spark, root).affected_products


def _stored_summary(state: ChangeState, rows: DataFrame) -> DataFrame:
    """Write a new version of the buyer summary and read it back."""
    version = state.store.write("product_summary", rows, schemas.PRODUCT_SUMMARY)
    return state.store.read("product_summary", schemas.PRODUCT_SUMMARY, version)


def summary_after_line_changes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    state = ChangeState(spark, root, warehouse)
    return _stored_summary(state, state.summary_after_lines())


def summary_after_product_changes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    state = ChangeState(spark, root, warehouse)
    return _stored_summary(state, state.summary_after_products())


def summary_after_customer_changes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    state = ChangeState(spark, root, warehouse)
    return _stored_summary(state, state.summary_after_customers())


def summary_after_order_changes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    state = ChangeState(spark, root, warehouse)
    return _stored_summary(state, state.summary_after_orders())


def store_final_tables(state: ChangeState) -> Tables:
    """Apply all four change sets in global seq order; write the tables and read them back."""
    store = state.store

    def stored(name: str, rows: DataFrame, schema) -> DataFrame:
        return store.read(name, schema, store.write(name, rows, schema))

    store.append_new("price_history", state.combined.price_history, schemas.PRICE_HISTORY, "id")
    lines = stored("order_line", state.combined.table("line_changes"), schemas.ORDER_LINE)
    final = state.combined.final_with(lines)
    return Tables(stored("product", final.products, schemas.PRODUCT),
                  stored("customer", final.customers, schemas.CUSTOMER),
                  stored("orders", final.orders, schemas.ORDERS), lines, final.zips)


def summary_after_all_changes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Apply all four change sets in global seq order; write every table and the summary."""
    state = ChangeState(spark, root, warehouse)
    final = store_final_tables(state)
    return _stored_summary(state, state.summary_after_all(final))


def customer_lifetime_value(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """What each customer has spent, ordered and bought, after all changes are applied."""
    final = store_final_tables(ChangeState(spark, root, warehouse))
    return sales.customer_lifetime_value(final.products, final.lines, final.orders, final.customers)


def sales_per_price(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """What each product sold in each period in which it held one price, over all changes.

    The periods are stored as ``price_period``; ``operators.periods.in_force`` prices lines from them
    without older product changes.
    """
    state = ChangeState(spark, root, warehouse)
    replays = state.combined.replays
    found = periods.price_periods(state.products, replays["product_changes"].events, state.width)
    version = state.store.write("price_period", found, schemas.PRICE_PERIOD)
    stored = state.store.read("price_period", schemas.PRICE_PERIOD, version)
    return periods.sales_per_price(stored, replays["line_changes"].events, state.width)


def late_price_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Lines charged a wrong price because a change arrived late, and the refund due for each."""
    state = ChangeState(spark, root)
    combined = state.combined
    return periods.late_price_corrections(
        state.products, combined.replays["product_changes"].events, combined.replays["line_changes"].events,
        combined.final.lines, combined.final.orders, state.chunks)


def stored_word_index(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store the word index of the loaded buyer summary, apply all changes, and let the index follow.

    Searches take the returned table, or the stored ``word_index``, as their index.
    """
    state = ChangeState(spark, root, warehouse)
    before = _stored_summary(state, state.loaded_summary)
    first = state.store.write("word_index", search.buyer_token_index(before))
    after = _stored_summary(state, state.combined.summary(before, store_final_tables(state)))
    index = search.refresh_index(state.store.read("word_index", version=first), before, after)
    return state.store.read("word_index", version=state.store.write("word_index", index))
