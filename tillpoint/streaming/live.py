"""Price history, order totals and hourly sales, kept current from streams of product and line changes.

A batch adds its changes to logs, finds the products and orders whose outcome they can alter, and replays
all logged changes of just these on the first load. So files may arrive in any order, a batch writes only
the buckets of what it alters, and one that runs again finds its changes in the logs and does nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint import schemas
from tillpoint.operators import changes as ch
from tillpoint.operators import pricing
from tillpoint.plans.changes import ChangeState
from tillpoint.plans.state import StoredLoad
from tillpoint.session import checkpoint_dir, fresh_dir
from tillpoint.sources.kept import KeptTables
from tillpoint.sources.tables import TableStore
from tillpoint.streaming.feed import QUARANTINE, change_stream, drain, flat_paths, image_columns, part_name

HOUR_US = 3_600_000_000


class PartialState(ChangeState):
    """Some products or orders of the first load, under the rules of the jobs that apply one change set.

    Only the tables that a replay needs are set.
    """

    products = lines = orders = priced_lines = totalled_orders = None
    line_values = True

    def __init__(self, tables: KeptTables, source: str, changes: DataFrame):
        super().__init__(tables.spark, tables.place, tables.place)
        self.source, self.logged = source, changes
        self.width = ch.key_width({source: changes}, self.chunks)
        self.prices: DataFrame | None = None

    def valid(self, source: str) -> DataFrame:
        return self.logged if source == self.source else self.logged.limit(0)

    @property
    def product_timeline(self) -> DataFrame:
        return super().product_timeline if self.prices is None else self.prices


def keys_of(key: str) -> Column:
    """The one or two values of ``key`` in the images of a change, each as a row."""
    return F.explode(F.array_distinct(F.array_compact(F.array(f"before.{key}", f"after.{key}")))).alias(key)


def log_changes(tables: KeptTables, log: str, key: str, changes: DataFrame) -> DataFrame:
    """Log the changes that are new, under each key that they touch; returns these rows."""
    rows = changes.select(keys_of(key), "*").checkpoint()
    new = rows.join(tables.with_keys(log, rows.select(key)).select(key, "seq"), [key, "seq"], "left_anti").checkpoint()
    tables.update(log, new.select(key, "seq"), new)
    return new


def linked_keys(tables: KeptTables, log: str, key: str, keys: DataFrame) -> DataFrame:
    """``keys`` and all others that logged changes have moved rows from or to, over any number of moves."""
    found = new = keys.distinct().checkpoint()
    while not new.isEmpty():
        moves = tables.with_keys(log, new, changed=True).where(F.col(f"before.{key}") != F.col(f"after.{key}"))
        new = moves.select(keys_of(key)).distinct().join(found, key, "left_anti").checkpoint()
        found = found.unionByName(new)
    return found


def logged_changes(tables: KeptTables, log: str, key: str, keys: DataFrame) -> DataFrame:
    return tables.with_keys(log, keys, changed=True).drop(key).dropDuplicates(["seq"]).checkpoint()


def hourly_effect(events: DataFrame) -> DataFrame:
    """What applied line changes add to units and revenue, per order and hour in which they were made.

    A change that moves a line counts once, where the line goes.
    """
    role = F.col("role")

    def gain(field: str) -> Column:
        after = F.when(role.isin("ins", "upd", "in"), F.col(f"value.{field}"))
        before = F.when(F.col("exists_before"), F.col(f"value_before.{field}"))
        return F.coalesce(after, F.lit(0)) - F.coalesce(before, F.lit(0))

    made = F.unix_micros("ts")
    return (events.where("applied").groupBy("order_id", F.timestamp_micros(made - F.pmod(made, F.lit(HOUR_US))).alias("hour"))
            .agg(F.sum(F.when(role == "out", 0).otherwise(1)).alias("changes"), F.sum(gain("quantity")).alias("units"),
                 F.sum(gain("total_price")).alias("revenue")))


def add_up(hours: DataFrame) -> DataFrame:
    return hours.groupBy("hour").agg(*(F.sum(c).alias(c) for c in ("changes", "units", "revenue")))


class LiveSales:
    """The tables in ``place``, altered by micro-batches of product changes and, if wanted, line changes."""

    def __init__(self, spark: SparkSession, root: str, place: str, with_lines: bool = True):
        """The first time, the raw files in ``root`` are loaded."""
        checkpoint_dir(spark)
        self.spark, self.place = spark, place
        self.sources = ["product_changes", "line_changes"] if with_lines else ["product_changes"]
        tables = KeptTables(spark, place)
        if tables.run:
            return
        loaded = StoredLoad(spark, root)
        tables.create("product", loaded.products)
        lines = loaded.lines
        if with_lines:
            lines = tables.create("order_line", loaded.priced_lines)
            tables.create("orders", tables.create("first_orders", pricing.total_orders(loaded.orders, lines)))
        tables.create("sold_product", lines.groupBy("product_id").agg(F.count("*").alias("lines")))
        tables.finish(None)

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Set malformed changes apart and bring all results up to date with the others."""
        images = {s: image_columns(batch, s) for s in self.sources}
        TableStore(self.spark, f"{self.place}/arrived").append(
            "change_quarantine", ch.malformed(images), QUARANTINE, part=part_name(batch_id))
        tables = KeptTables(self.spark, self.place)
        valid = {s: ch.valid_changes(df, schemas.CHANGE_KEYS[s]) for s, df in images.items()}
        repriced = self._take_products(tables, valid["product_changes"])
        if "line_changes" in valid:
            new = log_changes(tables, "line_log", "order_id", valid["line_changes"])
            self._renew_orders(tables, new.select("order_id").unionByName(repriced))
        if tables.changed:
            tables.finish(None)

    def _take_products(self, tables: KeptTables, changes: DataFrame) -> DataFrame:
        """Renew prices and price history; returns the orders with logged changes that this can alter."""
        new = log_changes(tables, "product_log", "product_id", changes)
        first = new.agg(F.min("seq")).first()[0]
        later = tables.read("line_log").where(F.col("seq") > F.lit(first).cast("long"))
        if first is None:
            return later.select("order_id")
        ids = linked_keys(tables, "product_log", "product_id", new.select("product_id"))
        state = PartialState(tables, "product_changes", logged_changes(tables, "product_log", "product_id", ids))
        state.products, state.lines = tables.with_keys("product", ids), tables.with_keys("sold_product", ids)
        tables.update("price_change", ids, state.price_history)
        tables.update("price_state", ids, state.product_timeline)
        return later.join(ids.withColumnRenamed("product_id", "repriced"), F.col("after.product_id") == F.col("repriced"),
                          "left_semi").select("order_id")

    def _renew_orders(self, tables: KeptTables, touched: DataFrame) -> None:
        """Renew the totals of the touched orders, and the hours in which their lines changed."""
        ids = linked_keys(tables, "line_log", "order_id", touched)
        if ids.isEmpty():
            return
        changes = logged_changes(tables, "line_log", "order_id", ids)
        products = changes.select("after.product_id").where("product_id is not null").distinct().checkpoint()
        state = PartialState(tables, "line_changes", changes)
        state.products = tables.with_keys("product", products)
        state.prices = tables.with_keys("price_state", products, changed=True)
        state.orders = state.totalled_orders = tables.with_keys("first_orders", ids)
        state.priced_lines = tables.with_keys("order_line", ids)
        tables.update("orders", ids, state.totals_after_line_changes)

        now = hourly_effect(state.line_replay.events).checkpoint()
        before = tables.with_keys("order_hour", ids)
        change = add_up(now.unionByName(before.select("order_id", "hour", *(
            (-F.col(c)).alias(c) for c in ("changes", "units", "revenue"))))).checkpoint()
        tables.update("order_hour", ids, now)
        hours = change.select("hour")
        tables.update("hourly_sales", hours, add_up(
            tables.with_keys("hourly_sales", hours).unionByName(change)).where("changes > 0"))


def _run(spark: SparkSession, root: str, place: str | None, paths: dict[str, tuple[str, str]] | None,
         checkpoint: str | None, max_files_per_trigger: int | None, with_lines: bool = True) -> KeptTables:
    place = place or fresh_dir(spark, "live")
    sales = LiveSales(spark, root, place, with_lines)
    drain(change_stream(spark, paths or flat_paths(spark, root, sales.sources), max_files_per_trigger), sales.take,
          checkpoint or f"{place}/_stream_checkpoint")
    return KeptTables(spark, place)


def stream_price_history(spark: SparkSession, root: str, place: str | None = None,
                         paths: dict[str, tuple[str, str]] | None = None, checkpoint: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Price changes of applied updates, each once, from the stream of product changes.

    Calling again with the same ``place`` takes what has arrived since.
    """
    return _run(spark, root, place, paths, checkpoint, max_files_per_trigger, with_lines=False).read("price_change")


def stream_order_totals(spark: SparkSession, root: str, place: str | None = None,
                        paths: dict[str, tuple[str, str]] | None = None, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The orders with totals kept current from the streams of line and product changes."""
    return _run(spark, root, place, paths, checkpoint, max_files_per_trigger).read("orders")


def stream_hourly_sales(spark: SparkSession, root: str, place: str | None = None,
                        paths: dict[str, tuple[str, str]] | None = None, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """What line changes added to units and revenue in each UTC hour, late ones counted in the hour they were made."""
    return _run(spark, root, place, paths, checkpoint, max_files_per_trigger).read("hourly_sales")
