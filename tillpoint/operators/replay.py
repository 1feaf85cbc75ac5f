"""Apply a keyed table's changes one at a time in seq order, set-based.

The rules are those of single-row SQL statements against a keyed table:

* an insert of an existing key is skipped;
* an update or delete of a missing key is skipped;
* a change that breaks a reference, or a delete that a child row restricts,
  is skipped (the caller supplies these checks as the ``ok`` column);
* an update that changes the key moves the row: it applies only when the
  old key exists and the new key does not.

Each change becomes one event per key it touches (a move gives an ``out``
event on the old key and an ``in`` event on the new one). Whether a key
exists just before an event is the last "setting" event before it (insert
sets true, delete sets false, update leaves it), which one segmented scan
gives for all keys at once. Only a move couples two keys: its decision
needs both. Moves are therefore decided by fixpoint iteration: decide all
moves from the current existence, rescan, repeat until no decision changes.
Every decision depends only on changes with a smaller seq, so the iteration
reaches the sequential result after at most as many rounds as the longest
chain of dependent moves, and a stable state is exactly that result,
whichever decisions it started from. Only keys that a move touches take part
in these rounds. Each round is checkpointed to cut the lineage.

The same fixpoint handles a restriction that earlier changes create, such as
"a product with logged price changes cannot be deleted": the first logged
change of each key is an iteration variable too.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.operators.scan import Scan, prefix_scan, width_for
from tillpoint.session import checkpoint_dir


def change_events(valid: DataFrame, keys: list[str]) -> DataFrame:
    """(seq, ts, role, <keys>, value) per key touched by a valid change.

    role is ins, del, upd (same key), or out / in for a key-changing update;
    value is the after image.
    """
    same = reduce(lambda a, b: a & b,
                  [F.col(f"before.{k}").eqNullSafe(F.col(f"after.{k}")) for k in keys])
    op = F.col("op")

    def on(image: str, role: str) -> Column:
        return F.struct(F.lit(role).alias("role"), *[F.col(f"{image}.{k}").alias(k) for k in keys])

    touched = (F.when(op == "I", F.array(on("after", "ins")))
               .when(op == "D", F.array(on("before", "del")))
               .when(same, F.array(on("after", "upd")))
               .otherwise(F.array(on("before", "out"), on("after", "in"))))
    return valid.select("seq", "ts", F.inline(touched), F.col("after").alias("value"))


@dataclass
class Replayed:
    """Result of a replay.

    ``events``: one row per event with ``applied``, ``exists_before``,
    ``exists_after`` and, when values were scanned, ``value_before`` and
    ``value_after``. They are checkpointed and can be replayed again under
    other ``ok`` flags, from the decisions they carry. ``table``: the final rows as ``<keys>, row``. ``changed``:
    the keys of applied events with their final row, NULL if it is gone.
    """

    events: DataFrame
    table: DataFrame
    changed: DataFrame


def _eff_ok(role: Column) -> Column:
    restricted_later = (role.isin("del", "out") & F.col("_hist").isNotNull()
                        & (F.col("seq") > F.col("_hist")))
    return F.col("ok") & ~restricted_later


def _setting(role: Column) -> Column:
    ok = _eff_ok(role)
    return (F.when((role == "ins") & ok, F.lit(True))
            .when((role == "del") & ok, F.lit(False))
            .when((role == "out") & F.col("_dec"), F.lit(False))
            .when((role == "in") & F.col("_dec"), F.lit(True)))


def _applied(role: Column, exists_before: Column) -> Column:
    ok = _eff_ok(role)
    return (F.when(role == "ins", ok & ~exists_before)
            .when(role.isin("del", "upd"), ok & exists_before)
            .otherwise(F.col("_dec")))


def _scan_state(ev: DataFrame, keys: list[str], width: Column | None, with_values: bool) -> DataFrame:
    role = F.col("role")
    out = prefix_scan(ev, keys, "seq", [Scan("_eb", _setting(role))], width)
    out = out.withColumn("exists_before", F.coalesce("_eb", "init_exists")).drop("_eb")
    out = out.withColumn("applied", _applied(role, F.col("exists_before")))
    if with_values:
        value_set = F.when(F.col("applied") & role.isin("ins", "upd", "in"), F.col("value"))
        out = prefix_scan(out, keys, "seq", [Scan("_vb", value_set)], width)
        out = out.withColumn("value_before", F.coalesce("_vb", "init_value")).drop("_vb")
    return out


def _decisions(scanned: DataFrame) -> DataFrame:
    """(seq, _was, _dec) per move: the decision it carried and the one that follows from existence before it."""
    role = F.col("role")
    free = F.max(F.when(role == "out", F.col("exists_before") & _eff_ok(role))) & F.max(
        F.when(role == "in", ~F.col("exists_before") & F.col("ok")))
    return (scanned.where(role.isin("out", "in")).groupBy("seq")
            .agg(F.max("_dec").alias("_was"), F.coalesce(free, F.lit(False)).alias("_new_dec"))
            .select("seq", "_was", F.col("_new_dec").alias("_dec")))


def _decided(events: DataFrame, decisions: DataFrame) -> DataFrame:
    return (events.drop("_dec").join(decisions.select("seq", "_dec"), "seq", "left")
            .withColumn("_dec", F.coalesce("_dec", F.lit(False))))


def _settle_moves(ev: DataFrame, keys: list[str], width: Column | None, with_values: bool) -> DataFrame:
    """Scanned events under stable decisions of all moves.

    Only the keys that a move touches are scanned again, and without values until no decision changes.
    """
    scanned = _scan_state(ev, keys, width, with_values)
    # A key cut into chunks is too large to be looked at whole, so then all keys count as touched.
    whole = Window.partitionBy(*keys).orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    moved = F.max(F.col("role").isin("out", "in")).over(whole) if width is None else F.lit(True)
    scanned = scanned.withColumn("_moved", moved).checkpoint(eager=True)
    decisions = _decisions(scanned).checkpoint(eager=True)
    if decisions.where("_was <> _dec").isEmpty():
        return scanned.drop("_moved")
    touched = scanned.where("_moved").drop("exists_before", "applied", "value_before")
    slim = touched.select(*keys, "seq", "role", "ok", "init_exists", "_hist").checkpoint(eager=True)
    while not decisions.where("_was <> _dec").isEmpty():
        decisions = _decisions(_scan_state(_decided(slim, decisions), keys, width, False)).checkpoint(eager=True)
    again = _scan_state(_decided(touched, decisions), keys, width, with_values)
    return scanned.where(~F.col("_moved")).unionByName(again).drop("_moved").checkpoint(eager=True)


def _settle_logged(ev: DataFrame, keys: list[str], width: Column | None,
                   log_condition: Callable[[Column, Column], Column]) -> DataFrame:
    """Scanned events under stable decisions of all moves and stable first logged changes."""
    role = F.col("role")
    while True:
        scanned = _scan_state(ev, keys, width, True).checkpoint(eager=True)
        decisions = _decisions(scanned)
        logged = ((role == "upd") & F.col("applied")
                  & F.coalesce(log_condition(F.col("value_before"), F.col("value")), F.lit(False)))
        first = scanned.groupBy(*keys).agg(F.min(F.when(logged, F.col("seq"))).alias("_new_hist"),
                                           F.first("_hist").alias("_was"))
        changed = decisions.where("_was <> _dec").select("seq").unionByName(
            first.where(~F.col("_was").eqNullSafe(F.col("_new_hist"))).select(F.col("_new_hist").alias("seq")))
        if changed.isEmpty():
            return scanned
        ev = (_decided(scanned.drop("exists_before", "applied", "value_before", "_hist"), decisions)
              .join(first.select(*keys, F.col("_new_hist").alias("_hist")), keys, "left"))


def with_start(events: DataFrame, initial: DataFrame, keys: list[str], with_values: bool = True) -> DataFrame:
    """Events with whether their key has a starting row (``init_exists``) and, ``with_values``, that row (``init_value``).

    ``initial`` holds ``<keys>, row``.
    """
    value = [F.col("row").alias("init_value")] if with_values else []
    return (events.join(initial.select(*keys, *value, F.lit(True).alias("init_exists")), keys, "left")
            .withColumn("init_exists", F.coalesce("init_exists", F.lit(False))))


def replay(events: DataFrame, initial: DataFrame, keys: list[str], width: Column | None,
           log_condition: Callable[[Column, Column], Column] | None = None,
           with_values: bool = False) -> Replayed:
    """Replay ``events`` (from :func:`change_events`, plus a boolean ``ok``) on ``initial``.

    ``initial`` holds ``<keys>, row``; events may already have their starting
    rows from :func:`with_start`. ``ok`` is False for an insert or
    update (or the ``in`` side of a move) that would break a reference, and
    for a delete (or ``out`` side) that a child row restricts.
    ``log_condition(value_before, value)`` marks applied updates that create
    a restricting child (a price-history row): later deletes of that key are
    refused.
    """
    checkpoint_dir(events.sparkSession)
    ev, need_values = events, with_values or log_condition is not None
    if "init_exists" not in events.columns:
        # The checks that led to ``ok`` may read whole tables, and the steps below read the events several times.
        ev = with_start(events.checkpoint(eager=True), initial, keys, need_values)
        if width_for(width, keys) is not None:
            ev = ev.checkpoint(eager=True)
    if "_dec" not in ev.columns:
        ev = ev.withColumn("_dec", F.lit(False)).withColumn("_hist", F.lit(None).cast("bigint"))
    width = width_for(width, keys)
    scanned = (_settle_moves(ev, keys, width, with_values) if log_condition is None
               else _settle_logged(ev, keys, width, log_condition))

    role = F.col("role")
    value_set = F.when(role.isin("ins", "upd", "in"), F.col("value"))
    final = scanned.withColumn("exists_after", F.coalesce(_setting(role), F.col("exists_before")))
    if need_values:
        final = final.withColumn("value_after", F.coalesce(F.when(F.col("applied"), value_set), F.col("value_before")))
    # The last applied event of a key says what it holds; keys without one keep their starting row.
    changed = final.where("applied").groupBy(*keys).agg(F.max_by(value_set, "seq").alias("row"))
    untouched = initial.select(*keys, "row").join(changed.select(*keys), keys, "left_anti")
    return Replayed(final, untouched.unionByName(changed.where("row is not null")), changed)
