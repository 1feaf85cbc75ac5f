"""Change sets: validation, replays, lateness and the last change per key.

A change set has rows (seq, ts, op, before, after) where op is I, U or D and
before / after are row images. ``seq`` orders all changes of all tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint import schemas
from tillpoint.operators.scan import Scan, prefix_scan, scan_widths

OPS = ["I", "U", "D"]
IDS = ["product_id", "customer_id", "order_id"]


def _key_null(image: str, keys: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(f"{image}.{k}").isNull() for k in keys])


def is_valid(keys: list[str]) -> Column:
    """op exactly I, U or D with the images it needs, and no NULL key in a present image."""
    op = F.col("op")
    has_before = F.col("before").isNotNull()
    has_after = F.col("after").isNotNull()
    shape = (((op == "I") & ~has_before & has_after)
             | ((op == "D") & has_before & ~has_after)
             | ((op == "U") & has_before & has_after))
    keys_ok = (~(has_before & _key_null("before", keys))) & (~(has_after & _key_null("after", keys)))
    return F.coalesce(op.isin(*OPS) & shape & keys_ok, F.lit(False))


def mark_changes(changes: DataFrame, source: str, keys: list[str]) -> DataFrame:
    """One row per input row: (source, seq, op, valid, replay) plus the row itself.

    Copies of a row share its seq; the first copy of a valid row is not a
    replay, the others are. Copies are counted by aggregation and expanded
    again, so even a change delivered millions of times is handled map-side.
    """
    counted = changes.groupBy("seq", "ts", "op", "before", "after").agg(
        F.count(F.lit(1)).alias("_copies"))
    valid = is_valid(keys)
    return (counted
            .withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
            .select(F.lit(source).alias("source"), "seq", "ts", "op", "before", "after",
                    valid.alias("valid"), (valid & (F.col("_i") > 1)).alias("replay")))


def valid_changes(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Valid changes, each seq once."""
    return changes.where(is_valid(keys)).dropDuplicates(["seq"])


def key_width(changes: dict[str, DataFrame], chunks: int) -> dict[str, Column] | None:
    """How far to cut the seq axis for scans of these changes by each id that needs it; None if none does."""
    def image_ids(source: str) -> list[Column]:
        names = {"order_changes": ["order_id", "customer_id"]}.get(source, schemas.CHANGE_KEYS[source])
        return [F.col(f"{image}.{n}").alias(f"{image}_{n}") if n in names else F.lit(None).cast("bigint").alias(f"{image}_{n}")
                for image in ("before", "after") for n in IDS]

    rows = reduce(DataFrame.unionByName, [df.select("seq", *image_ids(s)) for s, df in changes.items()])
    return scan_widths(rows, {n: [F.col(f"before_{n}"), F.nullif(f"after_{n}", f"before_{n}")] for n in IDS}, chunks)


def malformed(changes: dict[str, DataFrame]) -> DataFrame:
    """The rows of several change sets that can't be applied, with their images as JSON."""
    return reduce(DataFrame.unionByName, [
        df.where(~is_valid(schemas.CHANGE_KEYS[s])).select(
            F.lit(s).alias("source"), "seq", "ts", "op", F.to_json("before").alias("before"), F.to_json("after").alias("after"))
        for s, df in changes.items()])


def late_changes(stamped: DataFrame, width: Column) -> DataFrame:
    """Rows whose ts is earlier than the largest ts of any row with a smaller seq.

    ``stamped`` holds distinct (source, seq, ts). The running maximum is a
    segmented scan over the global seq order, so no single task sees all rows.
    """
    ts_us = F.unix_micros(F.col("ts"))
    scanned = prefix_scan(stamped.withColumn("_us", ts_us), [], "seq",
                          [Scan("_max_before", F.col("_us"), "max")], width)
    return (scanned.where(F.col("_us") < F.col("_max_before"))
            .select("source", "seq", "ts",
                    (F.col("_max_before") - F.col("_us")).alias("lateness_us")))


def key_touches(valid: DataFrame, source: str, keys: list[str]) -> DataFrame:
    """(source, id, id2, seq, op) per key a valid change touches.

    The after image's key gets the change's op. The before image's key, when
    absent from the after image or different, gets D (a key-changing update
    removes the old key).
    """
    def key_cols(image: str):
        id2 = F.col(f"{image}.{keys[1]}") if len(keys) > 1 else F.lit(None).cast("bigint")
        return [F.col(f"{image}.{keys[0]}").alias("id"), id2.alias("id2")]

    same = reduce(lambda a, b: a & b,
                  [F.col(f"before.{k}").eqNullSafe(F.col(f"after.{k}")) for k in keys])
    after = valid.where(F.col("after").isNotNull()).select(
        F.lit(source).alias("source"), *key_cols("after"), "seq", "op")
    before = valid.where(F.col("before").isNotNull() & (F.col("after").isNull() | ~same)).select(
        F.lit(source).alias("source"), *key_cols("before"), "seq", F.lit("D").alias("op"))
    return after.unionByName(before)


def latest_per_key(touches: DataFrame) -> DataFrame:
    """The last touching change per (source, id, id2), by seq (partial aggregation)."""
    return (touches.groupBy("source", "id", "id2")
            .agg(F.max("seq").alias("seq"), F.max_by("op", "seq").alias("op")))
