"""Deal rows into shards of nearly equal bytes by a histogram sort.

Rows are ordered by a 128-bit key: a hash of the text, then a hash of the doc_id. Equal texts lie
side by side, so a group of copies shares a shard unless a boundary has to cut it. The boundaries
are found without sorting: each round sums the exact bytes under the next few key bits, only
within the narrow ranges that still hold a boundary, until every boundary is close enough to
its goal. Rows then move once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillpoint.session import saved

ROUND_BITS = 8
KEY_BITS = 128
SLOT_GROUPS = 1024


def bits_of(start: int) -> Column:
    """``ROUND_BITS`` bits of the key from bit ``start`` on, counted from the top."""
    word, shift = ("high", 64 - ROUND_BITS - start) if start < 64 else ("low", 128 - ROUND_BITS - start)
    return F.shiftrightunsigned(word, shift).bitwiseAND(F.lit((1 << ROUND_BITS) - 1))


def prefix_is(prefix: int, bits: int) -> Column:
    """Whether the key starts with the ``bits`` bits of ``prefix``."""
    high, low = prefix >> max(0, bits - 64), prefix & ((1 << max(0, bits - 64)) - 1)
    found = F.shiftrightunsigned("high", 64 - min(bits, 64)) == F.lit(signed(high)) if bits else F.lit(True)
    return found & (F.shiftrightunsigned("low", 128 - bits) == F.lit(signed(low))) if bits > 64 else found


def signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def boundaries(keyed: DataFrame, shards: int, tolerance: float) -> list[int]:
    """The first 128-bit key of each shard but the first.

    A boundary is done when the bytes before it miss its goal by at most ``tolerance`` times
    the mean size of a shard, or when it cannot be refined.
    """
    total = keyed.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("n")).first().n
    goals = {i: total * i / shards for i in range(1, shards)}
    # For each goal: the key bits fixed so far, and the exact bytes before the first such key.
    open_goals, done, bits = dict.fromkeys(goals, (0, 0)), {}, 0
    while open_goals and bits < KEY_BITS:
        prefixes = sorted({prefix for prefix, _ in open_goals.values()})
        which = F.coalesce(*[F.when(prefix_is(p, bits), F.lit(i)) for i, p in enumerate(prefixes)])
        sums = (keyed.select(which.alias("range"), bits_of(bits).alias("bits"), "size")
                .where("range is not null").groupBy("range", "bits")
                .agg(F.sum("size").alias("size"), F.count("*").alias("rows")))
        found = {(prefixes[r["range"]], r["bits"]): (r["size"], r["rows"]) for r in sums.collect()}
        bits += ROUND_BITS
        for i, (prefix, below) in list(open_goals.items()):
            for step in range(1 << ROUND_BITS):
                size, rows = found.get((prefix, step), (0, 0))
                if below + size >= goals[i]:
                    break
                below += size
            prefix = (prefix << ROUND_BITS) + step
            miss, edge = min((abs(below - goals[i]), prefix), (abs(below + size - goals[i]), prefix + 1))
            if miss <= tolerance * total / shards or rows <= 1 or bits == KEY_BITS:
                done[i] = edge << (KEY_BITS - bits)
                del open_goals[i]
            else:
                open_goals[i] = (prefix, below)
    return [done[i] for i in sorted(done)]


def shard_by_bytes(docs: DataFrame, shards: int = 16, tolerance: float = 0.002) -> DataFrame:
    """Deal every row, with its text, to a shard and a place there, with sizes in bytes nearly equal.

    Columns: doc_id, text (as given), size (its UTF-8 bytes plus 1), shard (from 0) and slot
    (0, 1, 2, ... within the shard). A NULL text counts as empty. One row larger than a shard's
    share stays whole. Repeated rows may lie in different shards, each with its own slot.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "text", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.xxhash64(text).alias("high"), F.xxhash64("doc_id", F.lit(1)).alias("low"))
    keyed = saved(rows.drop("doc_id", "text"), "shard-keys")
    # Signed order equals unsigned order once the top bit is flipped.
    order = lambda c: c.bitwiseXOR(F.lit(-(1 << 63)))
    shard = F.lit(0)
    for edge in boundaries(keyed, shards, tolerance):
        if edge < 1 << KEY_BITS:
            high, low = (order(F.lit(signed(x))) for x in (edge >> 64, edge & ((1 << 64) - 1)))
            mine = order(F.col("high"))
            shard += ((mine > high) | ((mine == high) & (order(F.col("low")) >= low))).cast("int")
    group = [shard.alias("shard"), F.pmod("low", F.lit(SLOT_GROUPS)).cast("int").alias("part")]
    # Slots are counted within small even parts of each shard, after the rows of the parts before.
    starts = (keyed.select(group).groupBy("shard", "part").agg(F.count("*").alias("rows"))
              .withColumn("start", F.sum("rows").over(
                  Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
              .select("shard", "part", F.coalesce("start", F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", F.crc32(text)))
    return (rows.select("doc_id", "text", "size", *group).withColumn("place", place).join(starts, ["shard", "part"])
            .select("doc_id", "text", "size", "shard", (F.col("start") + F.col("place") - 1).alias("slot")))
