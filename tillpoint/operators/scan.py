"""Segmented prefix scans that do not put a hot key into one task.

A running "last non-NULL value", "maximum" or "sum" over the rows of a key in
sequence order is the building block of every change-set job: whether a row
exists before a change, the value stored before it, the catalogue price in
force at a line change, the largest earlier timestamp of a change.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task. Here the sequence axis is cut into chunks of fixed width; each
(key, chunk) is scanned on its own, each chunk is reduced to one summary
row, the summaries (one per key and chunk, a small table) are scanned per
key, and the carried-in value is joined back. The result is exactly the
unsegmented scan, and the largest task holds one chunk of one key.

Most change sets have no key with so many rows. Then one plain window does,
which needs a single shuffle; :func:`scan_widths` finds out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("last", "max", "sum")


@dataclass(frozen=True)
class Scan:
    """One scanned value: ``name`` receives the scan of ``value`` of ``kind``."""

    name: str
    value: Column
    kind: str = "last"


#: A key with at most this many rows is scanned in one task.
WHOLE_KEY_ROWS = 250_000


def chunk_width(seqs: DataFrame, column: str = "seq", chunks: int = 64) -> Column:
    """Width of a sequence chunk so that ``seqs`` spans about ``chunks`` chunks."""
    stats = seqs.agg(F.ceil((F.max(column) - F.min(column)) / F.lit(chunks)).cast("bigint").alias("width"))
    return F.lit(max(stats.first()["width"] or 1, 1)).cast("bigint")


def scan_widths(rows: DataFrame, ids: dict[str, list[Column]], chunks: int) -> dict[str, Column] | None:
    """Width of a sequence chunk per key column of which one value has too many ``rows``; None if there is none.

    ``ids`` names the columns of ``rows`` that hold values of each key column, each value once per row.
    """
    held = F.array(*[F.struct(F.lit(key).alias("key"), c.alias("id")) for key, columns in ids.items() for c in columns])
    most = (rows.select(F.inline(held)).where("id is not null").groupBy("key", "id").agg(F.count("*").alias("n"))
            .groupBy("key").agg(F.max("n").alias("n")).where(F.col("n") > WHOLE_KEY_ROWS).collect())
    return dict.fromkeys([r["key"] for r in most], chunk_width(rows, "seq", chunks)) if most else None


def width_for(widths: Column | dict[str, Column] | None, keys: list[str]) -> Column | None:
    """The width for scans by ``keys``. One key column without frequent values is enough to keep a key in one piece."""
    if not isinstance(widths, dict):
        return widths
    return widths[keys[0]] if all(k in widths for k in keys) else None


def _in_chunk(kind: str, v: Column, w: Window) -> Column:
    if kind == "last":
        return F.last(v, ignorenulls=True).over(w)
    if kind == "max":
        return F.max(v).over(w)
    return F.sum(v).over(w)


def _summary(kind: str, v: Column, order: str) -> Column:
    if kind == "last":
        return F.max_by(v, F.when(v.isNotNull(), F.col(order)))
    if kind == "max":
        return F.max(v)
    return F.sum(v)


def _combine(kind: str, inner: Column, carried: Column) -> Column:
    if kind == "last":
        return F.coalesce(inner, carried)
    if kind == "max":
        return F.greatest(inner, carried)
    return F.coalesce(inner, F.lit(0)) + F.coalesce(carried, F.lit(0))


def prefix_scan(df: DataFrame, keys: list[str], order: str, scans: list[Scan],
                width: Column | dict[str, Column] | None, inclusive: bool = False, position: str | None = None) -> DataFrame:
    """Add one column per scan: its running value over earlier rows of the key.

    Without a ``width``, each key is scanned in one piece; see also :func:`width_for`. With ``inclusive``
    the row itself counts. ``order`` must be unique within a key. "last" yields the last non-NULL value, "max" the maximum and
    "sum" the sum (0 when there is nothing before). An ``order`` that is a
    struct needs its leading number as ``position``, which is cut into chunks.
    """
    for s in scans:
        if s.kind not in KINDS:
            raise ValueError(f"unknown scan kind {s.kind}")
    end = 0 if inclusive else -1
    width = width_for(width, keys)
    if width is None:
        whole = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, end)
        found = {s.name: _in_chunk(s.kind, s.value, whole) for s in scans}
        return df.withColumns({s.name: F.coalesce(found[s.name], F.lit(0)) if s.kind == "sum" else found[s.name]
                               for s in scans})
    chunk = "_scan_chunk"
    vals = {f"_scan_v{i}": s for i, s in enumerate(scans)}
    d = df.withColumn(chunk, F.floor(F.col(position or order) / width).cast("bigint"))
    d = d.withColumns({name: s.value for name, s in vals.items()})
    w = (Window.partitionBy(*keys, chunk).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, end))
    d = d.withColumns({f"{name}_in": _in_chunk(s.kind, F.col(name), w) for name, s in vals.items()})

    summary = d.groupBy(*keys, chunk).agg(
        *[_summary(s.kind, F.col(name), order).alias(f"{name}_sum") for name, s in vals.items()])
    carry_w = (Window.partitionBy(*keys).orderBy(chunk)
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = summary.select(*keys, chunk, *[
        _in_chunk(s.kind, F.col(f"{name}_sum"), carry_w).alias(f"{name}_carry")
        for name, s in vals.items()])

    out = d.join(carried, [*keys, chunk], "left")
    out = out.withColumns({s.name: _combine(s.kind, F.col(f"{name}_in"), F.col(f"{name}_carry"))
                           for name, s in vals.items()})
    drop = [chunk] + [c for name in vals for c in (name, f"{name}_in", f"{name}_carry")]
    return out.drop(*drop)


def last_before(queries: DataFrame, timeline: DataFrame, keys: list[str], order: str, width: Column | None,
                state: str = "state", position: str | None = None) -> DataFrame:
    """Each query row with the last ``state`` that ``timeline`` gives its key before its ``order``, or NULL.

    ``timeline`` holds (<keys>, order, state) rows. Both sides are scanned
    together, so a key with many queries can be split into chunks.
    """
    marker = "_asof_query"
    q = queries.withColumn(marker, F.lit(True)).withColumn(
        "_asof_state", F.lit(None).cast(timeline.schema[state].dataType))
    t = timeline.select(*keys, order, F.col(state).alias("_asof_state")).withColumn(marker, F.lit(False))
    scanned = prefix_scan(q.unionByName(t, allowMissingColumns=True), keys, order,
                          [Scan("_asof_prev", F.col("_asof_state"))], width, position=position)
    return scanned.where(F.col(marker)).withColumn(state, F.col("_asof_prev")).drop(marker, "_asof_state", "_asof_prev")


def as_of(queries: DataFrame, timeline: DataFrame, initial: DataFrame, keys: list[str],
          order: str, width: Column | None, state: str = "state", position: str | None = None) -> DataFrame:
    """For each query row, the ``state`` of its key as of just before its ``order``.

    ``timeline`` holds (<keys>, order, state) rows, each the state a key takes
    from that point on; ``initial`` holds (<keys>, state) for keys that
    exist before the first timeline row. Query rows keep their own columns
    and gain ``state`` (NULL when the key has neither).
    """
    # Only the queried keys' starting states: the (possibly huge) initial
    # table is filtered by a semi-join before it meets the queries.
    init = (initial.join(queries.select(*keys).distinct(), keys, "left_semi")
            .select(*keys, F.col(state).alias("_asof_init")))
    return (last_before(queries, timeline, keys, order, width, state, position)
            .join(init, keys, "left")
            .withColumn(state, F.coalesce(state, "_asof_init"))
            .drop("_asof_init"))
