"""Streaming jobs: batch splits, restarts, replays and re-run batches change nothing."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

import brute
from helpers import rows_of
from tillpoint.plans import changes as jobs
from tillpoint.plans.state import LoadedState
from tillpoint.streaming import live


def _write_part(tables, target: Path, sources, lo, hi, name: str) -> None:
    for s in sources:
        t = tables[s]
        seq = t.column("seq")
        mask = pc.and_(pc.greater(seq, lo) if lo is not None else pc.is_valid(seq),
                       pc.less_equal(seq, hi) if hi is not None else pc.is_valid(seq))
        pq.write_table(t.filter(mask), target / s / f"{name}.parquet")


def _hours(root: str, state: LoadedState) -> list[tuple]:
    """Hourly sales by applying one line change after the other."""
    products = {r.product_id: r.asDict() for r in state.products.collect()}
    lines = {(r.order_id, r.product_id): r.asDict() for r in state.priced_lines.collect()}
    timeline = brute.apply_products(brute.valid_changes(root, "product_changes"), products, {k[1] for k in lines})[3]
    _, applied = brute.apply_lines(brute.valid_changes(root, "line_changes"), lines,
                                   {r.order_id for r in state.orders.collect()}, brute.product_state_at(timeline, products))
    hours = {}
    for c in applied:
        gone = lines.pop((c["before"]["order_id"], c["before"]["product_id"])) if c["before"] else {}
        come = c["after"] or {}
        if come:
            lines[come["order_id"], come["product_id"]] = come
        hour = hours.setdefault(c["ts"].replace(minute=0, second=0, microsecond=0), [0, 0, 0])
        hour[0] += 1
        for i, field in enumerate(("quantity", "total_price"), 1):
            hour[i] += (come.get(field) or 0) - (gone.get(field) or 0)
    return [(hour, *sums) for hour, sums in hours.items()]


def test_order_totals_stream(spark, sf0001):
    got = live.stream_order_totals(spark, sf0001)
    assert rows_of(got.collect()) == rows_of(jobs.order_totals_after_line_changes(spark, sf0001).collect())
