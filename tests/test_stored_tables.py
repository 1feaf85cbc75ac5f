"""What the change jobs leave in the stored tables when they run one after another."""

from __future__ import annotations

import tempfile

from tillpoint import schemas
from tillpoint.plans import changes, reporting
from tillpoint.sources.tables import TableStore


def test_order_changes_keep_stored_totals(spark, sf0001):
    warehouse = tempfile.mkdtemp(prefix="totals-test-")
    before = {r.order_id: r.total_price for r in reporting.calculate_totals(spark, sf0001, warehouse).collect()}
    changes.apply_order_changes(spark, sf0001, warehouse)
    after = {r.order_id: r.total_price
             for r in TableStore(spark, warehouse).read("orders", schemas.ORDERS).collect()}
    changed = {r.order_id for r in changes.ChangeState(spark, sf0001).images("order_changes", "order_id").collect()}
    kept = set(before) & set(after) - changed
    assert kept and all(after[i] == before[i] for i in kept)
    assert sum(v is not None for v in after.values()) > 0.9 * sum(v is not None for v in before.values())


def test_price_history_is_stored_once_by_all_jobs(spark, sf0001):
    warehouse = tempfile.mkdtemp(prefix="history-test-")
    logged = changes.price_history_log(spark, sf0001, warehouse).count()
    changes.apply_product_changes(spark, sf0001, warehouse)
    stored = TableStore(spark, warehouse).read_parts("price_history", schemas.PRICE_HISTORY, before="~")
    assert logged > 0 and stored.count() == stored.select("id").distinct().count() == logged
    # A later set of changes is added to what is there.
    later = stored.limit(1).selectExpr("id + 1000000000 AS id", "product_id", "change_time", "old_price", "new_price")
    TableStore(spark, warehouse).append_new("price_history", later.unionByName(stored), schemas.PRICE_HISTORY, "id")
    assert stored.sparkSession.read.parquet(f"{warehouse}/price_history/v=0").count() == logged + 1
