"""Updates that change a row's key, and what the replay of changes reads for them."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillpoint.operators import pricing, replay

ROW = "struct<id: long, name: string>"


def test_only_keys_of_moves_are_scanned_again(spark, monkeypatch):
    # Made up for the test: 3 moves to 4 only once 4 has moved to 5, 9 can't move to 6, and 100 keys never move.
    changes = [(1, "U", (4, "d"), (5, "d")), (2, "U", (3, "c"), (4, "c")), (3, "U", (9, "i"), (6, "i")), (4, "U", (4, "c"), (4, "x")),
               *((100 + n, "U", (100 + n, "old"), (100 + n, "new")) for n in range(100))]
    valid = spark.createDataFrame(changes, f"seq long, op string, before {ROW}, after {ROW}").withColumn("ts", F.current_timestamp())
    start = spark.createDataFrame([(k, (k, "old")) for k in (3, 4, 6, 9, *range(100, 205))], f"id long, row {ROW}")
    scanned, scan = [], replay._scan_state

    def counted(events, *rest):
        scanned.append(events.count())
        return scan(events, *rest)

    monkeypatch.setattr(replay, "_scan_state", counted)
    done = replay.replay(replay.change_events(valid, ["id"]).withColumn("ok", F.lit(True)), start, ["id"], None)
    assert {r.id: r.row.name for r in done.table.collect()} == {
        4: "x", 5: "d", 6: "old", 9: "old", **{100 + n: "new" for n in range(100)}, **{200 + n: "old" for n in range(5)}}
    assert {r.id: r.row and r.row.name for r in done.changed.where("id < 100").collect()} == {3: None, 4: "x", 5: "d"}
    assert done.events.count() == scanned[0] == 107
    assert len(scanned) > 2 and set(scanned[1:]) == {7}


def test_order_totals_are_made_only_for_steps_that_read_them(spark):
    orders = spark.createDataFrame([(1, 7), (2, None)], "order_id long, customer_id long")
    lines = spark.createDataFrame([(1, 2, 3)], "order_id long, quantity int, total_price int")
    buyers = pricing.total_orders(orders, lines).select("order_id", "customer_id")
    assert "Join" not in buyers._jdf.queryExecution().optimizedPlan().toString()
