from pyspark.sql import functions as F

from tillpoint.operators import changes, ingest, scan
from tillpoint.plans.changes import ChangeState
from tillpoint.operators.scan import Scan, prefix_scan


def test_loaded_tables_are_read_back_from_where_they_were_saved(spark, odd):
    state = ChangeState(spark, odd)
    for table in (state.products, state.customers, state.orders, state.lines, state.totalled_orders, state.zips):
        assert not any(f.startswith(("file:" + odd, "file://" + odd)) for f in table.inputFiles())


def test_keys_scanned_whole_or_in_chunks(spark, monkeypatch):
    rows = spark.createDataFrame([(k, s, s if s % 3 else None) for k in (1, 2) for s in range(40)], "key long, seq long, x long")
    scans = [Scan("last", F.col("x")), Scan("most", F.col("x"), "max"), Scan("total", F.coalesce("x", F.lit(0)), "sum")]
    found = [sorted(prefix_scan(rows, ["key"], "seq", scans, w).select("key", "seq", "last", "most", "total").collect())
             for w in (None, F.lit(7))]
    assert found[0] == found[1]
    assert found[0][5] == (1, 5, 4, 4, 7)
    feed = {"product_changes": rows.select("seq", *(F.struct(F.col("key").alias("product_id")).alias(i) for i in ("before", "after")))}
    assert changes.key_width(feed, 4) is None
    monkeypatch.setattr(scan, "WHOLE_KEY_ROWS", 39)
    assert changes.key_width(feed, 4) is not None


def test_only_keys_with_frequent_values_are_cut(spark, monkeypatch):
    lines = spark.createDataFrame([(s, (s, 7), (s, 7)) for s in range(40)],
                                  "seq long, before struct<order_id long, product_id long>, after struct<order_id long, product_id long>")
    monkeypatch.setattr(scan, "WHOLE_KEY_ROWS", 39)
    widths = changes.key_width({"line_changes": lines}, 4)
    assert set(widths) == {"product_id"}
    assert scan.width_for(widths, ["order_id", "product_id"]) is None


def test_changes_apply_alike_with_a_key_cut_into_chunks(spark, sf0001, monkeypatch):
    def found():
        final = ChangeState(spark, sf0001).combined.final
        return sorted(final.lines.collect()), sorted(final.orders.select("order_id", "total_price").collect(), key=lambda r: r[0])

    whole = found()
    monkeypatch.setattr(scan, "WHOLE_KEY_ROWS", 20)
    assert changes.key_width({"line_changes": ChangeState(spark, sf0001).changes("line_changes")}, 4)
    assert found() == whole


def test_first_rows_per_key_need_no_join(spark):
    rows = spark.createDataFrame([(1, "b", "f", 2), (1, "a", "f", 3), (1, "b", "f", 2), (2, None, "f", 1), (None, "c", "f", 4)],
                                 "id long, name string, src_file string, line_no long")
    loaded = ingest.keep_first(rows, ["id"], "names", "id")
    assert sorted(loaded.rows.collect()) == [(1, "b", "f", 2), (2, None, "f", 1)]
    assert loaded.rejects.count() == 3
    assert "Join" not in loaded.rows._jdf.queryExecution().optimizedPlan().toString()


def test_units_are_counted_in_as_many_tasks_as_set(spark):
    units = spark.createDataFrame([(n % 50, 1) for n in range(200)], "order_id long, product_id long")
    dealt = ingest.dealt_by_order(units)
    assert dealt.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert dealt.count() == 200
