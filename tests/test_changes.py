"""Change decoding, rule folding, dimension sync, facts and the lake merge."""

import os

from pyspark.sql import functions as F

from tests.builders import DAY0_MS, change, change_topic
from tidemart.functions.values import shard_of
from tidemart.operators import cdc, dims, facts, rules
from tidemart.session import scratch_path
from tidemart.sources import sinks


def decoded(spark, values):
    return cdc.decode_changes(change_topic(spark, values))


def test_decode_skips_tombstones_garbage_and_redeliveries(spark):
    ok = change("cart_info", "c", 100, after={"id": 1, "sku_num": 2, "price": 12.5})
    vals = [ok, None, '{"before":null', ok, change("cart_info", "x", 101, after={"id": 2}), ""]
    rows = decoded(spark, vals).collect()
    assert [(r.seq, r.op, r.ts_ms) for r in rows] == [(1, "c", 100)]
    assert rows[0].after["sku_num"] == "2" and float(rows[0].after["price"]) == 12.5


def test_rules_fold_put_remove_recreate(spark):
    dim = "table_process_dim"
    r1 = {"source_table": "a", "sink_table": "dim_a", "sink_columns": "id,x", "sink_family": "info",
          "sink_row_key": "id"}
    r2 = dict(r1, sink_columns="id,x,y")
    rb = {"source_table": "b", "sink_table": "dim_b", "sink_columns": "id", "sink_family": "info",
          "sink_row_key": "id"}
    vals = [change(dim, "r", 1, after=r1, db="cfg"), change(dim, "r", 2, after=rb, db="cfg"),
            change(dim, "u", 3, before=r1, after=r2, db="cfg"), change(dim, "d", 4, before=rb, db="cfg"),
            change(dim, "c", 5, after=rb, db="cfg"), change(dim, "d", 6, before=rb, db="cfg")]
    got = rules.current_rules(decoded(spark, vals)).collect()
    assert [(r.kind, r.source_table, r.sink_columns, r.source_type) for r in got] == [("dim", "a", "id,x,y", None)]


def test_dimension_puts_keep_old_cells_and_deletes_clear_them(spark):
    dim = "table_process_dim"
    rule = {"source_table": "t", "sink_table": "dim_t", "sink_columns": "id,a,b", "sink_family": "info",
            "sink_row_key": "id"}
    rule_ch = decoded(spark, [change(dim, "r", 1, after=rule, db="cfg")])
    vals = [change("t", "c", 10, after={"id": 1, "a": "x", "b": "y", "z": "not listed"}),
            change("t", "d", 11, before={"id": 1, "a": "x", "b": "y"}),
            change("t", "c", 12, after={"id": 1, "a": "x2", "b": None}),
            change("t", "c", 13, after={"id": 2, "a": "p", "b": "q"}),
            change("t", "u", 14, before={"id": 2}, after={"id": 2, "a": None, "b": "q2"})]
    got = {r.row_key: r.cells for r in rules.dimension_sync(rule_ch, decoded(spark, vals)).collect()}
    assert got == {"1": {"id": "1", "a": "x2"}, "2": {"id": "2", "a": "p", "b": "q2"}}


def test_cart_adds_count_inserts_and_increases(spark):
    vals = [change("cart_info", "c", 1, after={"id": 1, "user_id": "9", "sku_id": 3, "sku_num": 2}),
            change("cart_info", "u", 2, before={"id": 1, "sku_num": 2}, after={"id": 1, "user_id": "9", "sku_id": 3, "sku_num": 5}),
            change("cart_info", "u", 3, before={"id": 1, "sku_num": 5}, after={"id": 1, "user_id": "9", "sku_id": 3, "sku_num": 4})]
    got = [(r.sku_num, r.user_id) for r in facts.cart_adds(decoded(spark, vals)).orderBy("seq").collect()]
    assert got == [(2, 9), (3, 9)]


def _order(ts, oid=100, extra_lines=()):
    lines = [change("order_detail", "c", ts, after={"id": 1, "order_id": oid, "sku_id": 5, "sku_num": 2,
                                                    "order_price": "12.50", "split_total_amount": 25,
                                                    "create_time": "2025-03-03 08:00:00"})]
    lines += list(extra_lines)
    return [change("order_info", "c", ts, after={"id": oid, "user_id": 7, "province_id": 3}), *lines]


def test_order_line_amount_and_missing_coupon(spark):
    d = facts.order_details(decoded(spark, _order(DAY0_MS))).collect()
    assert len(d) == 1
    r = d[0]
    assert str(r.split_original_amount) == "25.0000" and r.coupon_id is None
    assert r.date_id == "2025-03-03" and r.user_id == 7


def test_payment_joins_lines_inside_the_window_only(spark):
    p = DAY0_MS + 3_600_000
    lines = [change("order_detail", "c", ts, after={"id": i, "order_id": 100, "sku_id": 1, "sku_num": 1,
                                                   "order_price": 1, "create_time": ts})
             for i, ts in enumerate([p - 1_800_000, p + 5_000, p - 1_800_001, p + 5_001], start=1)]
    pay = change("payment_info", "u", p, before={"payment_status": "1601"},
                 after={"order_id": 100, "payment_type": "1102", "payment_status": "1602"})
    dic_rows = [change("base_dic", "r", 1, after={"dic_code": "1102", "dic_name": "wallet"})]
    ch = decoded(spark, [change("order_info", "c", p - 2_000_000, after={"id": 100, "user_id": 1}), *lines, pay])
    dic = dims.dictionary(decoded(spark, dic_rows))
    got = sorted(r.order_detail_id for r in facts.payment_lines(ch, facts.order_details(ch), dic).collect())
    assert got == [1, 2]


def test_unknown_code_dropped_or_defaulted(spark):
    dic = dims.dictionary(decoded(spark, [change("base_dic", "r", 1, after={"dic_code": "1", "dic_name": "one"})]))
    df = spark.createDataFrame([("1",), ("9",)], "code string")
    assert [r.name for r in dims.decode(df, dic, "code", "name").collect()] == ["one"]
    got = sorted(r.name for r in dims.decode(df, dic, "code", "name", how="left", default="N/A").collect())
    assert got == ["N/A", "one"]


def test_lake_merge_is_order_independent(spark):
    c1 = change("cart_info", "u", DAY0_MS + 1, after={"id": 1, "sku_num": 1, "is_ordered": 1, "sku_name": "a"})
    c2 = change("cart_info", "u", DAY0_MS + 2, after={"id": 1, "sku_num": None, "is_ordered": 1, "sku_name": "b"})
    results = []
    for order in ([c1, c2], [c2, c1]):
        path = scratch_path(spark, "lake")
        for i, v in enumerate(order):
            versions = facts.cart_versions(decoded(spark, [v]).withColumn("seq", F.lit(i + 1).cast("long")))
            sinks.merge_partial_update(spark, versions, path, ["id", "ds"], facts.CART_STATE_COLUMNS)
        t = sinks.read_lake(spark, path, ["id", "ds", "ts_ms", "sku_name", "sku_num"]).collect()
        results.append([(r.id, r.ds, r.ts_ms, r.sku_name) for r in t])
        assert os.path.isdir(os.path.join(path, "ds=20250303"))
    assert results[0] == results[1] == [(1, "20250303", DAY0_MS + 2, "b")]


def test_shard_of_key_15_over_128_shards(spark):
    assert spark.range(1).select(shard_of(F.lit("15"), 128)).first()[0] == "0115"


def test_snapshot_events_round_trip(spark):
    t = spark.createDataFrame([(1, "a", 2.5), (2, None, 3.0)], "id long, name string, price double")
    ev = cdc.snapshot_events(t, "things", "shop_db", DAY0_MS)
    state = cdc.current_table_state(ev).collect()
    got = sorted((r.row_id, r.row.get("name"), float(r.row["price"])) for r in state)
    assert got == [("1", "a", 2.5), ("2", None, 3.0)]
    assert {r.op for r in ev.collect()} == {"r"}


def test_scan_dim_point_get_and_projection(spark):
    dims_df = spark.createDataFrame([("dim_a", "1", {"id": "1", "x": "p"}), ("dim_a", "2", {"id": "2", "x": "q"}),
                                     ("dim_b", "1", {"id": "1"})], "sink_table string, row_key string, cells map<string,string>")
    got = rules.scan_dim(dims_df, "dim_a", row_keys=["2"], columns=["x"]).collect()
    assert [(r.row_key, r.x) for r in got] == [("2", "q")]
    assert rules.scan_dim(dims_df, "dim_a").count() == 2


def test_serving_load_replay_leaves_table_unchanged(spark):
    rows = [("2025-03-03 00:00:00", "2025-03-03", "v1", 1), ("2025-03-04 00:00:00", "2025-03-04", "v1", 2)]
    df = spark.createDataFrame(rows, "stt string, cur_date string, vc string, pvCt long")
    path = scratch_path(spark, "serving")
    sinks.write_serving(df, path, ["stt", "vc"], batch_id=1)
    first = sorted(sinks.read_serving(spark, path).collect())
    sinks.write_serving(df, path, ["stt", "vc"], batch_id=1)
    assert sorted(sinks.read_serving(spark, path).collect()) == first
    assert "pv_ct" in sinks.read_serving(spark, path).columns
    newer = spark.createDataFrame([("2025-03-04 00:00:00", "2025-03-04", "v1", 5)], df.schema)
    sinks.write_serving(newer, path, ["stt", "vc"], batch_id=2)
    got = {r.stt: r.pv_ct for r in sinks.read_serving(spark, path).collect()}
    assert got == {"2025-03-03 00:00:00": 1, "2025-03-04 00:00:00": 5}
