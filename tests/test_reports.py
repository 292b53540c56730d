"""Reports against plain recounts of the jobs they build on."""

from collections import Counter, defaultdict

from tidemart.functions.times import DAY_MS, offset_ms
from tidemart.operators import cdc, rules
from tidemart.plans import changes, reports, trade, traffic_logs


def _day(ms):
    return (ms + offset_ms("+08:00")) // DAY_MS


def _live(spark, folder, table):
    return [r for r in changes.current_table_state(spark, folder).where(f"table_name = '{table}'").collect()]


def test_order_reconciliation_matches_headers_and_lines(spark, sf0001):
    headers = {int(r.row_id): round(float(r.row["total_amount"]) * 100) for r in _live(spark, sf0001, "order_info")}
    lines, count = defaultdict(int), Counter()
    for r in _live(spark, sf0001, "order_detail"):
        order = int(r.row["order_id"])
        lines[order] += round(float(r.row["split_total_amount"] or 0) * 100)
        count[order] += 1
    want = {o: (count[o], "missing_header" if o not in headers else "missing_lines" if not count[o]
                else "ok" if headers[o] == lines[o] else "differs") for o in {*headers, *count}}
    assert {r.order_id: (r.line_count, r.status) for r in reports.order_reconciliation(spark, sf0001).collect()} == want


def test_hot_users_have_shards_of_their_own(spark, sf0001, tmp_path):
    users = Counter(r.row["user_id"] for r in _live(spark, sf0001, "order_info"))
    hot = [u for u, _ in users.most_common(2)]
    got = reports.write_order_shards(spark, sf0001, str(tmp_path / "orders"), hot).collect()
    assert Counter(r.user_id for r in got) == users
    assert {r.user_id for r in got if r.shard == "9001"} == {hot[0]} and {r.user_id for r in got if r.shard == "9002"} == {hot[1]}
    assert all(len({r.shard for r in got if r.user_id == u}) == 1 for u in users)


def test_device_retention_recounted(spark, sf0001):
    new, active = {}, defaultdict(set)
    for r in traffic_logs.is_new_repair(spark, sf0001).where("mid is not null and ts is not null").collect():
        active[r.mid].add(_day(r.ts))
        if r.is_new == "1":
            new[r.mid] = _day(r.ts)
    size = Counter(new.values())
    want = Counter((size[d], d2 - d, d) for m, d in new.items() for d2 in active[m] if d2 >= d)
    got = reports.device_retention(spark, sf0001).selectExpr(
        "new_count", "datediff(active_date, new_date) gap", "datediff(new_date, '1970-01-01') day", "retained_count").collect()
    assert {tuple(r)[:3]: r.retained_count for r in got} == dict(want)


def test_funnel_counts_distinct_users_of_each_day(spark, sf0001):
    want = Counter(d for d, _ in {(_day(r.ts_ms), r.user_id) for r in trade.cart_add_facts(spark, sf0001).collect() if r.user_id is not None})
    got = reports.daily_action_funnel(spark, sf0001).selectExpr("datediff(cur_date, '1970-01-01') day", "cart_count").collect()
    assert {r.day: r.cart_count for r in got if r.cart_count} == dict(want)


def test_live_dimension_row_without_cells_is_kept(spark):
    routed = spark.createDataFrame([("dim_a", "1", "c", 1, 1, {}), ("dim_a", "2", "c", 1, 2, {"x": "1"}), ("dim_a", "3", "c", 1, 3, {"x": "1"}),
                                    ("dim_a", "3", "d", 2, 4, {})], "sink_table string, row_key string, op string, ts_ms long, seq long, cells map<string,string>")
    assert {r.row_key: r.cells for r in rules.apply_dimension_changes(routed).collect()} == {"1": {}, "2": {"x": "1"}}


def test_audit_keeps_the_latest_event_of_an_id(spark):
    events = spark.createDataFrame([(2, "u", "d", "t", 5, None, {"id": "1", "v": "b"}), (1, "c", "d", "t", 5, None, {"id": "1", "v": "a"})],
                                   "seq long, op string, db string, table_name string, ts_ms long, before map<string,string>, after map<string,string>")
    assert [(r.id, r.seq, r.op) for r in cdc.change_audit(events).collect()] == [("1_5", 2, "u")]
