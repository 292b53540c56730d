"""Streamed summaries that late, lost and repeated messages correct. All records are made up."""

import random

from pyspark.sql import functions as F

from tests.builders import DAY0_MS, change, change_topic, log, log_topic
from tidemart.functions.times import DAY_MS
from tidemart.operators import cdc, facts, logs, summaries
from tidemart.session import scratch_path
from tidemart.sources.sinks import merge_differences, merge_partial_update, read_lake, read_serving, read_totals, write_serving
from tidemart.streaming import corrections


def _stream(spark, batches: list, summary, check) -> None:
    """Feed the batches one by one, each after a restart, and call ``check`` with their number after each."""
    folder, out, checkpoint = (scratch_path(spark, n) for n in ("topic", "out", "checkpoint"))
    for i, batch in enumerate(batches):
        batch.coalesce(1).write.mode("append").parquet(folder)
        raw = spark.readStream.schema(batch.schema).parquet(folder)
        corrections.corrected_stream(raw, summary, out, checkpoint).awaitTermination()
        check(i, corrections.read_corrected(spark, summary, out))


def test_a_late_login_moves_and_takes_back_counts(spark):
    visit = lambda day, second: log("m", DAY0_MS + day * DAY_MS + second * 1000, uid="u", page={"page_id": "home"})
    batches = [log_topic(spark, [v], i + 1) for i, v in enumerate([visit(0, 50), visit(9, 50), visit(5, 10), visit(0, 5), visit(0, 5)])]
    start = lambda day, second: DAY0_MS + day * DAY_MS + second * 1000
    want = [{start(0, 50): (0, 1)}, {start(0, 50): (0, 1), start(9, 50): (1, 1)},
            # The gap falls below eight days; then the first login of a day comes late and its old window empties.
            {start(0, 50): (0, 1), start(5, 10): (0, 1), start(9, 50): (0, 1)}]
    want += [{start(0, 0): (0, 1), start(5, 10): (0, 1), start(9, 50): (0, 1)}] * 2

    def check(i, totals):
        assert {r._w: (r.back_ct, r.uu_ct) for r in totals.collect()} == want[i]

    _stream(spark, batches, corrections.USER_LOGINS, check)


def test_orders_equal_one_batch_run_wherever_they_are_cut(spark, monkeypatch):
    monkeypatch.setattr(corrections, "FOLD", 2)
    rng = random.Random(7)
    messages = []
    for order in range(12):
        messages.append(change("order_info", "c", DAY0_MS + order, after={"id": order, "user_id": 1, "province_id": rng.choice([1, 2, None])}))
        messages.append(change("order_info", "u", DAY0_MS + 5000, before={"order_status": "1001"}, after={"id": order, "order_status": "1002"}))
        messages += [change("order_detail", "c", DAY0_MS + rng.choice([0, 900, 1500]), after={
            "id": order * 10 + i, "order_id": order, "sku_id": rng.choice([1, 2]), "sku_num": 2, "order_price": 5, "split_total_amount": rng.choice([None, 3, 10])}) for i in range(3)]
    messages += rng.sample(messages, 15)
    # A line inserted anew replaces the first, which is then delivered again.
    messages += [change("order_detail", "c", DAY0_MS + 2500, after={"id": 1, "order_id": 0, "sku_id": 3, "sku_num": 1, "order_price": 1, "split_total_amount": 1}), messages[2]]
    rng.shuffle(messages)
    topic = change_topic(spark, messages)
    cuts = [0, 9, 10, 40, 70, len(messages)]
    for summary, sums in ((corrections.SKU_ORDERS, summaries.sku_order_sums), (corrections.PROVINCE_ORDERS, summaries.province_order_sums)):
        def check(i, totals):
            seen = cdc.decode_changes(topic.where(F.col("seq") <= cuts[i + 1]))
            want = sums(facts.order_details(seen)).select(*totals.columns)
            assert sorted(map(str, totals.collect())) == sorted(map(str, want.collect()))

        _stream(spark, [topic.where((F.col("seq") > a) & (F.col("seq") <= b)) for a, b in zip(cuts, cuts[1:])], summary, check)


def test_views_of_the_day(spark):
    visit = lambda page, second: log("m", DAY0_MS + second * 1000, page={"page_id": page})
    batches = [log_topic(spark, [visit("home", 30), visit("good_detail", 31), visit("cart", 1)]), log_topic(spark, [visit("home", 5)], 9)]

    def check(i, totals):
        want = [{30: (1, 1)}, {0: (1, 0), 30: (0, 1)}][i]
        assert {(r._w - DAY0_MS) // 1000: (r.home_uv_ct, r.good_detail_uv_ct) for r in totals.collect()} == want

    _stream(spark, batches, corrections.HOME_DETAIL_VIEWS, check)
    assert logs.page_rows(batches[0], repair=False).count() == 3


def test_differences_merged_again_change_nothing(spark):
    path = scratch_path(spark, "totals")
    rows = lambda *r: spark.createDataFrame(r, "day int, k string, n long")
    merge = lambda batch, *r: merge_differences(rows(*r), path, ["k"], ["n"], batch)
    read = lambda: {(r.day, r.k): r.n for r in read_totals(spark, path, "day int, k string, n long", ["n"]).collect()}
    merge(0, (1, "a", 2), (1, None, 1), (2, "a", 5))
    for _ in range(2):
        merge(1, (1, "a", -2), (1, "b", 1), (1, "b", 1), (1, None, 1))
        assert read() == {(1, "b"): 2, (1, None): 2, (2, "a"): 5}
    merge(2, (1, "a", 1))
    assert read() == {(1, "a"): 1, (1, "b"): 2, (1, None): 2, (2, "a"): 5}


def test_rows_without_a_date_survive_later_loads(spark):
    rows = lambda *r: spark.createDataFrame(r, "cur_date string, k string, n long")
    path = scratch_path(spark, "serving")
    write_serving(rows((None, "a", 1), ("2025-03-03", "a", 1)), path, ["cur_date", "k"], 0)
    write_serving(rows((None, "b", 2)), path, ["cur_date", "k"], 1)
    assert {(r.cur_date, r.k): r.n for r in read_serving(spark, path).collect()} == {(None, "a"): 1, (None, "b"): 2, ("2025-03-03", "a"): 1}
    carts = lambda *r: spark.createDataFrame(r, "id long, ds string, ts_ms long, seq long, n long")
    lake = scratch_path(spark, "lake")
    merge_partial_update(spark, carts((1, None, 1, 1, 5)), lake, ["id", "ds"], ["n"])
    merge_partial_update(spark, carts((2, None, 1, 2, 6)), lake, ["id", "ds"], ["n"])
    assert {r.id: r.n for r in read_lake(spark, lake, ["id", "n"]).collect()} == {1: 5, 2: 6}


def test_lines_are_published_early_and_corrected(spark):
    line = change("order_detail", "c", DAY0_MS, after={"id": 1, "order_id": 5, "sku_id": 2, "sku_num": 1, "order_price": 10})
    order = change("order_info", "c", DAY0_MS, after={"id": 5, "user_id": 7})
    coupon = change("order_detail_coupon", "c", DAY0_MS, after={"id": 3, "order_id": 5, "order_detail_id": 1, "coupon_id": 4})
    folder, out, checkpoint = (scratch_path(spark, n) for n in ("topic", "out", "checkpoint"))
    for i, (message, want) in enumerate([(order, []), (line, [(1, 7, None)]), (coupon, [(1, 7, 4)]), (line, [(1, 7, 4)])]):
        batch = change_topic(spark, [message], i + 1)
        batch.coalesce(1).write.mode("append").parquet(folder)
        corrections.order_detail_stream(spark.readStream.schema(batch.schema).parquet(folder), out, checkpoint).awaitTermination()
        assert [(r.id, r.user_id, r.coupon_id) for r in corrections.read_order_details(spark, out).collect()] == want
