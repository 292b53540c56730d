"""Log parsing, quarantine, new-visitor repair and the five-way split."""

from pyspark.sql import functions as F

from tests.builders import DAY0_MS, log, log_topic
from tidemart.operators import logs
from tidemart.operators.skew import attach_per_key

DAY = 86_400_000


def test_dirty_lines_go_to_quarantine(spark):
    good = log("m1", DAY0_MS, page={"page_id": "home"})
    # Truncated JSON, an empty line, a plain word, a JSON array and a tombstone.
    topic = log_topic(spark, ["{bad", "", good, "heartbeat", "[1,2]", None])
    dirty = {r.log_id for r in logs.quarantine(topic).collect()}
    assert dirty == {1, 2, 4, 5}
    assert [r.log_id for r in logs.records(topic).collect()] == [3]


def test_repeated_text_counts_once_at_smallest_position(spark):
    v = log("m1", DAY0_MS, page={"page_id": "home"})
    topic = log_topic(spark, [v, v, v], first_id=10)
    assert [r.log_id for r in logs.records(topic).collect()] == [10]


def test_split_page_with_error_displays_and_action(spark):
    v = log("m1", DAY0_MS, page={"page_id": "good_detail", "item": "7", "item_type": "sku_id"},
            displays=[{"item": "1", "item_type": "sku_id", "pos_id": 2, "pos_seq": 0},
                      {"item": "2", "item_type": "sku_id", "pos_id": "x", "pos_seq": 1}],
            actions=[{"action_id": "favor_add", "item": "7", "item_type": "sku_id", "ts": DAY0_MS + 5}],
            err={"error_code": 1234, "msg": "boom"})
    rows = logs.split_log(logs.cleaned(log_topic(spark, [v]))).collect()
    kinds = sorted(r.kind for r in rows)
    assert kinds == ["action", "display", "display", "err", "page"]
    err = [r for r in rows if r.kind == "err"][0]
    assert err.error_code == "1234" and err.record == v
    disp = sorted((r.idx, r.pos_id, r.item) for r in rows if r.kind == "display")
    assert disp == [(0, 2, "1"), (1, None, "2")]
    act = [r for r in rows if r.kind == "action"][0]
    assert act.ts == DAY0_MS + 5 and act.action_id == "favor_add"


def test_start_record_gives_only_a_start_row(spark):
    v = log("m1", DAY0_MS, start={"entry": "icon", "loading_time": "abc"},
            displays=[{"item": "1", "item_type": "sku_id"}])
    rows = logs.split_log(logs.cleaned(log_topic(spark, [v]))).collect()
    assert [(r.kind, r.entry, r.loading_time) for r in rows] == [("start", "icon", None)]


def _repaired(spark, values):
    r = logs.cleaned(log_topic(spark, values))
    return [x.is_new for x in r.orderBy("log_id").select(F.col("common.is_new").alias("is_new")).collect()]


def test_new_flag_kept_on_first_day_only(spark):
    vals = [log("m1", DAY0_MS + 1000, "1", page={"page_id": "home"}),
            log("m1", DAY0_MS + 2000, "1", page={"page_id": "mine"}),
            log("m1", DAY0_MS + DAY + 10, "1", page={"page_id": "home"})]
    assert _repaired(spark, vals) == ["1", "1", "0"]


def test_device_first_seen_as_old_never_becomes_new(spark):
    vals = [log("m2", DAY0_MS + 1000, "0", page={"page_id": "home"}),
            log("m2", DAY0_MS + 2000, "1", page={"page_id": "home"})]
    assert _repaired(spark, vals) == ["0", "0"]


def test_repair_orders_by_event_time_not_arrival(spark):
    # The later-arriving record is the device's first by time.
    vals = [log("m3", DAY0_MS + DAY + 5, "1", page={"page_id": "home"}),
            log("m3", DAY0_MS + 5, "1", page={"page_id": "home"})]
    assert _repaired(spark, vals) == ["0", "1"]


def test_split_hot_key_join_matches_plain_join(spark):
    rows = [(i, "hot" if i % 3 else f"k{i}") for i in range(300)]
    big = spark.createDataFrame(rows, "rid long, key string")
    per_key = big.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("rid").alias("first"))
    salted = attach_per_key(big, per_key, "key", "n", rows_per_task=10)
    plain = big.join(per_key.drop("n"), "key", "left")
    assert salted.where("key = 'hot'").count() == 200
    assert sorted(salted.collect()) == sorted(plain.select(*salted.columns).collect())


def test_day_buckets_read_seconds_and_millis(spark):
    topic = log_topic(spark, ['{"ts": 1700000000}', '{"ts": 1700000000000}', '{"ts": 17', None,
                              '{"ts": "1700000000000"}'])
    got = {r.day: r.row_count for r in logs.day_partition_counts(topic).collect()}
    assert got == {"20231115": 2, "error_bucket": 2}


def test_every_numeric_time_has_a_day(spark):
    lines = ['{"ts": 1e15}', '{"ts": 9e15}', '{"ts": -1}', '{"ts": 1e17}', '{"ts": "x"}']
    got = {r.day: r.row_count for r in logs.day_partition_counts(log_topic(spark, lines)).collect()}
    assert got.pop("error_bucket") == 2 and got.pop("19700101") == 1 and len(got) == 2 and all(d.strip("+").isdigit() for d in got)
