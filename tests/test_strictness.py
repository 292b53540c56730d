"""Lines that look like JSON, repeated loads and large batches. All rows are made up."""

import pandas as pd

from tests.builders import DAY0_MS, change, change_topic, log, log_topic
from tidemart.operators import cdc, dedup, facts, logs
from tidemart.session import scratch_path
from tidemart.sources.sinks import write_day_partitioned


def test_only_whole_json_objects_are_records(spark):
    bad = ["{'a':1}", '{"a":1}{"b":2}', '{"a":1} x}', '{"a":NaN}', '{"a":1},{"b":2}', "[1]", "", "  ", '{"a":1', "null", '"{}"']
    good = ['{"a":1}', '\t{"a":1}\r\n', " {} ", '{"a":{"b":[1,2]}}']
    found = {r.value for r in logs.quarantine(log_topic(spark, bad + good)).collect()}
    assert found == set(bad)


def test_cart_inserts_by_either_letter(spark):
    rows = [change("cart_info", op, DAY0_MS + k, after={"id": k, "user_id": "1", "sku_id": 2, "sku_num": 3}) for k, op in enumerate("ci")]
    decoded = cdc.decode_changes(change_topic(spark, rows), ["cart_info"], ops=[*cdc.CHANGE_OPS, "i"])
    assert facts.cart_adds(decoded).count() == 2
    assert cdc.decode_changes(change_topic(spark, rows), ["cart_info"]).count() == 1


def test_day_folders_keep_earlier_loads(spark):
    path = scratch_path(spark, "days")
    lines = lambda values: spark.createDataFrame([(v,) for v in values], "value string")
    write_day_partitioned(lines([log("m", DAY0_MS + k) for k in range(100)]), path, "first")
    for _ in range(2):
        write_day_partitioned(lines([log("late", DAY0_MS)]), path, "second")
    assert spark.read.text(path).count() == 101


def test_filter_stages_hold_large_batches():
    keys = pd.DataFrame({"order_id": range(40_000), "ts_ms": range(40_000)})
    run = dedup._bloom_partition(["order_id", "ts_ms"], 500, 0.01)
    kept = sum(len(part) for part in run(iter([keys[i:i + 10_000] for i in range(0, 40_000, 10_000)] + [keys])))
    assert 0.985 * 40_000 <= kept <= 40_000
