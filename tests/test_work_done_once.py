"""Costly steps run once, and only on the rows that need them."""

from pyspark.sql import functions as F

from tests.builders import DAY0_MS, change, change_topic
from tidemart.operators.cdc import decode_changes
from tidemart.plans import serving, traffic


def test_summary_is_worked_out_once_for_all_loads(spark, monkeypatch):
    made = spark.sparkContext.accumulator(0)

    def seen(text):
        made.add(1)
        return text

    rows = spark.createDataFrame(
        [(f"2025-03-0{day} 00:00:00", f"2025-03-0{day} 00:00:10", f"2025-03-0{day}", "v1", "web", "1", "0", 1) for day in (3, 4)],
        "stt string, edt string, cur_date string, vc string, ch string, ar string, is_new string, uv_ct long")
    rows = rows.withColumn("stt", F.udf(seen, "string").asNondeterministic()("stt"))
    monkeypatch.setattr(traffic, "traffic_channel_window", lambda *_: rows)
    assert serving.summary_load_idempotent(spark, "").count() == 2
    assert made.value == 2


def test_strict_check_is_left_to_rows_of_wanted_tables(spark, tmp_path):
    change_topic(spark, [change(t, "c", DAY0_MS, after={"id": 1}) for t in ("cart_info", "user_info")]).write.parquet(f"{tmp_path}/topic")
    events = decode_changes(spark.read.parquet(f"{tmp_path}/topic"), ["cart_info"])
    assert [r.table_name for r in events.collect()] == ["cart_info"]
    # As a filter the check would move below the one that picks the tables.
    plan = events._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert any("variant" in line.lower() for line in plan)
    assert not [line for line in plan if line.lstrip(" :+-").startswith("Filter") and "variant" in line.lower()]
