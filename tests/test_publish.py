"""Publishing steps write what the jobs return."""

import os

from tests.builders import change, change_topic
from tidemart.operators import cdc
from tidemart.plans import changes, reviews, serving, trade, traffic, traffic_logs
from tidemart.session import scratch_path
from tidemart.sources import sinks


def test_log_outputs_written_per_kind(spark, sf0001):
    out = scratch_path(spark, "log_topics")
    traffic_logs.publish_log_outputs(spark, sf0001, out)
    split = traffic_logs.log_cleaning_split(spark, sf0001)
    for kind in ("err", "start", "page", "display", "action"):
        assert spark.read.json(f"{out}/{kind}").count() == split.where(f"kind = '{kind}'").count()
    assert spark.read.json(f"{out}/dirty").count() == traffic_logs.log_quarantine(spark, sf0001).count()


def test_dimensions_and_routed_facts_written(spark, sf0001):
    dims_out, facts_out = scratch_path(spark, "dims"), scratch_path(spark, "facts")
    changes.publish_dimensions(spark, sf0001, dims_out)
    changes.publish_fact_topics(spark, sf0001, facts_out)
    assert spark.read.parquet(dims_out).count() == changes.dimension_sync(spark, sf0001).count()
    sinks_seen = {d for d in os.listdir(facts_out) if d.startswith("sink_table=")}
    want = {f"sink_table={r.sink_table}" for r in changes.fact_routing(spark, sf0001).select("sink_table").distinct().collect()}
    assert sinks_seen == want


def test_audit_store_upsert_is_idempotent(spark, sf0001):
    store = scratch_path(spark, "audit")
    changes.publish_change_audit(spark, sf0001, store)
    n = spark.read.parquet(store).count()
    changes.publish_change_audit(spark, sf0001, store)
    assert spark.read.parquet(store).count() == n == changes.change_audit_log(spark, sf0001).count()


def test_trade_topics_and_feed_written(spark, sf0001):
    out = scratch_path(spark, "trade")
    trade.publish_trade_facts(spark, sf0001, out)
    assert spark.read.json(f"{out}/dwd_trade_order_detail").count() == trade.order_detail_facts(spark, sf0001).count()
    feed, store = scratch_path(spark, "feed"), scratch_path(spark, "blacklist")
    want = reviews.review_blacklist_feed(spark, sf0001).count()
    for loads in (1, 2):
        reviews.publish_blacklist_feed(spark, sf0001, feed, store)
        assert spark.read.json(f"{feed}/blacklist_feed").count() == loads * want
        assert sinks.read_serving(spark, store).count() == want


def test_wide_reviews_and_keywords_written(spark, sf0001):
    out, store = scratch_path(spark, "reviews"), scratch_path(spark, "keywords")
    reviews.publish_wide_reviews(spark, sf0001, out)
    assert spark.read.json(f"{out}/dwd_comment_order_wide").count() == reviews.comment_order_wide(spark, sf0001).count()
    want = traffic.keyword_page_window(spark, sf0001)
    for _ in range(2):
        serving.load_keywords(spark, sf0001, store)
        assert sorted(sinks.read_serving(spark, store, want.columns).collect()) == sorted(want.collect())


def test_catalog_tables_follow_their_rules(spark):
    """Rules and rows are made up for the test."""
    def rule(op, ts, source, sink, columns):
        image = {"source_table": source, "sink_table": sink, "sink_columns": columns, "sink_family": "info", "sink_row_key": "id"}
        return change("table_process_dim", op, ts, **{"before" if op == "d" else "after": image})

    steps = [rule("r", 1, "brand", "dim_brand", "id,name"), rule("r", 2, "shop", "dim_shop", "id"), rule("r", 3, "idle", "dim_idle", "id")]
    rows = cdc.decode_changes(change_topic(spark, [
        change("brand", "c", 5, after={"id": 1, "name": "a", "logo": "x"}), change("shop", "c", 6, after={"id": 7})]))
    base = scratch_path(spark, "dims")
    sync = lambda: {r.table_name: r.row_count for r in serving.sync_dimension_catalog(
        cdc.decode_changes(change_topic(spark, steps)), rows, "dims_test", base).collect()}
    assert sync() == {"dim_brand": 1, "dim_shop": 1, "dim_idle": 0}
    assert spark.table("dims_test.dim_brand").first().cells == {"id": "1", "name": "a"}
    assert spark.table("dims_test.dim_idle").count() == 0
    steps += [rule("u", 10, "brand", "dim_brand", "id,logo"), rule("d", 11, "shop", "dim_shop", "id")]
    assert sync() == {"dim_brand": 1, "dim_idle": 0}
    assert [r.cells for r in spark.table("dims_test.dim_brand").collect()] == [{"id": "1", "logo": "x"}]
    assert {t.name for t in spark.catalog.listTables("dims_test")} == {"dim_brand", "dim_idle"}
    spark.sql("DROP DATABASE dims_test CASCADE")


def test_staged_changes_read_back_as_decoded(spark, sf0001):
    out = scratch_path(spark, "ods")
    changes.stage_changes(spark, sf0001, out)
    staged = changes.read_staged(spark, out, tables=["order_info"])
    direct = changes.changes(spark, sf0001, tables=["order_info"])
    key = ["seq", "op", "ts_ms"]
    assert sorted(staged.select(*key).collect()) == sorted(direct.select(*key).collect())
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "order_info" in plan
