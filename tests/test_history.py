"""Dimension history, table generations, nearest earlier visits and the keyword split in SQL, against plain Python."""

import json
import os
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import DAY0_MS, change, change_topic
from tidemart.operators import cdc, logs, rules, text
from tidemart.operators.attribution import last_event_before
from tidemart.plans import changes, reports, reviews, serving, trade, traffic, traffic_logs


def _rule(op: str, ts: int, columns: str, source: str = "base_x", sink: str = "dim_x") -> str:
    row = {"source_table": source, "sink_table": sink, "sink_columns": columns, "sink_family": "info", "sink_row_key": "id"}
    return change("table_process_dim", op, ts, before=row if op == "d" else None, after=None if op == "d" else row)


def test_history_equals_a_replay(spark):
    rng = random.Random(2)
    rows = []
    for i in range(300):
        op = rng.choice("ccuuud")
        row = {"id": rng.choice([1, 2, 3, None]), "a": rng.choice([1, 2, None]), "b": rng.choice(["x", None]), "c": "unlisted"}
        rows.append((DAY0_MS + rng.randrange(60), op, row))
    values = [change("base_x", op, ts, before=row if op == "d" else None, after=None if op == "d" else row) for ts, op, row in rows]
    rule_changes = cdc.decode_changes(change_topic(spark, [_rule("c", DAY0_MS, "id,a,b")]))
    topic = cdc.decode_changes(change_topic(spark, values))
    # Repeated texts count once, at their first position.
    first = {v: i for i, v in reversed(list(enumerate(values)))}
    by_key = defaultdict(list)
    for i in sorted(first.values(), key=lambda i: (rows[i][0], i)):
        if rows[i][2]["id"] is not None:
            by_key[str(rows[i][2]["id"])].append(rows[i])
    want = set()
    for key, events in by_key.items():
        cells: dict = {}
        for (ts, op, row), after in zip(events, [*events[1:], None]):
            cells = {} if op == "d" else cells | {k: str(v) for k, v in row.items() if k != "c" and v is not None}
            if op != "d" and (after is None or after[0] != ts):
                want.add((key, ts, after and after[0], json.dumps(cells, sort_keys=True)))
    history = rules.dimension_history(rule_changes, topic).checkpoint()
    found = [(r.row_key, r.valid_from, r.valid_to, json.dumps(r.cells, sort_keys=True)) for r in history.collect()]
    assert len(found) == len(set(found)) and set(found) == want
    asked = spark.createDataFrame([(k, DAY0_MS + t) for k in (1, 2, 9) for t in (-1, 10, 30, 99)], "k long, at long")
    for r in rules.look_up_as_of(asked, history, "dim_x", "k", "at", {"a": "a_then"}).collect():
        held = [json.loads(c).get("a") for k, start, end, c in want if k == str(r.k) and start <= r["at"] and (end is None or r["at"] < end)]
        assert [r.a_then] == (held or [None])


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_open_versions_and_tables_are_the_dimension_rows(spark, dataset):
    root = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    rows = lambda df: Counter((r.sink_table, r.row_key, json.dumps(r.cells, sort_keys=True)) for r in df.collect())
    now = rows(changes.dimension_sync(spark, root))
    history = changes.dim_change_history(spark, root)
    assert rows(history.where("valid_to is null")) == now
    rule_changes = changes.changes(spark, root, "rule_changes")
    report = serving.replay_table_rules(rule_changes, changes.all_changes(spark, root, rules.source_tables(rule_changes, "dim")), f"dims_{dataset.replace('.', '_')}").collect()
    tables = {t.name: spark.table(f"dims_{dataset.replace('.', '_')}.{t.name}") for t in spark.catalog.listTables(f"dims_{dataset.replace('.', '_')}") if not t.isTemporary}
    assert set(tables) == {r.sink_table for r in report if r.ended_ms is None}
    found = Counter()
    for name, table in tables.items():
        found += rows(table.withColumn("sink_table", F.lit(name)))
    assert found == now and len(report) > len(tables)


def test_generations_follow_the_rules(spark):
    topic = cdc.decode_changes(change_topic(spark, [change("base_x", "c", DAY0_MS + t, after={"id": t, "a": 1}) for t in (5, 15, 25, 35)]
                                            + [change("base_x", "d", DAY0_MS + 27, before={"id": 5})]))
    rule_changes = cdc.decode_changes(change_topic(spark, [_rule("c", DAY0_MS + 10, "id"), _rule("u", DAY0_MS + 20, "id,a"), _rule("d", DAY0_MS + 30, "id,a"),
                                                           _rule("c", DAY0_MS + 40, "id", "base_y", "dim_y")]))
    found = serving.replay_table_rules(rule_changes, topic, "generations").orderBy("rule_seq").collect()
    assert [(r.rule_seq, r.columns, r.ended_ms and r.ended_ms - DAY0_MS, r.row_count) for r in found] == [(1, ["id"], 20, 2), (2, ["id", "a"], 30, 2), (4, ["id"], None, 0)]
    assert [t.name for t in spark.catalog.listTables("generations") if not t.isTemporary] == ["dim_y"]


def test_last_event_equals_a_nested_loop(spark):
    rng = random.Random(4)
    # One key holds most events, many at equal times.
    events = [(rng.choice(["hot"] * 8 + ["a", "b", None]), rng.choice([None, *range(60)]), i, rng.choice(["web", "app", None])) for i in range(800)]
    rows = [(i, rng.choice(["hot", "hot", "a", "c", None]), rng.choice([None, *range(-5, 70)])) for i in range(300)]
    found = last_event_before(spark.createDataFrame(rows, "id long, uid string, at long"), spark.createDataFrame(events, "uid string, ts long, n long, ch string"),
                              "uid", "at", "ts", "n", ["ch"], slice_ms=7).collect()
    want = {}
    for i, uid, at in rows:
        before = [(t, n, ch) for u, t, n, ch in events if uid is not None and u == uid and at is not None and t is not None and t <= at]
        want[i] = max(before, key=lambda e: e[:2])[2] if before else None
    assert len(found) == len(rows) and {r.id: r.ch for r in found} == want


def test_each_order_is_credited_once(spark, sf001):
    found = reports.order_channel_attribution(spark, sf001).toPandas()
    orders = trade.order_detail_facts(spark, sf001)
    assert found.order_count.sum() == orders.select("order_id").distinct().count()
    assert found.order_amount.sum() == orders.agg(F.sum("split_total_amount")).first()[0] and found.ch.notna().any()


def test_sql_split_gives_the_search_tokens(spark, sf001):
    dictionary = text.dictionary_words(spark.read.parquet(f"{sf001}/lexicon_files.parquet"))
    text.register_keyword_split(spark, dictionary)
    phrases = traffic.keyword_pages(traffic.pages(spark, sf001)).select("log_id", "item")
    found = spark.sql("SELECT p.log_id, k.keyword FROM {phrases} p, LATERAL split_keywords(p.item) k", phrases=phrases)
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, traffic.search_keyword_tokens(spark, sf001).collect()))
    odd = spark.createDataFrame([(None,), ("",), ("😀 !",), ("It's \\\\ＡＢ ab",)], "t string")
    assert sorted(r.keyword for r in spark.sql("SELECT keyword FROM {odd}, LATERAL split_keywords(t)", odd=odd).collect()) == ["ab", "it", "s"]
    assert reviews.review_keywords(spark, sf001).where("review_count > 1").count() > 0


def test_lines_have_the_names_of_their_time(spark, sf001):
    """Each line against all earlier changes of its product, province and customer."""
    versions = defaultdict(list)
    for r in changes.all_changes(spark, sf001, ["sku_info", "base_province", "user_info"]).collect():
        image = r.before if r.op == "d" else r.after
        versions[r.table_name, image and image.get("id")].append((r.ts_ms, r.seq, None if r.op == "d" else r.after))

    def then(table: str, key, ts: int, field: str):
        before = [v for v in versions[table, key and str(key)] if v[0] <= ts] if key is not None else []
        return (max(before, key=lambda v: v[:2])[2] or {}).get(field) if before else None

    lines = {r.id: r for r in trade.order_detail_facts(spark, sf001).collect()}
    found = trade.order_detail_as_of(spark, sf001).collect()
    assert len(found) == len(lines)
    for r in found:
        line = lines[r.id]
        assert r.sku_name == then("sku_info", line.sku_id, r.ts_ms, "sku_name")
        assert r.province_name == then("base_province", line.province_id, r.ts_ms, "name") and r.user_level == then("user_info", line.user_id, r.ts_ms, "user_level")
        assert (r.price_gap is None) == (r.list_price is None) and (r.list_price is None or r.price_gap == r.order_price - r.list_price)


def test_page_paths_add_up(spark, sf001):
    visits = defaultdict(list)
    for r in traffic_logs.log_cleaning_split(spark, sf001).where("kind = 'page' and page_id is not null and ts is not null").join(
            logs.records(traffic_logs.app_logs(spark, sf001)).select("log_id", F.col("common.sid").alias("sid")), "log_id").collect():
        if r.sid is not None:
            visits[r.sid].append((r.ts, r.log_id, r.page_id))
    want = Counter()
    for pages in visits.values():
        pages.sort()
        want.update(((date(1970, 1, 1) + timedelta(milliseconds=ts + 8 * 3_600_000)).isoformat(), page, after) for (ts, _, page), after in zip(pages, [*[p[2] for p in pages[1:]], None]))
    assert {(r.cur_date, r.page_id, r.next_page_id): r.path_count for r in reports.page_path_daily(spark, sf001).collect()} == want
