"""Groups, scores and the lasting filter against plain versions. All rows are made up."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pandas as pd
import pytest

from tests.builders import DAY0_MS, change, change_topic, log, log_topic
from tidemart.functions.times import DAY_MS
from tidemart.operators import groups, ranking, text
from tidemart.plans import reports, reviews, trade, traffic_logs
from tidemart.session import scratch_path, staged
from tidemart.streaming import moderation


def _groups(links):
    """Each node's group as a frozen set, by merging sets."""
    member = {}
    for a, b in links:
        both = member.get(a, {a}) | member.get(b, {b})
        for node in both:
            member[node] = both
    return member


def test_groups_of_chains_stars_and_random_links(spark, monkeypatch):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(400)]
    star = [(1000, i) for i in range(1001, 1400)]
    links = chain + star + [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(140)] + [(1, 0), (5000, 5000), (None, 7)]
    written = []
    monkeypatch.setattr(groups, "staged", lambda df, name: written.append(name) or staged(df, name))
    got = {r.id: r.root for r in groups.connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    want = _groups([(a, b) for a, b in links if None not in (a, b) and a != b])
    assert set(got) == set(want)
    by_root = defaultdict(set)
    for node, root in got.items():
        by_root[root].add(node)
    assert all(root in nodes and nodes == want[root] for root, nodes in by_root.items())
    # A chain of 400 ids in order ends in a number of rounds near its logarithm.
    assert written.count("step") <= 20
    assert groups.connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_account_groups_follow_links_of_any_length(spark, tmp_path):
    visits = [(f"u{i}", f"d{i}") for i in range(30)] + [(f"u{i + 1}", f"d{i}") for i in range(29)]
    visits += [("x", "x"), ("U1", "D1"), ("u1", None), ("", "d5"), ("lone", ""), (None, "d7"), ("x", "x")]
    lines = [log(mid, DAY0_MS + i, uid=uid, page={"page_id": "home"}) for i, (uid, mid) in enumerate(visits)]
    log_topic(spark, lines).write.parquet(str(tmp_path / "app_logs.parquet"))
    got = {(r.kind, r.member_id): (r.group_id, r.user_count, r.device_count) for r in reports.account_groups(spark, str(tmp_path)).collect()}
    want = {("user", f"u{i}"): ("u0", 30, 30) for i in range(30)} | {("device", f"d{i}"): ("u0", 30, 30) for i in range(30)}
    want |= {(kind, name): ("x", 1, 1) for kind, name in (("user", "x"), ("device", "x"))}
    want |= {("user", "U1"): ("U1", 1, 1), ("device", "D1"): ("U1", 1, 1)}
    assert got == want


@pytest.mark.parametrize("values", [[], [5], [1, 1, 1, 1], [3, 1, 2], list(range(1000)), "skewed"])
def test_scores_equal_their_definition(spark, values):
    if values == "skewed":
        rng = random.Random(5)
        values = [int(rng.paretovariate(0.7)) for _ in range(3000)] + [1] * 900
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    steps = ranking.score_steps(rows, "v")
    got = {(r.v, r.s) for r in rows.select("v", ranking.score("v", steps).alias("s")).collect()}
    assert got == {(v, 1 + 5 * sum(o < v for o in values) // len(values)) for v in set(values)}


def test_customers_scored_by_their_orders(spark, sf0001):
    paid = [r for r in trade.order_lifecycle(spark, sf0001).collect() if r.paid_ms is not None and r.user_id is not None]
    count = Counter(r.user_id for r in paid)
    day = {u: max((r.paid_ms + 8 * 3_600_000) // DAY_MS for r in paid if r.user_id == u) for u in count}
    got = reports.user_value_segments(spark, sf0001).collect()
    assert {r.user_id: r.order_count for r in got} == dict(count)
    for measure, score in ((count, "frequency_score"), (day, "recency_score"), ({r.user_id: r.order_amount for r in got}, "amount_score")):
        assert all(r[score] == 1 + 5 * sum(v < measure[r.user_id] for v in measure.values()) // len(got) for r in got)


def test_products_bought_together_recounted(spark, sf0001):
    baskets = defaultdict(set)
    for r in trade.order_detail_facts(spark, sf0001).where("sku_id is not null").collect():
        baskets[r.order_id].add(r.sku_id)
    single = Counter(s for b in baskets.values() for s in b)
    pairs = Counter(p for b in baskets.values() for p in combinations(sorted(b), 2))
    got = {(r.sku_a, r.sku_b): r for r in reports.sku_bought_together(spark, sf0001).collect()}
    assert {p: (r.order_count, r.a_count, r.b_count) for p, r in got.items()} == {(a, b): (n, single[a], single[b]) for (a, b), n in pairs.items()}
    assert all(r.lift == pytest.approx(r.order_count * len(baskets) / (r.a_count * r.b_count)) for r in got.values())


def test_product_steps_recounted(spark, sf0001):
    day = lambda ms: (ms + 8 * 3_600_000) // DAY_MS
    want = defaultdict(set)
    for r in traffic_logs.log_cleaning_split(spark, sf0001).where("item_type = 'sku_id' and ts is not null").collect():
        if r.item and r.item.isdigit() and (r.kind == "display" or r.kind == "page" and r.page_id == "good_detail"):
            want[day(r.ts), int(r.item), {"page": "view"}.get(r.kind, r.kind)].add((r.log_id, r.idx))
    for name, rows, time, one in (("cart", trade.cart_add_facts, "ts_ms", "seq"), ("order", trade.order_detail_facts, "ts_ms", "id"),
                                  ("payment", trade.payment_success_facts, "ts_ms", "order_detail_id"), ("refund", trade.order_refund_facts, "ts", "id")):
        for r in rows(spark, sf0001).where("sku_id is not null").collect():
            want[day(r[time]), r.sku_id, name].add(r[one])
    got = reports.sku_performance_daily(spark, sf0001).selectExpr("*", "datediff(cur_date, '1970-01-01') day").collect()
    assert {(r.day, r.sku_id, s): r[f"{s}_count"] for r in got for s in reports.PRODUCT_STEPS if r[f"{s}_count"]} == {k: len(v) for k, v in want.items()}


class _Store:
    """Stands in for the state store."""

    def __init__(self):
        self.values = {}

    def getMapState(self, *_):
        return self

    def containsKey(self, key):
        return key in self.values

    def getValue(self, key):
        return self.values[key]

    def updateValue(self, key, value):
        self.values[key] = value


def test_reviews_are_moderated_once_over_restarts(spark):
    order = lambda i, second: change("order_info", "u", DAY0_MS + second * 1000, {"order_status": "1001"}, {"id": i, "order_status": "1004", "consignee": "c"})
    review = lambda i, words: change("comment_info", "c", DAY0_MS, after={"id": i, "user_id": 9, "order_id": i, "appraise": "1201", "comment_txt": words})
    # The order of the second review comes a batch later; the first review is delivered again and meets another version of its order.
    batches = [[order(1, 0), review(1, "fine,badword"), review(2, "a badword here")], [review(1, "fine,badword"), order(1, 5), order(2, 1)], [review(3, "good"), order(3, 0), order(2, 2)]]
    want = [{1: "P0"}, {1: "P0", 2: "P1"}, {1: "P0", 2: "P1", 3: ""}]
    words = text.build_lexicon(spark.createDataFrame([("w.txt", "badword")], "path string, content string"))
    names = spark.createDataFrame([("1201", "good")], "dic_code string, dic_name string")
    folder, out, checkpoint = (scratch_path(spark, n) for n in ("topic", "out", "checkpoint"))
    for i, batch in enumerate(batches):
        topic = change_topic(spark, batch, 10 * i)
        topic.coalesce(1).write.mode("append").parquet(folder)
        raw = spark.readStream.schema(topic.schema).parquet(folder)
        moderation.review_moderation_stream(raw, names, words, out, checkpoint, ranges=4).awaitTermination()
        rows = moderation.read_feed(spark, out).collect()
        assert len(rows) == len(want[i]) and {r.order_id: r.violation_grade for r in rows} == want[i]
    assert moderation.read_feed(spark, out).columns == reviews.GRADED_COLUMNS
