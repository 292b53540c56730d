"""Windows, first-of-day state, retractions, text screening and dedup."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.builders import DAY0_MS, change, change_topic
from tidemart.operators import cdc, dedup, facts, summaries, text

DAY = 86_400_000


def test_windows_are_half_open_and_epoch_aligned(spark):
    base = 1741000000000  # a multiple of 10 s
    df = spark.createDataFrame([(1, base + 9_999), (2, base + 10_000)], "seq long, ts_ms long")
    g = (df.groupBy(summaries.window_key("ts_ms", 10_000)).agg(F.count(F.lit(1)).alias("n")))
    rows = summaries.labelled(g, 10_000, ["n"]).orderBy("stt").collect()
    assert len(rows) == 2 and rows[0].edt == rows[1].stt


def test_returning_users_after_eight_days(spark):
    def ms(day):
        return int(dt.datetime(2025, 1, day, 2, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = [(i, "u1", ms(d), None) for i, d in enumerate([1, 8, 16], start=1)]
    pages = spark.createDataFrame(rows, "log_id long, uid string, ts long, last_page_id string")
    got = summaries.user_logins(pages).orderBy("stt").collect()
    assert [(r.uu_ct, r.back_ct) for r in got] == [(1, 0), (1, 0), (1, 1)]


def test_first_cart_add_of_the_day_per_user(spark):
    rows = [(1, 9, DAY0_MS + 1), (2, 9, DAY0_MS + 20_000), (3, 9, DAY0_MS + DAY), (4, None, DAY0_MS)]
    adds = spark.createDataFrame(rows, "seq long, user_id long, ts_ms long")
    assert sum(r.cart_add_uu_ct for r in summaries.cart_add_uu(adds).collect()) == 2


def test_retractions_net_to_one_version(spark):
    line = lambda i, order, ts: change("order_detail", "c", ts, after={"id": i, "order_id": order, "sku_id": 2, "sku_num": 1, "order_price": 10, "split_total_amount": 10})
    update = lambda order, ts: change("order_info", "u", ts, before={"order_status": "1001"}, after={"id": order, "user_id": 1, "order_status": "1002"})
    vals = [change("order_info", "c", DAY0_MS, after={"id": 5, "user_id": 1, "order_status": "1001"}), line(1, 5, DAY0_MS + 7), update(5, DAY0_MS + 60_000),
            # The insert of order 6 was lost, and order 7 has no header at all.
            line(2, 6, DAY0_MS + 9), update(6, DAY0_MS + 50_000), line(3, 7, DAY0_MS)]
    r = facts.order_line_retractions(cdc.decode_changes(change_topic(spark, vals))).orderBy("id", "version", F.col("sign").desc()).collect()
    assert [(x.id, x.version, x.sign, float(x.split_total_amount)) for x in r] == [(1, 1, 1, 10.0), (1, 1, -1, -10.0), (1, 2, 1, 10.0), (2, 1, 1, 10.0)]
    # A correction falls into the window of the line that it corrects.
    assert [x.ts_ms - DAY0_MS for x in r] == [7, 7, 7, 9]


def test_lexicon_from_word_files(spark):
    files = spark.createDataFrame([
        ("words/a.txt", "﻿zork\r\nplim , Zork\r\rfoo,,\n  \n", dt.datetime(2025, 1, 1)),
        ("words/b.md", "ignored\n", dt.datetime(2025, 1, 1)),
    ], "path string, content string, modified_time timestamp")
    assert sorted(r.word for r in text.build_lexicon(files).collect()) == ["Zork", "foo", "plim", "zork"]


def test_exact_then_contains_grading(spark):
    lex = spark.createDataFrame([("zork",), ("ab",), ("abc",)], "word string")
    msgs = ["nice,zork", "nice,zork,", "a zork b", "nice", "xabcx zork ab"]
    df = spark.createDataFrame([(i, m) for i, m in enumerate(msgs)], "order_id long, msg string")
    g = text.flag_contains(text.flag_exact(df, lex), lex).orderBy("order_id").collect()
    assert [(r.is_violation, r.violation_grade, r.violation_msg) for r in g] == [
        (1, "P0", "zork"), (1, "P0", "zork"), (0, "P1", "zork"), (0, "", ""), (0, "P1", "abc, ab, zork")]


def test_keyword_tokens_latin_and_cjk(spark):
    dic = spark.createDataFrame([("红木",), ("木",)], "word string")
    pages = spark.createDataFrame([(1, "red red BOLT"), (2, None), (3, "红木椅 ｂｏｌｔ")], "log_id long, item string")
    got = sorted((r.log_id, r.token) for r in text.keyword_tokens(pages, dic).collect())
    assert got == [(1, "bolt"), (1, "red"), (3, "bolt"), (3, "椅"), (3, "红木")]


def test_bloom_dedup_drops_every_repeat_and_few_first_occurrences(spark):
    n = 20_000
    rows = [(i % n, 1000 + (i % n), i, i, "1004") for i in range(n + 5_000)]
    wide = spark.createDataFrame(rows, "order_id long, ts_ms long, id long, info_ts_ms long, info_order_status string")
    kept = dedup.dedup_approx(wide, capacity=2_000, fp_rate=0.01, partitions=4).collect()
    keys = [(r.order_id, r.ts_ms) for r in kept]
    assert len(keys) == len(set(keys))
    assert len(keys) >= 0.98 * n


def test_contained_words_found_in_a_long_list(spark):
    """The words are made up for the test."""
    lexicon = spark.createDataFrame([(f"word{i:04d}",) for i in range(2_000)] + [("word",)], "word string")
    reviews = spark.createDataFrame([("a word1999 and word0003", "", ""), ("clean", "", "")], "msg string, violation_grade string, violation_msg string")
    got = {r.msg: (r.violation_grade, r.violation_msg) for r in text.flag_contains(reviews, lexicon).collect()}
    assert got == {"a word1999 and word0003": ("P1", "word1999, word, word0003"), "clean": ("", "")}


def test_contained_words_equal_a_plain_scan(spark):
    """50,000 made-up words, many inside each other."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcé😀", k=rng.randint(3, 12)))
    words = {word() for _ in range(75_000)}
    texts = [word() + word() + " " + word() for _ in range(30)] + ["", "zzz", None]
    lexicon = spark.createDataFrame([(w,) for w in words], "word string")
    reviews = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], "id long, msg string, violation_grade string").withColumn("violation_msg", F.lit(""))
    got = {r.id: r.violation_msg for r in text.flag_contains(reviews, lexicon).collect()}
    assert len(words) >= 50_000
    for i, t in enumerate(texts):
        found = sorted((w for w in words if t and w in t), key=lambda w: (t.index(w), -len(w)))
        assert got[i] == ", ".join(found)
