"""Jobs without reference SQL, checked against plain-Python versions over the same rows."""

import unicodedata

from pyspark.sql import functions as F

from tidemart.functions.text import FULL_WIDTH, HALF_WIDTH
from tidemart.plans import reviews, traffic
from tidemart.operators import text
from tidemart.sources.topics import LEXICON_FILES, read_table


def _fold(s: str) -> str:
    return s.translate(str.maketrans(FULL_WIDTH, HALF_WIDTH)).lower()


def _is_cjk(ch: str) -> bool:
    c = ord(ch)
    return (0x3400 <= c <= 0x4DBF or 0x4E00 <= c <= 0x9FFF or 0xF900 <= c <= 0xFAFF
            or 0x20000 <= c <= 0x2FA1F)


def _tokens(item: str, vocab: set, longest: int) -> set:
    s, out, i = _fold(item), set(), 0
    while i < len(s):
        ch = s[i]
        if ch.isascii() and ch.isalnum():
            j = i
            while j < len(s) and s[j].isascii() and s[j].isalnum():
                j += 1
            out.add(s[i:j])
            i = j
        elif _is_cjk(ch):
            j = i
            while j < len(s) and _is_cjk(s[j]):
                j += 1
            run, k = s[i:j], 0
            while k < len(run):
                size = 1
                for n in range(min(longest, len(run) - k), 1, -1):
                    if run[k:k + n] in vocab:
                        size = n
                        break
                out.add(run[k:k + size])
                k += size
            i = j
        else:
            i += 1
    return out


def test_search_tokens_match_plain_python(spark, sf001):
    got = {}
    for r in traffic.search_keyword_tokens(spark, sf001).collect():
        got.setdefault(r.log_id, set()).add(r.token)
    vocab = {r.word for r in text.dictionary_words(read_table(spark, sf001, LEXICON_FILES)).collect()}
    longest = max(len(w) for w in vocab)
    pages = traffic.keyword_pages(traffic.pages(spark, sf001)).select("log_id", "item").collect()
    want = {r.log_id: _tokens(r.item, vocab, longest) for r in pages}
    want = {k: v for k, v in want.items() if v}
    assert got == want
    assert any(unicodedata.name(t[0], "").startswith("CJK") for ts in got.values() for t in ts)


def test_contains_grading_matches_plain_python(spark, sf001):
    words = [r.word for r in reviews.lexicon_build(spark, sf001).collect()]
    rows = reviews.review_flag_contains(spark, sf001).collect()
    for r in rows:
        found = {w: r.msg.find(w) for w in words if r.msg is not None and w in r.msg}
        want = ", ".join(sorted(found, key=lambda w: (found[w], -len(w))))
        assert r.violation_msg == want
        assert r.violation_grade == ("P1" if want else "")
    assert any(r.violation_grade == "P1" for r in rows)


def test_approx_dedup_keeps_a_subset_of_exact_keys(spark, sf001):
    exact = {(r.order_id, r.ts_ms) for r in reviews.review_dedup(spark, sf001).collect()}
    approx = [(r.order_id, r.ts_ms) for r in reviews.review_dedup_approx(spark, sf001).collect()]
    assert len(approx) == len(set(approx))
    assert set(approx) <= exact
    assert len(approx) >= 0.99 * len(exact)


def test_daily_unique_devices_sum_to_distinct_devices(spark, sf001):
    daily = traffic.traffic_channel_daily(spark, sf001)
    uv = {r.cur_date: r.uv for r in daily.groupBy("cur_date").agg(F.sum("uv_ct").alias("uv")).collect()}
    from tidemart.functions.times import date_text
    p = traffic.pages(spark, sf001).where(F.col("mid").isNotNull() & F.col("ts").isNotNull())
    want = {r.d: r.n for r in p.groupBy(date_text("ts").alias("d")).agg(F.count_distinct("mid").alias("n")).collect()}
    assert uv == want


def test_audit_log_matches_plain_python(spark, sf001):
    import json

    from tidemart.plans import changes
    events = changes.parse_change_events(spark, sf001).collect()
    want = {}
    for e in events:
        img = e.before if e.op == "d" else e.after
        if img is None or img.get("id") is None:
            continue
        key = f"{img['id']}_{e.ts_ms}"
        if key not in want or e.seq > want[key][0]:
            want[key] = (e.seq, e.op, e.table_name, e.before, e.after)
    got = {r.id: r for r in changes.change_audit_log(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, (_, op, table, before, after) in want.items():
        r = got[k]
        assert (r.op, r.t_name) == (op, table)
        assert (json.loads(r.log_before) if r.log_before else None) == before
        assert (json.loads(r.log_after) if r.log_after else None) == after


def test_keyword_windows_match_plain_python(spark, sf001):
    from collections import Counter

    from tidemart.functions.times import offset_ms
    tokens = traffic.search_keyword_tokens(spark, sf001).collect()
    ts = {r.log_id: r.ts for r in traffic.keyword_pages(traffic.pages(spark, sf001)).select("log_id", "ts").collect()}
    off = offset_ms("+08:00")
    want = Counter()
    for r in tokens:
        start = ts[r.log_id] - ts[r.log_id] % 5000
        want[(dt_text(start + off), r.token)] += 1
    got = {(r.stt, r.keyword): r.keyword_count for r in traffic.keyword_page_window(spark, sf001).collect()}
    assert got == dict(want)


def dt_text(local_ms: int) -> str:
    import datetime as dt
    return (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=local_ms)).strftime("%Y-%m-%d %H:%M:%S")


def test_day_scan_is_the_day_of_the_lake(spark, sf001):
    from tidemart.plans import trade
    lake = {(r.id, r.ts_ms, r.sku_num) for r in trade.cart_lake_merge(spark, sf001).where("ds = '20250310'").collect()}
    day = {(r.id, r.ts_ms, r.sku_num) for r in trade.cart_day_scan(spark, sf001).collect()}
    assert day == lake and day


def test_feed_combines_exact_and_contains(spark, sf001):
    feed = {(r.order_id, r.ts_ms): r for r in reviews.review_blacklist_feed(spark, sf001).collect()}
    exact = {(r.order_id, r.ts_ms): r for r in reviews.review_flag_exact(spark, sf001).collect()}
    contains = {(r.order_id, r.ts_ms): r for r in reviews.review_flag_contains(spark, sf001).collect()}
    assert set(feed) == set(exact)
    for k, r in feed.items():
        src = exact[k] if exact[k].violation_grade == "P0" else contains[k]
        assert (r.is_violation, r.violation_grade, r.violation_msg) == (src.is_violation, src.violation_grade, src.violation_msg)


def test_daily_top_keywords_match_plain_python(spark, sf001):
    from collections import Counter, defaultdict

    from tidemart.functions.times import DAY_MS, offset_ms
    ts = {r.log_id: r.ts for r in traffic.keyword_pages(traffic.pages(spark, sf001)).select("log_id", "ts").collect()}
    counts = defaultdict(Counter)
    for r in traffic.search_keyword_tokens(spark, sf001).collect():
        day = (ts[r.log_id] + offset_ms("+08:00")) // DAY_MS
        counts[day][r.token] += 1
    want = set()
    for day, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        label = dt_text(day * DAY_MS)[:10]
        want |= {(label, i + 1, kw, n) for i, (kw, n) in enumerate(ranked)}
    got = {(r.cur_date, r.rank, r.keyword, r.keyword_count) for r in traffic.keyword_daily_top(spark, sf001).collect()}
    assert got == want
