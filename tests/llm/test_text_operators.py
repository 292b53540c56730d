"""Text operators against brute force, round trips and odd rows. All texts,
people, numbers and credentials are made up for the tests."""

import gzip
import io
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tidemart.llm import decontamination, embeddings, extraction, language, minhash, mixing, pseudonyms, urls, warc
from tidemart.llm.common import components, words_of
from tidemart.llm.jobs import KEY_SETTING, pseudonym_key
from tidemart.session import scratch_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, words: int, letters: str = "abcdefghij") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(words)]


def test_components_match_union_find(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(0, 40)] + [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(90)]
    parent = {v: v for e in edges for v in e}
    for _ in range(len(edges)):
        for a, b in edges:
            parent[a] = parent[b] = min(parent[a], parent[b])
    found = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {v: parent[v] for v in found}
    assert {v for e in edges for v in e if e[0] != e[1]} == set(found)


def test_language_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(sentence(rng, 12, "abcdehilo" if i % 2 else "mnoprstuy")), "x" if i % 2 else "y") for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(df.where("doc_id < 120"))
    found = language.identify(df.where("doc_id >= 120").withColumn("score", F.lit("clash")), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "a" * 5000)], "doc_id long, text string")
    by = {r.doc_id: r for r in language.identify(odd, model).collect()}
    assert [by[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and by[4].lang_pred in ("x", "y")
    assert language.fit(df.limit(0)) is None
    assert {r.lang_pred for r in language.identify(df, None).collect()} == {"und"}


def test_each_text_is_worked_on_once(spark):
    df = spark.createDataFrame([(1, "some text", None, "web", 0)], DOCS)
    steps = lambda frame: frame._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")
    model = language.Model.uniform(["x"], ["ab"])
    found = language.identify(df, model).where("lang_pred <> 'und'").withColumn("lang", F.coalesce("lang", "lang_pred"))
    assert steps(found) == 1


def test_forward_sums_all_segmentations():
    model = language.Model.uniform(["x"], ["ab", "▁a", "bc", "▁ab"])
    p = model.probabilities.max()
    # "▁abc": ▁|a|b|c ▁|ab|c ▁|a|bc ▁a|b|c ▁a|bc ▁ab|c
    assert np.isclose(np.exp(model.score(["abc"])[0, 0]), p ** 4 + 3 * p ** 3 + 2 * p ** 2)


def test_missing_languages_are_filled(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(sentence(rng, 12, "abcdehilo" if i % 2 else "mnoprstuy")), None if i < 10 else "x" if i % 2 else "y", "web", 0) for i in range(120)]
    rows += [(200, "12 !?", None, "web", 0), (201, rows[11][1], "y", "web", 0)]
    found = {r.doc_id: r.lang for r in corpus_pipeline.identify_languages(spark, spark.createDataFrame(rows, DOCS), "").collect()}
    assert found == {i: "x" if i % 2 else "y" for i in range(120)} | {201: "y"}


def test_page_text(spark):
    page = """<html><head><title>No</title><script>var a = "<p>no</p>"</script></head><body><nav><a href="/">Menu</a></nav>
    <div class="cookie-notice">We use cookies on this site, please accept all of them now</div>
    <{0}><h1>The &amp; title</h1><p>First  part,<br>still <b>fir</b>st<p>Second a &lt; b and quite a few words more
    <aside>Aside</aside><form><p>Name</p></form><section id='comments'><p>Nice article, thanks a lot for it</p></section></{0}>
    <footer>&copy; No one</footer></body></html>"""
    rows = [(1, page.format("article"), "old"), (2, None, "old"), (3, "", "old"), (4, page.format("div"), "old"), (5, "<p>cut <b", "old")]
    df = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = {r.page_id: r for r in extraction.extract(df, extraction.fit(df)).collect()}
    wanted = "The & title\n\nFirst part, still first\n\nSecond a < b and quite a few words more"
    assert found[1].text == wanted and found[1].n_chars == len(wanted)
    assert found[4].text == wanted
    assert (found[2].text, found[3].text, found[5].text) == ("", "", "cut")


def test_long_notices_do_not_part_an_article(spark):
    intro, body, last = ("intro " * 10).strip(), ("body " * 25).strip(), ("last " * 20).strip()
    page = f"""<nav>Menu</nav><article><p>{intro}</p><form><p>{"letter " * 30}</p></form><p>{body}</p>
    <div class="advert"><p>{"buy " * 30}</p></div><p>{last}</p></article><footer>No one</footer>"""
    df = spark.createDataFrame([(1, page)], "page_id long, html string")
    assert extraction.extract(df, extraction.fit(df)).first().text == "\n\n".join([intro, body, last])


def test_marked_parts_end_where_their_end_tag_is_omitted(spark):
    pages = ["<article><p>One<p class='notice'>Buy now<p>two</p><p>three</p></article>",
             "<p class='notice'>We use cookies<article><p>One<p>two<p>three</article>",
             "<ul><li class='share'>Post<li class='share'>Send</ul><article><p>One<ul><li>two<li class='share'>Post</ul><p>three</article>",
             "<li class='share'>Post<article><p>One<p>two<p>three</article>",
             "<article><p>One<table><tr><td class='ad'>Buy<td>two<tr class='ad'><td>Buy</table>three</article>",
             "<ul><li class='related'><article>Another</article></li></ul><article><p>One<p>two<p>three</article>"]
    df = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    found = {r.page_id: r.text for r in extraction.extract(df, extraction.fit(df)).collect()}
    assert found == dict.fromkeys(range(len(pages)), "One\n\ntwo\n\nthree")


def test_the_main_article_may_stand_in_a_marked_element(spark):
    article = "<article><p>One is the first part<p>two is the second<p>three is the last</article>"
    pages = [f"<body><form><nav>Menu of all pages</nav>{article}<footer>No one</footer></form>",
             f"<div class='layout has-sidebar'>{article}<div class='sidebar'><article>Another one</article></div></div>",
             f"<!-- <style> -->{article}", f"<!-- <article> --><script>'<!--'</script>{article}",
             article.replace("</article>", "<article class='comment'>I was here before you all</article></article>"),
             f"{article}<article class='comment'>I was here before you all</article><article class='related'>Read on</article>",
             article.replace("<article>", "<article class='post with-comments'>") + "<section class='comments'><article>First!</article></section>",
             f"<aside><article>A teaser</article></aside>{article}"]
    df = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    found = {r.page_id: r.text for r in extraction.extract(df, extraction.fit(df)).collect()}
    assert found == dict.fromkeys(range(len(pages)), "One is the first part\n\ntwo is the second\n\nthree is the last")
    teasers = "<p>One<p>two is without an article element<aside><article>A teaser</article></aside>"
    assert "teaser" not in extraction.main_text(teasers, extraction.fit(df))


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 8))
    vectors = np.vstack([base, base[:30] + rng.normal(size=(30, 8)) * 0.25, base[:5], base[:1].repeat(20, axis=0)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None])]
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    reach = np.linalg.matrix_power(linked.astype(float), 1)
    for _ in range(6):
        reach = np.minimum(reach @ reach, 1)
    for i in range(len(vectors)):
        assert found[i].n_links == linked[i].sum() - 1
        assert found[i].component_id == np.flatnonzero(reach[i])[0] and found[i].kept == (found[i].component_id == i)
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in (900, 901, 902, 903))


def test_embedding_links_in_cut_cells(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(3)
    vectors = np.vstack([rng.normal(size=(100, 6)), np.ones(6) + rng.normal(size=(150, 6)) * 0.3])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    wanted = dict(enumerate((unit @ unit.T >= 0.9).sum(axis=1) - 1))
    assert {r.vec_id: r.n_links for r in embeddings.near_duplicate_vectors(df).collect()} == wanted
    monkeypatch.setattr(embeddings, "ONE_CELL", 100)
    monkeypatch.setattr(embeddings, "CELL_ROWS", 30)
    assert {r.vec_id: r.n_links for r in embeddings.near_duplicate_vectors(df, visits=None).collect()} == wanted


def test_embedding_links_of_a_large_table_are_complete(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(3000, 16))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    # Neighbours of cosine 0.9 to 0.91, each in the direction of another vector.
    aim = np.roll(base, 1, axis=0)
    aim -= (aim * base).sum(axis=1, keepdims=True) * base
    near = rng.uniform(0.9, 0.91, (3000, 1))
    vectors = np.vstack([base, near * base + np.sqrt(1 - near ** 2) * aim / np.linalg.norm(aim, axis=1, keepdims=True)])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in embeddings.near_duplicate_vectors(df, visits=None).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    wanted = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert sum(wanted) >= 6000 and found == dict(enumerate(wanted))
    # With eight of the 75 cells a vector no link counts twice, and hardly any is missed.
    found = [r.n_links for r in embeddings.near_duplicate_vectors(df).orderBy("vec_id").collect()]
    assert (found <= wanted).all() and sum(found) >= 0.99 * sum(wanted)


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.choice([1, 5, 20, 300])), None, rng.choice(["a", "a", "a", "a", "b", None]), 0) for i in range(900)]
    rows += [(2000, None, None, "a", 0), (2001, "", None, "tiny", 0), (2002, "x y", None, "tiny", 0)]
    df = spark.createDataFrame(rows, DOCS)
    out = mixing.mix_sources(df).join(df.select("doc_id", "source"), "doc_id").toPandas()
    assert len(out) == len(rows) and (out.taken == out.copies * out["size"]).all() and out.copies.between(0, 3).all()
    by = out.groupby(out.source.fillna("~")).agg(target=("target", "first"), taken=("taken", "sum"), size=("size", "sum"))
    assert np.isclose(by.target.sum(), by["size"].sum()) and (by.target <= 3 * by["size"] + 1e-6).all()
    assert (abs(by.taken - by.target) <= np.maximum(2, 0.03 * by.target)).all()
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_stages_keep_clean_documents_and_take_clashing_columns(spark, tmp_path):
    rng = random.Random(12)
    rows = [(i, " ".join(sentence(rng, 60)), "x", "web", 0) for i in range(40)]
    rows += [(100, rows[3][1], "x", "web", 0), (101, None, "x", None, 0), (102, rows[5][1] + " more", "x", "web", 0)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("copies", F.lit(7)).withColumn("taken", F.lit("clash"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*range(40), 101}
    spark.createDataFrame([(1, rows[7][1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_passages(spark, kept, str(tmp_path))
    assert {r.doc_id for r in clean.collect()} == {*range(40), 101} - {7}
    private = corpus_pipeline.replace_personal_data(spark, clean, "")
    assert {r.doc_id: r.text for r in private.collect()} == {r.doc_id: r.text for r in clean.collect()}
    mixed = corpus_pipeline.mix(spark, private, "").collect()
    assert {r.doc_id for r in mixed} == {*range(40)} - {7} and all(r.copies == 1 and r.taken >= 60 for r in mixed)


def test_pseudonyms_have_a_key_of_their_own(spark):
    spark.conf.unset(KEY_SETTING)
    assert len(pseudonym_key(spark)) == 64 and pseudonym_key(spark) == pseudonym_key(spark)


def test_targets_share_the_excess():
    sizes, weights = {"a": 10, "b": 500, "c": 400, "d": 5}, {"a": 5, "b": 2, "c": 1, "d": 5}
    left, open_, out = 915.0, set(sizes), {}
    while full := {s for s in open_ if left * weights[s] / sum(weights[x] for x in open_) > 3 * sizes[s]}:
        out |= {s: 3.0 * sizes[s] for s in full}
        open_ -= full
        left = 915 - sum(out.values())
    out |= {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    found = mixing.targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    assert {r.source: round(r.target, 6) for r in found.collect()} == {s: round(t, 6) for s, t in out.items()}


def test_unequal_odds_change_inclusion(spark):
    df = spark.range(4000).selectExpr("id doc_id", "'a b c' text", "cast(id % 2 as string) lang", "if(id < 3000, 'b', 'a') source", "5L n_chars")
    out = mixing.mix_sources(df, weights=(3, 1), odds_weight=F.when(F.col("lang") == "1", 9.0).otherwise(1.0))
    taken = {r[0]: r[1] for r in out.where("doc_id < 3000").groupBy(F.col("doc_id") % 2).agg(F.sum("copies")).collect()}
    assert taken[1] > 2 * taken[0]


def test_permutation_is_one_to_one():
    for size in (1, 2, 97, 1000):
        assert sorted(pseudonyms.permute(i, size, "k", "x") for i in range(size)) == list(range(size))


def test_pseudonyms(spark):
    text = ("Card 4111 1111 1111 1111, not 4111111111111112; mail ann.lee7@host.example or +1 (555) 010-7788, born 1990-02-28, "
            "never 1990-02-30, at 10.20.30.40 not 10.20.30.400, DE89 3704 0044 0532 0130 00, version 3.0")
    df = spark.createDataFrame([(1, text), (2, "again 4111-1111-1111-1111"), (3, None), (4, "clean text 12"), (5, "")], "doc_id long, text string")
    out = {r.doc_id: r for r in pseudonyms.pseudonymise(df, "key", count="n").collect()}
    new = out[1].text
    for value in ("4111 1111 1111 1111", "ann.lee7", "010-7788", "1990-02-28", "10.20.30.40 ", "3704 0044"):
        assert value not in new
    for value in ("4111111111111112", "@host.example", "+1 (", "1990-02-30", "10.20.30.400", "version 3.0"):
        assert value in new
    assert out[1].n == 6 and (out[3].text, out[4].text, out[5].text) == (None, "clean text 12", "")
    card = new[5:24].replace(" ", "")
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1] and out[2].text == "again " + "-".join(card[i:i + 4] for i in range(0, 16, 4))


def bag(text: str) -> Counter:
    words = words_of(text or "")
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    texts = [" ".join(sentence(rng, 120)) for _ in range(25)] + ["a b", "A, b!", "", None, "b a", "same words " * 300, "same words " * 290]
    for i in range(60):
        words = texts[i % 12].split()
        for _ in range(rng.choice([0, 1, 2, 6])):
            words[rng.randrange(len(words))] = "new" + str(rng.random())[2:8]
        texts.append(" ".join(words))
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in minhash.near_duplicates(spark.createDataFrame(rows + rows[:3], "doc_id long, text string, id string")).collect()}
    bags = [bag(t) for t in texts]
    label = list(range(len(texts)))
    for _ in range(5):
        for i, a in enumerate(bags):
            for j, b in enumerate(bags[:i]):
                if a and b and (a & b).total() >= 0.8 * (a | b).total():
                    label[i] = label[j] = min(label[i], label[j])
    assert {i: r.class_id for i, r in found.items()} == dict(enumerate(label))
    assert all(r.kept == (r.class_id == i) for i, r in found.items())


def test_signatures_estimate_weighted_similarity():
    texts = ["a b c d e " * 40 + "f g h i j", "a b c d e " * 25 + "k l m n o"]
    counted = minhash._counted(texts)
    slots = 4000
    first, second = minhash.signatures(counted, 2, slots)
    a, b = bag(texts[0]), bag(texts[1])
    assert abs((first == second).mean() - (a & b).total() / (a | b).total()) < 0.04


def test_archives_round_trip(spark):
    long = "<p>" + "é" * 800
    rows = [(1, "http://a/ b", long), (2, None, long), (3, "u", "x"), (4, "u", "x"), (5, "u", None), (6, "u\r\nX: y", long)]
    folder = scratch_path(spark, "warc-test")
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder + "/a")
    found = {r.page_id: r for r in warc.read_records(warc.normalise_archives(archives, folder + "/b")).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in found.items()} == {
        1: ("revisit", 6, 1603), 2: ("revisit", 6, 1603), 3: ("response", None, 1), 4: ("response", None, 1),
        5: ("response", None, 0), 6: ("response", None, 1603)}


def test_normalised_members_hold_the_records():
    whole = [warc.record("response", f"http://x/{i}", b"\r\n\r\n" * i, {}) for i in range(5)]
    target = io.BytesIO()
    index = warc.normalise(io.BytesIO(gzip.compress(b"".join(whole))), target)
    assert [gzip.decompress(target.getvalue()[o:o + n]) for o, n in index] == whole


def test_url_rules_and_vocabulary(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/")]
    cases = {"http://WWW.example.com/en/x?a#b": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
             "http://b.example.com/en/": ("b.example.com", "/en/", "example.com/en/", "block"),
             "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
             "http://porn.com": ("porn.com", "", None, "block"), "http://a.net/freedom-deal": ("a.net", "/freedom-deal", None, "allow"),
             "http://a.net/free-deal?x": ("a.net", "/free-deal", None, "block"), "no url": ("", "", None, "allow"), None: ("", "", None, "allow")}
    df = spark.createDataFrame([(u, "clash") for u in cases], "url string, host string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(df, rules).collect()} == cases


def test_items_found_with_edits(spark):
    rng = random.Random(8)
    items = [(i, " ".join(sentence(rng, rng.randint(6, 50)))) for i in range(40)] + [(98, "too short"), (99, None)]
    docs = []
    for i, text in items[:40]:
        words = text.split()
        for _ in range(len(words) // 10):
            words[rng.randrange(len(words))] = "other"
        docs.append((i, " ".join(sentence(rng, 30)) + " " + " ".join(words).upper() + ". " + " ".join(sentence(rng, 5))))
    docs += [(500 + i, " ".join(sentence(rng, 200))) for i in range(20)] + [(600, None), (601, ""), (602, "too short")]
    found = decontamination.find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    rows = found.collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(i, i) for i in range(40)}
    assert all(r.similarity >= 0.8 and 28 <= r.start_word <= 32 for r in rows)
    assert decontamination.find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")).count() == 0
