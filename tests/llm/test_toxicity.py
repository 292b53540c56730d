"""Toxicity on made-up texts whose insults are invented words."""

import random

import numpy as np
from pyspark.sql import functions as F

from tidemart.llm import toxicity

INSULTS = ["grumbolt", "snavelik", "porkwist"]
LABELS = "doc_id long, toxic int"


def _texts(rng: random.Random, n: int) -> list[tuple]:
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(400)]
    rows = []
    for i in range(n):
        text = [rng.choice(words) + rng.choice(["", "", "", ".", ","]) for _ in range(rng.randint(20, 120))]
        if i % 3 == 0:
            for _ in range(3):
                text.insert(rng.randrange(len(text)), rng.choice(INSULTS))
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    return rows


def test_held_out_accuracy_gaps_and_odd_rows(spark):
    rows = _texts(random.Random(3), 300)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(0, 1), (1, None), (9999, 1), (None, 1)], LABELS)
    model = toxicity.fit(docs.where("doc_id < 200"), labels)
    found = toxicity.judge(docs.where("doc_id >= 200").withColumn("score", F.lit("clash")), model).join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.toxic for r in found]) > 0.97
    plain = "lomi rasten soli unat"
    odd = {1: f"{plain} grumxbolt {plain} snavyelik", 2: f"{plain} g-r-u-m-b-o-l-t {plain} p o r k w i s t", 3: f"{plain} PORK1WIST {plain} sna.velik",
           4: plain, 5: None, 6: "", 7: "12 !?", 8: "o" * 100_000, 9: f"{plain}. " * 2000}
    by = {r.doc_id: r for r in toxicity.judge(spark.createDataFrame(list(odd.items()), "doc_id long, text string"), model).collect()}
    assert [by[i].predicted for i in range(1, 10)] == [1, 1, 1, 0, 0, 0, 0, 0, 0]
    assert by[5].score == by[6].score and all(0 <= r.score <= 1 for r in by.values())
    # One label alone, or no labelled text at all, gives no model; then nothing is toxic.
    assert toxicity.fit(docs, labels.where("toxic = 0")) is None and toxicity.fit(docs.limit(0), labels) is None
    assert {r.predicted for r in toxicity.judge(docs, None).collect()} == {0}


def test_kernel_equals_a_plain_sum_over_letter_sequences():
    words = ["grumbolt", "grumxbolt", "bolt", "gromblut", "aaaa"]

    def plain(word: str) -> dict:
        marked, out = f"^{word}$", {}
        for i in range(len(marked)):
            for j in range(i + 1, len(marked)):
                for k in range(j + 1, min(len(marked), i + toxicity.SPAN)):
                    key = marked[i], marked[j], marked[k]
                    out[key] = out.get(key, 0) + toxicity.DECAY ** (k - i - 2)
        return out

    def cosine(a: dict, b: dict) -> float:
        size = lambda v: sum(x * x for x in v.values()) ** 0.5
        return sum(a[k] * b.get(k, 0) for k in a) / size(a) / size(b)

    want = np.array([[cosine(plain(a), plain(b)) for b in words] for a in words])
    want = np.where(want >= toxicity.LEAST, want ** 4, 0)
    assert np.allclose(toxicity.Kernel.of(words)(words), want, atol=1e-5)
