"""Hard negatives against scoring every row."""

import math

import numpy as np
from pyspark.sql import functions as F

from tidemart.llm import negatives

ROWS = "vec_id long, embedding array<double>, label int"


def _every_row(rows: list[tuple]) -> set[tuple]:
    sound = [(i, [math.floor(256 * x) for x in v], c) for i, v, c in rows
             if i is not None and c is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, query, label in sound:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(query, v)), i, c) for i, v, c in sound)
        for best, positive, _ in [r for r in scored if r[2] == label and r[1] != anchor][:5]:
            hard = [r for r in scored if r[2] != label and 50 * -best <= 100 * -r[0] <= 95 * -best][:3]
            out |= {(anchor, positive, k + 1, i, -best, -s) for k, (s, i, _) in enumerate(hard)}
    return out


def test_equals_scoring_every_row(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 100)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 20)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8)) * 2
    rows = [(i, [float(x) for x in centres[i % 6] + rng.normal(size=8) * 0.7], i % 4) for i in range(400)]
    # Equal rows, ties, a zero and an empty vector, a short one, and rows that take no part.
    rows += [(400 + i, rows[i % 3][1], i % 4) for i in range(40)]
    rows += [(500, [0.0] * 8, 1), (510, [], 2), (520, [1.0, 2.0], 3), (531, [None] * 8, 1), (532, None, 1), (540, [1.0] * 8, None), (None, [1.0] * 8, 1), (533, [float("nan")] * 8, 1)]
    df = spark.createDataFrame(rows, ROWS)
    found = [tuple(r) for r in negatives.mine(df.withColumn("rank", F.lit("clash")), F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == _every_row(rows)


def test_intervals_hold_every_score():
    rng = np.random.default_rng(6)
    anchors, rows = rng.normal(size=(30, 5)) * 100, rng.normal(size=(50, 5)) * 100
    directions = np.eye(5)[:3]
    least, most = negatives._intervals(negatives._angles(anchors, directions), negatives._angles(rows, directions))
    scores = anchors @ rows.T
    assert (least <= scores).all() and (scores <= most).all() and (most - least).min() < np.abs(scores).max() / 2


def test_empty_table_and_no_anchor(spark):
    empty = spark.createDataFrame([], ROWS)
    assert negatives.mine(empty, F.lit(True)).count() == 0
    assert negatives.mine(spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 2)], ROWS), F.lit(False)).count() == 0
