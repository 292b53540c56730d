"""Hard negatives by angular triangle filtering.

Each vector stores its angles to a few reference directions. By the triangle
inequality they confine its angle to an anchor, and with both norms its score, to
an interval. Only rows whose interval reaches into the wanted window are scored,
in whole numbers, so the result is that of scoring every row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tidemart.session import staged


REFERENCES = 8
SCALE = 256
# Scaled components stay within this bound, so that sums of their products are exact.
LARGEST = 2 ** 24
BLOCK_ROWS = 8192
BLOCK_ANCHORS = 1024
STRIP = 64
# Rounding of angles, which widens every interval.
SLACK = 1e-6


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    """The vectors of a column as rows, short ones filled up with zeros."""
    out = np.zeros((len(column), width))
    for i, values in enumerate(column):
        out[i, :len(values)] = values
    return out


def _angles(vectors: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return norms, np.arccos(np.clip(vectors @ references.T / np.maximum(norms, 1e-300)[:, None], -1, 1))


def _intervals(anchors: tuple[np.ndarray, np.ndarray], rows: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the scores of all rows with all anchors, each given as norms and angles."""
    least = np.zeros((len(anchors[0]), len(rows[0])))
    most = np.full_like(least, np.pi)
    for own, other in zip(anchors[1].T, rows[1].T):
        np.maximum(least, np.abs(own[:, None] - other), out=least)
        total = own[:, None] + other
        np.minimum(most, np.minimum(total, 2 * np.pi - total), out=most)
    size = anchors[0][:, None] * rows[0]
    return size * np.cos(np.minimum(most + SLACK, np.pi)) - 0.5, size * np.cos(np.maximum(least - SLACK, 0)) + 0.5


def _kth(values: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Per row, the k-th largest of the allowed values; minus infinity if there are fewer."""
    if values.shape[1] < k:
        return np.full(len(values), -np.inf)
    return np.partition(np.where(allowed, values, -np.inf), -k, axis=1)[:, -k]


def _scores(anchors: np.ndarray, rows: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Whole-number scores where ``wanted``, minus infinity elsewhere; rows that no anchor wants are not scored."""
    out = np.full(wanted.shape, -np.inf)
    some = np.flatnonzero(wanted.any(axis=0))
    if len(some):
        exact = np.abs(anchors).max() * np.abs(rows).max() * anchors.shape[1] < 2 ** 53
        found = anchors @ rows[some].T if exact else (anchors.astype(np.int64) @ rows[some].T.astype(np.int64)).astype(float)
        out[:, some] = np.where(wanted[:, some], found, -np.inf)
    return out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, int]]:
    """Indices of each row's k highest scores, of equal ones those with the smaller ids."""
    least = _kth(scores, np.isfinite(scores), k)
    for i, row in enumerate(scores):
        some = np.flatnonzero(np.isfinite(row) & (row >= least[i]))
        for j in some[np.lexsort((ids[some], -row[some]))][:k]:
            yield i, j


def mine(df: DataFrame, anchors: Column, id_column: str = "vec_id", vector: str = "embedding", label: str = "label",
         positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, references: int = REFERENCES) -> DataFrame:
    """Hard negatives of the rows that ``anchors`` selects, for each of their positives.

    A component x counts as floor(256 * x), a score is the inner product with the
    anchor; higher scores come first, of equal ones the smaller id. An anchor's
    positives are its first ``positives`` other rows with its label; a positive's
    negatives are the first ``negatives`` rows with another label that score
    from ``low`` to ``high`` percent of it.

    Rows with a null id, label or vector, or with a null or non-finite component,
    take no part. Vectors of different lengths count as filled up with zeros, and
    components beyond 65,536 as that. Rows with an anchor's id are not among its others.
    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    values = F.col(vector).cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(values, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x * SCALE))).cast("int"))
    rows = staged(df.where(sound & F.col(id_column).isNotNull() & F.col(label).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(label).cast("string").alias("label"), scaled.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor")), "vectors")
    total, chosen, width = rows.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("vector"))).first()
    width = max(1, width or 1)
    # A few rows, chosen by hash, serve as reference directions.
    picked = _matrix(pd.Series([r.vector for r in rows.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(references).collect()], dtype=object), width)
    picked = picked[np.abs(picked).max(axis=1) > 0] if len(picked) else picked
    directions = picked / np.linalg.norm(picked, axis=1, keepdims=True)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            norms, angles = _angles(_matrix(batch["vector"], width), directions)
            yield batch.assign(norm=norms, angles=list(angles))

    rows = staged(rows.mapInPandas(measure, "id long, label string, vector array<int>, anchor boolean, norm double, angles array<double>"), "angles")
    row_blocks, anchor_blocks = max(1, -(-total // BLOCK_ROWS)), max(1, -(-chosen // BLOCK_ANCHORS))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    no_window = F.array().cast("array<struct<id:long,score:long>>")

    def meet(queries: DataFrame, work, schema: str) -> DataFrame:
        """Each block of queries meets each block of rows in one task."""
        left = queries.withColumn("own", F.lit(True)).withColumn("a", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(anchor_blocks)).cast("int")).withColumn("b", every(row_blocks))
        right = rows.withColumn("windows", no_window).withColumn("own", F.lit(False)).withColumn("b", block(row_blocks)).withColumn("a", every(anchor_blocks))

        def task(frame: pd.DataFrame) -> pd.DataFrame:
            # Numbers compare faster than texts.
            frame = frame.assign(label=pd.factorize(frame["label"])[0])
            sides = []
            for side in (frame[frame["own"]], frame[~frame["own"]]):
                sides.append((side, _matrix(side["vector"], width), (side["norm"].to_numpy(), _matrix(side["angles"], len(directions)))))
            (ask, asked, near), (rest, vectors, far) = sides
            found = []
            for at in range(0, len(ask) if len(rest) else 0, STRIP):
                strip = slice(at, at + STRIP)
                least, most = _intervals((near[0][strip], near[1][strip]), far)
                found += work(ask.iloc[strip], asked[strip], rest, vectors, least, most)
            return pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])

        return left.unionByName(right).repartition(row_blocks * anchor_blocks, "a", "b").groupBy("a", "b").applyInPandas(task, schema)

    def nearest(ask, asked, rest, vectors, least, most) -> list:
        ids = rest["id"].to_numpy()
        same = (ask["label"].to_numpy()[:, None] == rest["label"].to_numpy()) & (ask["id"].to_numpy()[:, None] != ids)
        wanted = same & (most >= _kth(least, same, positives)[:, None])
        scores = _scores(asked, vectors, wanted)
        return [(ask["id"].iloc[i], ids[j], int(scores[i, j])) for i, j in _best(scores, ids, positives)]

    def hardest(ask, asked, rest, vectors, least, most) -> list:
        ids, names, windows = rest["id"].to_numpy(), ask["id"].to_numpy(), ask["windows"].tolist()
        # Below zero a window is empty. A row is scored once, if it can fall between an anchor's lowest and highest bounds.
        ends = [[w["score"] for w in own if w["score"] >= 0] for own in windows]
        bottom = np.array([low * min(e) if e else np.inf for e in ends])[:, None]
        top = np.array([high * max(e) if e else -np.inf for e in ends])[:, None]
        other = ask["label"].to_numpy()[:, None] != rest["label"].to_numpy()
        found = []
        for i, scores in enumerate(_scores(asked, vectors, other & (100 * most >= bottom) & (100 * least <= top))):
            ranked = np.sort(scores[np.isfinite(scores)])
            for w in windows[i]:
                start, end = np.searchsorted(100 * ranked, low * w["score"]), np.searchsorted(100 * ranked, high * w["score"], "right")
                if start >= end:
                    continue
                some = np.flatnonzero((scores >= ranked[max(start, end - negatives)]) & (scores <= ranked[end - 1]))
                found += [(names[i], w["id"], w["score"], ids[j], int(scores[j])) for j in some[np.lexsort((ids[some], -scores[some]))][:negatives]]
        return found

    asking = rows.where("anchor")
    near = meet(asking.withColumn("windows", no_window), nearest, "anchor long, id long, score long")
    first = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    windows = near.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= positives).groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("windows"))
    hard = meet(staged(asking.join(windows, "id"), "windows"), hardest, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
