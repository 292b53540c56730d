"""Near-duplicate embeddings by spherical k-means cells and blocked cosines.

Each distinct vector visits the cells whose centres are nearest to it. Vectors
that share a cell are multiplied in double precision, in blocks, and a linked pair
counts in the first cell that both visit, so it counts once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.common import block_tasks, components, link_labels
from tidemart.session import staged

COSINE = 0.9
# Tables of up to ONE_CELL distinct vectors are one cell; larger ones have a cell for each CELL_ROWS, up to CELLS.
ONE_CELL = 5000
CELL_ROWS = 80
CELLS = 4096
VISITS = 8
# The centres are fitted on about so many vectors a cell.
SAMPLE = 20
ROUNDS = 5
BLOCK_ROWS = 1500
STRIP_ROWS = 256


def _unit(column: pd.Series) -> np.ndarray:
    values = np.stack(column.to_numpy()).astype(float)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _centres(sample: np.ndarray, cells: int) -> np.ndarray:
    """Spherical k-means: unit centres, each the direction of the sum of its vectors."""
    centres = sample[np.linspace(0, len(sample) - 1, cells).astype(int)]
    for _ in range(ROUNDS):
        nearest = np.concatenate([(sample[i:i + 4096] @ centres.T).argmax(axis=1) for i in range(0, len(sample), 4096)])
        order = np.argsort(nearest, kind="stable")
        some, first = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(sample[order], first, axis=0)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres[some] = np.where(length > 0, sums / np.maximum(length, 1e-300), centres[some])
    return centres


def _visited(vectors: np.ndarray, centres: np.ndarray, visits: int | None, cosine: float) -> list[np.ndarray]:
    """The cells that each vector visits, in order.

    Without a number of ``visits`` they are all that may hold the point half-way to a
    linked vector: two linked vectors then always share that point's cell.
    """
    near = vectors @ centres.T
    if visits is not None:
        return list(np.sort(np.argpartition(near, -visits, axis=1)[:, -visits:], axis=1)) if visits < len(centres) else [np.arange(len(centres))] * len(near)
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres[home] @ centres.T))
    reach = np.sqrt((1 - cosine) / 2)
    return [np.flatnonzero(row) for row in near[np.arange(len(near)), home][:, None] - near <= reach * apart + 1e-9]


def near_duplicate_vectors(df: DataFrame, id_column: str = "vec_id", vector: str = "embedding", cosine: float = COSINE,
                           visits: int | None = VISITS) -> DataFrame:
    """Links between vectors of cosine ``cosine`` or more: (``id_column``, n_links, component_id, kept).

    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id reachable by links and ``kept`` marks the row that has it.
    Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing, nor do vectors of different lengths. Equal vectors are
    compared once, as one vector with a count. Rows with equal ids are rows of
    their own; a null id links with nothing.

    Up to ``ONE_CELL`` distinct vectors all are compared. Beyond that, two vectors meet if they
    share one of the ``visits`` cells nearest to each, which finds nearly all
    links; ``visits=None`` finds every link, at the cost of more cells a vector.
    """
    spark = df.sparkSession
    values = F.col(vector).cast("array<double>")
    sound = (F.size(values) > 0) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = df.select(F.col(id_column).alias("id"), F.when(F.coalesce(sound, F.lit(False)) & F.col(id_column).isNotNull(), values).alias("vector"))
    rows = staged(rows.withColumn("key", F.when(F.col("vector").isNotNull(), F.sha2(F.concat_ws(",", F.col("vector").cast("array<string>")), 256))), "vectors")
    distinct = staged(rows.where("key is not null").groupBy("key").agg(
        F.min(F.struct("id", "vector")).alias("first"), F.count("*").alias("weight")).select("key", "first.*", "weight"), "distinct")
    # Ids may repeat, so each distinct vector gets a number of its own for the comparison.
    distinct = distinct.withColumn("node", F.xxhash64("key")).withColumn("width", F.size("vector"))
    edges, links = [], []
    for width, count in distinct.groupBy("width").count().collect():
        own = distinct.where(F.col("width") == width).select(F.col("node").alias("id"), "weight", "vector")
        cells = 1 if count <= ONE_CELL else min(CELLS, count // CELL_ROWS)
        if cells == 1:
            visiting = own.withColumn("cells", F.array(F.lit(0)))
        else:
            share = min(1.0, SAMPLE * cells / count)
            sample = own.where(F.pmod(F.xxhash64("id"), F.lit(10 ** 6)) < share * 10 ** 6).select("vector").toPandas()
            centres = _centres(_unit(sample["vector"]), cells)

            def visit(batches, centres: np.ndarray = centres):
                for batch in batches:
                    if len(batch):
                        yield batch.assign(cells=_visited(_unit(batch["vector"]), centres, visits, cosine))

            visiting = own.mapInPandas(visit, "id long, weight long, vector array<double>, cells array<int>")

        def compare(frame: pd.DataFrame) -> pd.DataFrame:
            out = [pd.DataFrame({"a": [], "b": [], "n": []}, dtype=np.int64)]
            for cell, rows in frame.groupby("cell"):
                vectors, ids, weight = _unit(rows["vector"]), rows["id"].to_numpy(), rows["weight"].to_numpy(float)
                visited = [set(c) for c in rows["cells"]]
                part = rows["part"].to_numpy()
                left = np.flatnonzero(part == part.min())
                # Two blocks of one large cell, or a block with itself.
                inner = (rows["other"] == rows["part"]).all()
                right = left if inner else np.flatnonzero(part != part.min())
                n, forest = np.zeros(len(ids)), []
                for start in range(0, len(left), STRIP_ROWS):
                    strip = left[start:start + STRIP_ROWS]
                    linked = vectors[strip] @ vectors[right].T >= cosine
                    if inner:
                        linked &= strip[:, None] < right
                    i, j = np.nonzero(linked)
                    a, b = strip[i], right[j]
                    if cells > 1:
                        first = np.fromiter((min(visited[x] & visited[y]) == cell for x, y in zip(a, b)), bool, len(a))
                        a, b = a[first], b[first]
                    if len(a):
                        n += np.bincount(a, weight[b], len(ids)) + np.bincount(b, weight[a], len(ids))
                        label = link_labels(len(ids), a, b)
                        some = np.flatnonzero(label != np.arange(len(ids)))
                        forest.append((some, label[some]))
                if forest:
                    label = link_labels(len(ids), *map(np.concatenate, zip(*forest)))
                    some = np.flatnonzero(n)
                    out.append(pd.DataFrame({"a": ids[some], "b": ids[label[some]], "n": n[some].astype(np.int64)}))
            return pd.concat(out)

        members = staged(visiting.withColumn("cell", F.explode(F.col("cells").cast("array<long>"))), "cells")
        # A large cell is cut into blocks, of which every two meet in a task.
        tasks = block_tasks(members, "cell", BLOCK_ROWS)
        found = staged(tasks.select("task", "id", "weight", "vector", "cells", "cell", "part", "other").groupBy("task").applyInPandas(compare, "a long, b long, n long"), "links")
        edges.append(found.select("a", "b"))
        links.append(found.groupBy("a").agg(F.sum("n").alias("n")))
    empty = spark.createDataFrame([], "a long, b long, n long")
    union = lambda frames, start: start if not frames else frames[0] if len(frames) == 1 else frames[0].union(union(frames[1:], start))
    # Numbers back to ids: the smallest id of each component.
    joined = components(union(edges, empty.select("a", "b")))
    named = distinct.join(joined.select(F.col("id").alias("node"), "component"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    result = (named.join(smallest, "component").join(union(links, empty.select("a", "n")).withColumnRenamed("a", "node"), "node", "left")
              .select("key", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id"))
    return rows.select("id", "key").join(result, "key", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")).withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
