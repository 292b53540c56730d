"""Near-duplicate texts by BagMinHash signatures of their word shingles.

A text is a multiset of five-word shingles. Its signature comes from Poisson
processes that every occurrence of a shingle shares across texts: the weight
axis is cut into levels 1, 2, 3-4, 5-8, ..., each range of levels has its own
process, and a text sees the points that lie below its shingle's count. Each
signature slot keeps its earliest point, so two texts agree in a slot with a
probability equal to their weighted Jaccard similarity. Only points up to a
time limit that fills all slots are made, about ``slots * log(slots)`` a text
whatever its length. Signatures are banded into buckets, bucket members are
compared with a leader, and exact multiset overlap decides every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.common import block_labels, block_tasks, components, mix, shingles, slices
from tidemart.session import staged

BANDS = 20
ROWS = 5
SIMILARITY = 0.8
# Bucket members whose signatures agree with the bucket's leader in this share
# of slots are compared in full; far below SIMILARITY, as they need only be in
# the same neighbourhood.
NEIGHBOUR = 0.4
BLOCK_ROWS = 1000
# Rounds of matching with a bucket's leader; what is left is compared in blocks.
LEADER_ROUNDS = 2


def _counted(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their counts, ordered by text and shingle."""
    value, owner = shingles(texts)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return value[at], owner[at], np.diff(np.append(at, len(value)))


def signatures(bags: tuple[np.ndarray, np.ndarray, np.ndarray], texts: int, slots: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash signature of each text, one row each, from (shingle, text,
    count) arrays; texts without shingles get infinities."""
    value, owner, count = bags
    out = np.full(texts * slots, np.inf)
    total = np.bincount(owner, count, texts)
    todo = total > 0
    limit = np.zeros(texts)
    limit[todo] = (np.log(slots) + 3) / total[todo]
    while todo.any():
        used = np.flatnonzero(todo[owner])
        low, high = 0, 1
        while len(used):
            _points(out, value[used], owner[used], count[used], limit[owner[used]], low, high, slots)
            low, high = high, high * 2
            used = used[count[used] > low]
        todo &= ~(out.reshape(-1, slots).max(axis=1) <= limit)
        limit *= 2
    return out.reshape(-1, slots)


def _points(out: np.ndarray, value: np.ndarray, owner: np.ndarray, count: np.ndarray, limit: np.ndarray,
            low: int, high: int, slots: int) -> None:
    """Points of the process over the levels ``low`` to ``high``, up to each text's time limit."""
    rate = float(slots * (high - low))
    time = np.zeros(len(value))
    state = mix(value + np.uint64(high * 0x9E3779B97F4A7C15 % 2 ** 64))
    while len(value):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 1) * 2.0 ** -53) / rate
        keep = np.flatnonzero(time <= limit)
        state, time, owner, count, limit, value = (x[keep] for x in (state, time, owner, count, limit, value))
        drawn = mix(state ^ np.uint64(0xD6E8FEB86659FD93))
        slot = (drawn % np.uint64(slots)).astype(np.int64)
        level = low + ((drawn >> np.uint64(32)) % np.uint64(high - low)).astype(np.int64)
        seen = level < count
        np.minimum.at(out, owner[seen] * slots + slot[seen], time[seen])


def _signed(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """A digest of each text's shingle multiset and its band keys; nulls for texts without words."""
    for series in texts:
        column = series.fillna("").tolist()
        digests, bands, sketches = [], [], []
        for start, end in slices(column):
            bag = _counted(column[start:end])
            found = signatures(bag, end - start)
            some = np.isfinite(found[:, 0])
            bits = mix(found.view(np.uint64)).reshape(len(found), BANDS, ROWS)
            key = np.zeros((len(found), BANDS), np.uint64)
            for k in range(ROWS):
                key = mix(key * np.uint64(31) + bits[:, :, k])
            digest = np.zeros(end - start, np.uint64)
            np.add.at(digest, bag[1], mix(bag[0] + bag[2].astype(np.uint64)))
            digests += [d if ok else None for d, ok in zip(mix(digest).view(np.int64).tolist(), some)]
            bands += [k if ok else None for k, ok in zip(key.view(np.int64), some)]
            sketches += [row.tobytes() for row in bits.reshape(len(found), -1).astype(np.uint8)]
        yield pd.DataFrame({"digest": pd.array(digests, dtype="Int64"), "bands": pd.Series(bands, dtype=object),
                            "sketch": sketches})


def _bags(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Each text's shingles, every occurrence made its own value, in ascending order:
    the overlap of two multisets is then that of two sets."""
    for series in texts:
        column = series.fillna("").tolist()
        bags: list[np.ndarray] = []
        for start, end in slices(column):
            value, owner = shingles(column[start:end])
            order = np.lexsort((value, owner))
            value, owner = value[order], owner[order]
            new = np.ones(len(value), bool)
            new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
            first = np.flatnonzero(new)
            repeat = np.arange(len(value)) - np.repeat(first, np.diff(np.append(first, len(value))))
            value = np.where(repeat > 0, mix(value + repeat.astype(np.uint64)), value).view(np.int64)
            value = value[np.lexsort((value, owner))]
            bags += np.split(value, np.cumsum(np.bincount(owner, minlength=end - start))[:-1])
        yield pd.Series(bags, dtype=object)


def _agreement(pairs: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Share of equal signature slots, judged by one byte of each."""
    for left, right in pairs:
        a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1) for x in (left, right))
        yield pd.Series((a == b).mean(axis=1))


def _overlaps(bags: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Sizes of the overlaps of all bags, as matrix products over blocks of shared shingles."""
    sizes = np.fromiter(map(len, bags), np.int64, len(bags))
    value, at, often = np.unique(np.concatenate(bags), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(bags)), sizes)
    shared = np.flatnonzero(often > 1)
    place = np.full(len(value), -1)
    place[shared] = np.arange(len(shared))
    at = place[at]
    order = np.argsort(at, kind="stable")
    at, owner = at[order], owner[order]
    out = np.zeros((len(bags), len(bags)), np.float32)
    for start in range(0, len(shared), columns):
        low, high = np.searchsorted(at, (start, start + columns))
        block = np.zeros((len(bags), columns), np.float32)
        block[owner[low:high], at[low:high] - start] = 1
        some = np.flatnonzero(block.any(axis=1))
        part = block[some]
        out[np.ix_(some, some)] += part @ part.T
    return out


def near_duplicates(df: DataFrame, id_column: str = "doc_id", text: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """The near-duplicate class of every row: (``id_column``, ``class_id``, ``kept``).

    Texts whose five-word shingle multisets have a weighted Jaccard similarity
    of at least ``similarity`` are linked; classes are what links connect.
    ``class_id`` is the smallest id of the class and ``kept`` marks that row.
    Texts with equal words (case and punctuation aside) are one text. A text
    that is null or has no word is in a class of its own. Of rows with equal
    ids one is returned, and the smallest of their texts counts. Rows with a
    null id are left out of the result.

    The members of a bucket are matched with its member of smallest id by
    signature; those in its neighbourhood form a group with it, and the few others
    are matched with each other. Within a group all texts are compared, in blocks,
    and only what their links connect leaves a block.
    """
    texts = df.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    # Called nondeterministic so that Spark signs each text once, not once for each field it reads.
    signed = F.pandas_udf(_signed, "digest long, bands array<long>, sketch binary").asNondeterministic()("text")
    rows = staged(texts.select("id", signed.alias("signed")).groupBy("id").agg(F.min("signed").alias("signed"))
                  .select("id", "signed.*"), "signatures")
    firsts = staged(rows.where("digest is not null").groupBy("digest").agg(
        F.min(F.struct("id", "bands", "sketch")).alias("first")).select("digest", "first.*"), "distinct")
    links = _links(texts, firsts, similarity)
    linked = components(links).withColumnRenamed("id", "first")
    return (rows.select("id", "digest")
            .join(firsts.select("digest", F.col("id").alias("first")), "digest", "left")
            .join(linked, "first", "left")
            .select(F.col("id").alias(id_column), F.coalesce("component", "first", "id").alias("class_id"))
            .withColumn("kept", F.col(id_column) == F.col("class_id")))


def _neighbourhoods(firsts: DataFrame) -> DataFrame:
    """Groups (id, component) of distinct texts that share a bucket and look alike."""
    bucket = ["band", "key"]
    members = firsts.select("id", F.posexplode("bands").alias(*bucket))
    sketches = firsts.select("id", "sketch")
    edges = members.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    agreement = F.pandas_udf(_agreement, "double")("left", "sketch")
    for _ in range(LEADER_ROUNDS):
        leaders = members.groupBy(bucket).agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1")
        members = staged(members.join(leaders.drop("n"), bucket).where("id <> leader"), "members")
        pairs = members.select("leader", "id").distinct().join(
            sketches.select(F.col("id").alias("leader"), F.col("sketch").alias("left")), "leader").join(sketches, "id")
        near = staged(pairs.select("leader", "id", agreement.alias("agreement")).where(F.col("agreement") >= NEIGHBOUR),
                      "neighbours").select("leader", "id")
        edges = edges.union(near)
        members = members.join(near, ["leader", "id"], "left_anti").select("id", *bucket)

    def match(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, rows in frame.groupby("group"):
            sketch = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), -1)
            near = np.stack([(sketch == one).mean(axis=1) >= NEIGHBOUR for one in sketch])
            ids = rows["id"].to_numpy()
            out.append(pd.DataFrame({"a": ids[block_labels(near)], "b": ids}))
        return pd.concat(out)

    rest = members.select("id", F.xxhash64(*bucket).alias("group")).join(sketches, "id")
    matched = block_tasks(staged(rest, "rest"), "group", BLOCK_ROWS).select("task", "id", "group", "sketch").groupBy(
        "task").applyInPandas(match, "a long, b long")
    return components(edges.union(matched))


def _links(texts: DataFrame, firsts: DataFrame, similarity: float) -> DataFrame:
    """What verified links connect within blocks, as edges (a, b)."""
    groups = staged(_neighbourhoods(firsts).withColumnRenamed("component", "group"), "groups")
    bag = F.pandas_udf(_bags, "array<long>")("text")
    bags = texts.join(groups, "id").select("id", "group", bag.alias("bag")).dropDuplicates(["id"])

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, rows in frame.groupby("group"):
            sizes = rows["bag"].map(len).to_numpy()
            overlap = _overlaps(rows["bag"].tolist())
            label = block_labels(overlap >= similarity * (sizes[:, None] + sizes - overlap))
            ids = rows["id"].to_numpy()
            out.append(pd.DataFrame({"a": ids[label], "b": ids}))
        return pd.concat(out)

    return block_tasks(staged(bags, "bags"), "group", BLOCK_ROWS).select("task", "id", "group", "bag").groupBy(
        "task").applyInPandas(link, "a long, b long")
