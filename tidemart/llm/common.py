"""Helpers shared by the text operators: word hashing, components, tasks for pairs."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.operators.groups import connected_groups
from tidemart.session import staged

# ASCII punctuation and control characters part words; so does what SEPARATORS holds.
_PART = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
SEPARATORS = re.compile("[\u0080-\u00a9\u00ab-\u00b4\u00b6-\u00b9\u00bb-\u00bf\u2000-\u206f\u3000-\u303f\uff00-\uff0f]")
SHINGLE_WORDS = 5
# Texts are worked on in slices of about this many characters, so memory does
# not depend on how many long texts an Arrow batch holds.
SLICE_CHARS = 1_500_000


def slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` that hold about ``SLICE_CHARS`` characters each."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE_CHARS:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def words_of(text: str) -> list[bytes]:
    """The lower-cased words of a text: runs without white space or punctuation."""
    text = text.lower()
    if not text.isascii() and SEPARATORS.search(text):
        text = SEPARATORS.sub(" ", text)
    return text.encode("utf-8", "replace").translate(_PART).split()


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the lower-cased words of all texts, and the words per text."""
    words: list[bytes] = []
    counts = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        found = words_of(text)
        counts[i] = len(found)
        words += found
    if not words:
        return np.zeros(0, np.uint64), counts
    return pd.util.hash_array(np.array(words, dtype=object)), counts


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and the text each belongs to.

    A text of one to four words has one shingle, its whole word sequence; a
    text without words has none.
    """
    words, counts = word_hashes(texts)
    padded = np.maximum(counts, np.where(counts > 0, SHINGLE_WORDS, 0))
    owner = np.repeat(np.arange(len(texts)), padded)
    ends = np.cumsum(padded)
    place = np.arange(len(owner)) - np.repeat(ends - padded, padded)
    column = np.ones(len(owner), np.uint64)
    column[place < counts[owner]] = words
    if len(column) < SHINGLE_WORDS:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    n = len(column) - SHINGLE_WORDS + 1
    value = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        value = value * np.uint64(0x9E3779B97F4A7C15) + column[k:k + n]
    whole = place[:n] + SHINGLE_WORDS <= padded[owner[:n]]
    return mix(value[whole]), owner[:n][whole]


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected ``edges`` (a, b): rows (id, component),
    where ``component`` is the smallest id that can be reached."""
    groups = connected_groups(edges)
    smallest = groups.groupBy("root").agg(F.min("id").alias("component"))
    return groups.join(smallest, "root").select("id", "component")


def link_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For links ``a`` to ``b`` between n things: the smallest index each one reaches."""
    label = np.arange(n)
    while True:
        low = label.copy()
        np.minimum.at(low, a, label[b])
        np.minimum.at(low, b, label[a])
        low = low[low]
        if (low == label).all():
            return label
        label = low


def block_labels(linked: np.ndarray) -> np.ndarray:
    """For a boolean matrix of links between n things: the smallest index each one reaches."""
    return link_labels(len(linked), *np.nonzero(linked))


def block_tasks(members: DataFrame, group: str, block_rows: int) -> DataFrame:
    """Deal the rows of each ``group`` out to tasks so that every two rows of a
    group meet in one: adds ``task``, ``part`` (the row's block) and ``other``.

    Groups of up to ``block_rows`` are one block and share a task with other
    groups; a larger one is cut into blocks by id, and each pair of its blocks
    is a task. Needs a column ``id``.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("_size"))
    blocks = F.ceil(F.col("_size") / block_rows).cast("int")
    total = members.count()
    shared = F.pmod(F.xxhash64(group), F.lit(max(1, 2 * total // block_rows)))
    part = F.pmod(F.xxhash64("id", F.lit(7)), F.col("_blocks")).cast("int")
    return (members.join(sizes, group).withColumn("_blocks", blocks).withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("task", F.when(F.col("_blocks") == 1, F.struct(F.lit(-1).cast("long").alias("g"), shared.alias("a"), F.lit(0).cast("long").alias("b")))
                        .otherwise(F.struct(F.col(group).cast("long").alias("g"), F.least("part", "other").cast("long").alias("a"),
                                            F.greatest("part", "other").cast("long").alias("b"))))
            .drop("_size", "_blocks"))
