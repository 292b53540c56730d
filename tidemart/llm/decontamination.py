"""Find passages of evaluation items in documents, allowing for edits.

Word sequences are compared by edit distance. The CGK embedding walks along a
sequence and, at each step, a random bit of the current word decides whether it
moves on; sequences with few edits then agree in most places of their walks.
Sampling some places gives a hash key, and repeated keys from several walks
over item-sized windows bring up every item likely to match. Each candidate is
then verified by its exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.common import mix, slices, words_of

SIMILARITY = 0.8
LEAST_WORDS = 5
WALKS = 6
SAMPLES = 5
PLACES = 3
# Items searched for in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 20_000
FOUND = "doc_id long, item_id long, start_word int, words int, distance int, similarity double"


class Index:
    """Hash keys of all items, for windows of every item length."""

    def __init__(self, ids: list[int], texts: list[str], similarity: float) -> None:
        split = [words_of(text) for text in texts]
        keep = [i for i, w in enumerate(split) if len(w) >= LEAST_WORDS]
        self.vocabulary = {w: n for n, w in enumerate(sorted({w for i in keep for w in split[i]}))}
        self.ids = np.array(ids, np.int64)[keep]
        self.words = [np.array([self.vocabulary[w] for w in split[i]], np.int32) for i in keep]
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.edits = np.floor((1 - similarity) * self.sizes + 1e-9).astype(np.int64)
        self.longest = int(self.sizes.max(initial=0) + self.edits.max(initial=0))
        self.holds = np.zeros((len(self.words), len(self.vocabulary) + 1), bool)
        for i, w in enumerate(self.words):
            self.holds[i, w] = True
        rng = np.random.default_rng(20)
        self.bands = []
        size = LEAST_WORDS
        while size <= self.sizes.max(initial=0):
            top = max(size + 1, size * 5 // 4)
            items = np.flatnonzero((self.sizes >= size) & (self.sizes < top))
            if len(items):
                steps = size + size // 2
                moves = rng.integers(0, 2, (WALKS, steps, len(self.vocabulary) + 1), np.int8)
                places = np.stack([[rng.choice(steps, PLACES, replace=False) for _ in range(SAMPLES)] for _ in range(WALKS)])
                text = np.concatenate([np.append(self.words[i], np.full(self.longest, len(self.vocabulary))) for i in items])
                starts = np.cumsum([0, *(self.sizes[items[:-1]] + self.longest)])
                keys = [self.keys(text, starts, moves[w], places[w]) for w in range(WALKS)]
                orders = [np.argsort(k, axis=1, kind="stable") for k in keys]
                self.bands.append((size, int(self.edits[items].max()), items, moves, places,
                                   [np.take_along_axis(k, o, 1) for k, o in zip(keys, orders)], orders))
            size = top

    @staticmethod
    def keys(text: np.ndarray, at: np.ndarray, moves: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Keys of the windows that start ``at``: one row per sample of places of one walk."""
        at = at.copy()
        out = np.zeros((len(places), len(at)), np.uint64)
        for step in range(places.max() + 1):
            word = text[at]
            for k in np.flatnonzero((places == step).any(axis=1)):
                out[k] = mix(out[k] + word.astype(np.uint64) + np.uint64(step * 1_000_003))
            at += moves[step][word]
        return out

    def search(self, texts: list[str]) -> list[tuple[int, int, int, int, int]]:
        """Matches as (text, item, first word, words, distance), the best one per text and item."""
        none = len(self.vocabulary)
        split = [words_of(text) for text in texts]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        length = int(counts.sum())
        if not length or not none:
            return []
        text = np.full(length + 2 * self.longest, none, np.int32)
        text[:length] = np.fromiter(map(self.vocabulary.get, chain.from_iterable(split), repeat(none)), np.int32, length)
        strange = np.append(0, np.cumsum(text == none))
        ends = np.cumsum(counts)
        found = []
        for size, edits, items, moves, places, keys, orders in self.bands:
            # A match has at most ``edits`` words that no item holds.
            starts = np.flatnonzero(strange[size:length + size] - strange[:length] <= edits)
            for walk in range(WALKS):
                for k, key in enumerate(self.keys(text, starts, moves[walk], places[walk])):
                    low, high = (np.searchsorted(keys[walk][k], key, side) for side in ("left", "right"))
                    hit = np.flatnonzero(high > low)
                    many = (high - low)[hit]
                    item = orders[walk][k][np.repeat(low[hit] + many - np.cumsum(many), many) + np.arange(many.sum())]
                    found.append((np.repeat(starts[hit], many), items[item]))
        start, item = (np.concatenate(x) for x in zip(*found))
        start, item = np.divmod(np.unique(start * len(self.words) + item), len(self.words))
        # Verification in two steps: enough of the item's words in the window, then the exact distance.
        held = np.zeros(len(start), np.int64)
        for k in range(int(self.longest)):
            held += self.holds[item, text[start + k]] & (k < self.sizes[item] + self.edits[item])
        likely = np.flatnonzero(held >= self.sizes[item] - self.edits[item])
        start, item = start[likely], item[likely]
        owner = np.searchsorted(ends, start, "right")
        distance, words = self.distances(text, start, item, ends[owner] if len(owner) else owner)
        first = start - (ends - counts)[owner]
        order = np.lexsort((first, distance, item, owner))
        order = order[distance[order] <= self.edits[item[order]]]
        new = np.ones(len(order), bool)
        new[1:] = (owner[order[1:]] != owner[order[:-1]]) | (item[order[1:]] != item[order[:-1]])
        best = order[new]
        return list(zip(*(x[best].tolist() for x in (owner, item, first, words, distance))))

    def distances(self, text: np.ndarray, start: np.ndarray, item: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Smallest number of word edits between each item and the words from
        ``start`` on (but before ``end``), and how many words that takes."""
        best, words = np.full(len(start), 2 ** 20), np.zeros(len(start), np.int64)
        for size in np.unique(self.sizes[item]):
            own = np.flatnonzero(self.sizes[item] == size)
            steps = np.arange(size + self.edits[item[own[0]]] + 1)
            at = start[own, None] + steps[:-1]
            window = np.where(at < end[own, None], text[at], -1)
            row = np.repeat(steps[None], len(own), axis=0)
            sequence = np.stack([self.words[i] for i in item[own]])
            for k in range(size):
                new = np.empty_like(row)
                new[:, 0] = k + 1
                np.minimum(row[:, 1:] + 1, row[:, :-1] + (window != sequence[:, k, None]), out=new[:, 1:])
                row = np.minimum.accumulate(new - steps, axis=1) + steps
            best[own], words[own] = row.min(axis=1), row.argmin(axis=1)
        return best, words


def find_items(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that match ``items`` (item_id, text).

    One row per document and item found: doc_id, item_id, the passage's first
    word and length in words, its edit distance in words and its similarity,
    1 - distance / words of the item, at least ``similarity``. Case and
    punctuation don't count. Items of fewer than five words match nothing, as
    do null and empty texts. The items are an evaluation set of any size: they
    are searched in passes of bounded size.
    """
    items = items.where("text is not null and item_id is not null").select("item_id", "text")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    out = None
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).distinct().collect()

        def search(batches: Iterator[pd.DataFrame], rows: list = rows) -> Iterator[pd.DataFrame]:
            index = Index([r["item_id"] for r in rows], [r["text"] for r in rows], similarity)
            for batch in batches:
                texts, ids = batch["text"].fillna("").tolist(), batch["doc_id"].array
                for start, end in slices(texts):
                    found = pd.DataFrame(index.search(texts[start:end]), dtype="int64",
                                         columns=["owner", "item", "start_word", "words", "distance"])
                    item = found["item"].to_numpy()
                    yield pd.DataFrame({"doc_id": ids[start:end].take(found["owner"].to_numpy()), "item_id": index.ids[item],
                                        "start_word": found["start_word"], "words": found["words"], "distance": found["distance"],
                                        "similarity": 1 - found["distance"] / index.sizes[item]})

        found = docs.select("doc_id", "text").mapInPandas(search, FOUND)
        out = found if out is None else out.union(found)
    return out
