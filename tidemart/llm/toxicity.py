"""Toxic texts by a support vector machine over a subsequence string kernel.

Two words are alike if they share sequences of three letters, also with other
letters between them, so ``idxiot`` and ``i-d-i-o-t`` stay close to the insult.
Nyström landmarks, words that tell toxic from clean texts, turn the kernel into a
few features; a linear machine over them is trained on the sentences of labelled
texts, and a text is judged by what its sentences score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.common import slices
from tidemart.session import staged

# Three letters count if they lie within so many; each letter between them takes its share of the weight.
SPAN = 6
DECAY = 0.7
LETTERS = 92
WORD_CHARS = 32
SENTENCE_WORDS = 24
MARGIN = 0.5
# Words of a lower cosine count as not alike.
LEAST = 0.5
TEXTS_PER_LABEL = 1500
SENTENCES_PER_LABEL = 20_000
LANDMARKS = 96
CACHED_WORDS = 800_000
BLOCK_WORDS = 1000
# Single letters with spaces between them are one word.
SPACED = re.compile(r"(?<!\S)(?:[^\W\d_]\s+){3,}[^\W\d_](?!\S)")
NOT_LETTERS = re.compile(r"[\W\d_]+")
PAIRS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]


def tokens(text: str) -> list[str]:
    """What white space parts, lower-cased."""
    return SPACED.sub(lambda m: "".join(m[0].split()), text.lower()).split()


def _norms(sequences: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Per word the length of its vector of weights; the weights of equal sequences add up."""
    order = np.argsort(sequences, axis=1)
    ordered = np.take_along_axis(sequences, order, 1)
    new = np.ones(ordered.shape, bool)
    new[:, 1:] = ordered[:, 1:] != ordered[:, :-1]
    sums = np.add.reduceat(np.take_along_axis(weight, order, 1).ravel(), np.flatnonzero(new)).astype(float)
    return np.maximum(np.sqrt(np.bincount(np.nonzero(new)[0], sums ** 2, len(sequences))), 1e-9)


@dataclass
class Kernel:
    """Landmark words as sums over their letter sequences. ``index`` numbers the sequences from 1, 0 being all others;
    those of number i have the ``landmarks`` and ``weights`` from ``start[i]`` to ``start[i + 1]``, ``highest`` has each sequence's highest weight."""

    size: int
    codes: np.ndarray
    letters: int
    index: np.ndarray
    start: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(cls, landmarks: list[str]) -> Kernel:
        found = pd.Series([c for word in landmarks for c in word], dtype=object).value_counts()
        known = sorted(found.index, key=lambda c: (-found[c], c))[:LETTERS]
        # 0 is no letter, 1 and 2 are a word's ends, 3 any other letter.
        codes = np.full(max(map(ord, known), default=0) + 2, 3, np.int32)
        codes[[ord(c) for c in known]] = np.arange(4, len(known) + 4)
        none = np.zeros(0, np.int32)
        kernel = cls(len(landmarks), codes, len(known) + 4, none, none, none, none, none)
        sequences, weight = kernel.sequences(landmarks)
        keys = np.unique(sequences[weight > 0])
        kernel.index = np.zeros(kernel.letters ** 3, np.int32)
        kernel.index[keys] = np.arange(1, len(keys) + 1)
        table = np.zeros((len(keys) + 1, len(landmarks)))
        np.add.at(table, (kernel.index[sequences], np.arange(len(landmarks))[:, None]), weight / _norms(sequences, weight)[:, None])
        table[0] = 0
        number, kernel.landmarks = np.nonzero(table)
        kernel.start, kernel.weights = np.searchsorted(number, np.arange(len(table) + 1)), table[number, kernel.landmarks]
        kernel.highest = table.max(axis=1).astype(np.float32)[kernel.index]
        return kernel

    def sequences(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per word its sequences and their weights; one that occurs twice comes twice."""
        width = max(map(len, words)) + 2
        points = np.array(words, dtype=f"<U{width - 2}").view(np.uint32).reshape(len(words), width - 2)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.zeros((len(words), width + SPAN), np.int32)
        letters[:, 1:width - 1] = np.where(np.arange(width - 2) < lengths[:, None], self.codes[np.minimum(points, len(self.codes) - 1)], 0)
        letters[:, 0] = 1
        letters[np.arange(len(words)), lengths + 1] = 2
        found, weight = [], []
        for a, b in PAIRS:
            some = slice(0, max(0, width - b))
            last = letters[:, b:width]
            found.append(np.where(last > 0, (letters[:, some] * self.letters + letters[:, a:width - b + a]) * self.letters + last, 0))
            weight.append(np.where(last > 0, np.float32(DECAY ** (b - 2)), np.float32(0)))
        return np.concatenate(found, 1), np.concatenate(weight, 1)

    def __call__(self, words: list[str]) -> np.ndarray:
        """The kernel of each word with each landmark: the fourth power of the cosine between their weights."""
        out = np.zeros((len(words), self.size), np.float32)
        order = np.argsort(np.fromiter(map(len, words), np.int64, len(words)), kind="stable")
        for begin in range(0, len(words), BLOCK_WORDS):
            part = order[begin:begin + BLOCK_WORDS]
            sequences, weight = self.sequences([words[k] for k in part])
            # No landmark shares more than the highest weights; most words end here.
            most = np.einsum("ij,ij->i", weight, self.highest[sequences])
            near = np.flatnonzero(most >= LEAST * np.sqrt(np.einsum("ij,ij->i", weight, weight)) * (1 - 1e-5))
            if not len(near):
                continue
            part, sequences, weight = part[near], sequences[near], weight[near]
            at = self.index[sequences]
            met = np.flatnonzero(at)
            number = at.ravel()[met]
            first, count = self.start[number], self.start[number + 1] - self.start[number]
            # Every landmark that has the sequence gets its product of weights.
            entry = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
            cell = np.repeat(met // at.shape[1] * self.size, count) + self.landmarks[entry]
            shared = np.bincount(cell, np.repeat(weight.ravel()[met], count) * self.weights[entry], len(part) * self.size)
            cosine = shared.reshape(-1, self.size) / _norms(sequences, weight)[:, None]
            out[part] = np.where(cosine >= LEAST, np.square(np.square(cosine)), 0)
        return out


class Sentences:
    """Sums of word features over the sentences of texts; each distinct token is worked out once."""

    def __init__(self, kernel: Kernel, project: np.ndarray):
        self.kernel, self.project = kernel, project
        self.clear()

    def clear(self) -> None:
        self.ids: dict[str, int] = {}
        self.features = np.zeros((0, self.project.shape[1]), np.float32)
        self.ends = np.zeros(0, bool)

    def learn(self, new: list[str]) -> None:
        words = [t if t.isalpha() else NOT_LETTERS.sub("", t) for t in new]
        parts = [[w[i:i + WORD_CHARS] for i in range(0, max(1, len(w)), WORD_CHARS)] for w in words]
        distinct = {p: i for i, p in enumerate(dict.fromkeys(p for ps in parts for p in ps))}
        values = self.kernel(list(distinct)) @ self.project
        at = np.fromiter((distinct[p] for ps in parts for p in ps), np.int64)
        sums = np.add.reduceat(values[at], np.cumsum([0, *map(len, parts[:-1])]), axis=0)
        self.ids.update(zip(new, range(len(self.ids), len(self.ids) + len(new))))
        self.features = np.vstack([self.features, sums.astype(np.float32)])
        self.ends = np.r_[self.ends, [t[-1] in ".!?" for t in new]]

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Features of all sentences and the text each belongs to. A sentence has up to ``SENTENCE_WORDS`` words."""
        split = [tokens(t) for t in texts]
        words = [w for part in split for w in part]
        if not words:
            return np.zeros((0, self.project.shape[1]), np.float32), np.zeros(0, np.int64)
        if len(self.ids) > CACHED_WORDS:
            self.clear()
        new = list(dict.fromkeys(w for w in words if w not in self.ids))
        if new:
            self.learn(new)
        ids = np.fromiter(map(self.ids.__getitem__, words), np.int64, len(words))
        owner = np.repeat(np.arange(len(texts)), [len(part) for part in split])
        start = np.r_[True, self.ends[ids[:-1]] | (owner[1:] != owner[:-1])]
        place = np.arange(len(ids)) - np.flatnonzero(start)[np.cumsum(start) - 1]
        first = np.flatnonzero(place % SENTENCE_WORDS == 0)
        return np.add.reduceat(self.features[ids], first, axis=0), owner[first]


@dataclass
class Model:
    """``weights`` per landmark and ``bias`` score a sentence; ``link`` turns a text's measures into a probability."""

    kernel: Kernel
    weights: np.ndarray
    bias: float
    link: np.ndarray | None = None

    def measures(self, sentences: Sentences, texts: list[str]) -> np.ndarray:
        """Per text: the logarithms of the number of its sentences and of the sum by which they pass the margin."""
        scores, owner = sentences(texts)
        passed = np.maximum(0, scores[:, 0] + self.bias + MARGIN)
        return np.log1p(np.stack([np.bincount(owner, minlength=len(texts)), np.bincount(owner, passed, len(texts))], 1))

    def probability(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(measures @ self.link[:-1] + self.link[-1], -30, 30)))


def _machine(features: np.ndarray, toxic: np.ndarray, use: np.ndarray, cost: float = 0.1) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps; both classes weigh the same."""
    x = np.hstack([features, np.ones((len(features), 1), features.dtype)]).astype(float)
    sign = np.where(toxic, 1.0, -1.0)
    share = np.where(toxic, 0.5 / max(1, (toxic & use).sum()), 0.5 / max(1, (~toxic & use).sum())) * len(x) * use
    w = np.zeros(x.shape[1])
    for _ in range(20):
        short = 1 - sign * (x @ w)
        on = (short > 0) & use
        slope = w - 2 * cost * (x[on].T @ (share[on] * short[on] * sign[on]))
        step = np.linalg.solve(np.eye(len(w)) + 2 * cost * (x[on].T * share[on]) @ x[on], slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.01 * np.eye(len(w)), x.T @ (p - y) + 0.01 * w)
    return w


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", texts_per_label: int = TEXTS_PER_LABEL,
        sentences_per_label: int = SENTENCES_PER_LABEL, landmarks: int = LANDMARKS, rounds: int = 3) -> Model | None:
    """Train on about ``texts_per_label`` texts of either label (1 toxic, 0 clean), chosen by a hash of ``key``.

    The driver gets at most the landmarks, about ``sentences_per_label`` sentences' features of either label and
    two numbers per chosen text. Not every sentence of a toxic text is toxic: after each round those
    that score as clean leave the training, but for each text's highest. Other labels and nulls are
    ignored; of several labels of one key the highest holds. None if either label has no text with a word.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.max(label).cast("int").alias("label"))
    known = known.join(docs.select(F.col(key).alias("_key")), "_key", "left_semi")
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    share = lambda bound, n: F.when(F.col("label") == 1, min(1.0, bound / max(1, n[1]))).otherwise(min(1.0, bound / max(1, n[0])))
    within = lambda hashed, part: F.pmod(hashed, F.lit(10 ** 6)) < part * 10 ** 6
    # At most about twice texts_per_label rows of two numbers.
    sample = F.broadcast(known.where(within(F.xxhash64("_key"), share(texts_per_label, sizes))))
    chosen = staged(docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).where("text is not null").join(sample, "_key"), "labelled")

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for value, body in zip(batch["label"], batch["text"]):
                split = tokens(body)
                found = {w[:WORD_CHARS] for w in (NOT_LETTERS.sub("", t) for t in set(split)) if len(w) > 1}
                yield pd.DataFrame({"word": ["", *found], "label": value, "n": [len(split), *[1] * len(found)]})

    counted = staged(chosen.mapInPandas(words, "word string, label int, n long").groupBy("word").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"), F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean")), "words")
    total = counted.where("word = ''").first()
    if total is None or not total.toxic or not total.clean:
        return None
    texts = {r["label"]: r["count"] for r in chosen.groupBy("label").count().collect()}
    lead = (F.col("toxic") / texts[1] - F.col("clean") / texts[0]) / F.sqrt(F.col("toxic") + F.col("clean") + 3)
    ranked = counted.where("word <> ''").withColumn("lead", lead)
    # Landmarks lead by more than chance would have it: three standard deviations.
    chance = 3 * ((1 / texts[1] + 1 / texts[0]) / (texts[1] + texts[0])) ** 0.5
    ends = [ranked.where(F.col("lead") > chance).orderBy(F.desc("lead"), "word").limit(landmarks).collect(), ranked.orderBy("lead", "word").limit(landmarks // 12).collect()]
    picked = list(dict.fromkeys(r.word for part in ends for r in part))
    if not picked:
        return None
    kernel = Kernel.of(picked)
    values, vectors = np.linalg.eigh(kernel(picked).astype(float))
    some = values > 1e-6 * values.max()
    nystrom = vectors[:, some] / np.sqrt(values[some])
    # A sentence has eight words or more, as a rule.
    part = {k: min(1.0, sentences_per_label * 8 / n) for k, n in ((1, total.toxic), (0, total.clean))}

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sentences = Sentences(kernel, nystrom)
        for batch in batches:
            for start, end in slices(batch["text"].tolist()):
                rows = batch.iloc[start:end]
                x, owner = sentences(rows["text"].tolist())
                value = rows["label"].to_numpy()[owner]
                # Chosen by the text's key and the sentence's place in the batch.
                lot = pd.util.hash_array(pd.util.hash_array(rows["_key"].to_numpy())[owner] + np.arange(len(x)).astype(np.uint64))
                kept = lot % 10 ** 6 < np.where(value == 1, part[1], part[0]) * 10 ** 6
                yield pd.DataFrame({"text": rows["_key"].astype(str).to_numpy()[owner[kept]], "label": value[kept], "x": list(x[kept])})

    rows = chosen.mapInPandas(features, "text string, label int, x array<float>").toPandas()
    x, toxic, owner = np.array(rows["x"].tolist(), np.float32), rows["label"].to_numpy() == 1, pd.factorize(rows["text"])[0]
    use = np.ones(len(x), bool)
    for _ in range(rounds):
        w = _machine(x, toxic, use)
        scores = x @ w[:-1] + w[-1]
        best = np.full(owner.max() + 1, -np.inf)
        np.maximum.at(best, owner, scores)
        use = ~toxic | (scores > 0) | (scores == best[owner])
    model = Model(kernel, (nystrom @ w[:-1])[:, None].astype(np.float32), float(w[-1]))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sentences = Sentences(model.kernel, model.weights)
        for batch in batches:
            for start, end in slices(batch["text"].tolist()):
                found = model.measures(sentences, batch["text"].tolist()[start:end])
                yield pd.DataFrame({"label": batch["label"].iloc[start:end], "n": found[:, 0], "passed": found[:, 1]})

    found = chosen.mapInPandas(measure, "label int, n double, passed double").toPandas()
    model.link = _logistic(found[["n", "passed"]].to_numpy(), found["label"].to_numpy())
    return model


def judge(df: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """Add ``score`` (the probability that the text is toxic) and ``predicted`` (1 from 0.5 on, else 0).

    Texts are read whole. A null or empty text, or one without words, has the score
    of a text without any toxic sentence; without a model all scores are 0.
    Columns of ``df`` with those two names are replaced.
    """
    df = df.drop("score", "predicted")
    if model is None:
        return df.select("*", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))

    def work(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sentences = Sentences(model.kernel, model.weights)
        for batch in batches:
            texts = batch.fillna("").tolist()
            scores = np.full(len(texts), model.probability(np.zeros((1, 2)))[0])
            for start, end in slices(texts):
                scores[start:end] = model.probability(model.measures(sentences, texts[start:end]))
            yield pd.Series(scores)

    # Called nondeterministic so that Spark doesn't repeat the work for each use of the score.
    score = F.pandas_udf(work, "double").asNondeterministic()
    return df.withColumn("score", score(F.col(text))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
