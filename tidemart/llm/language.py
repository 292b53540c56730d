"""Language identification with segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word is the sum over all its segmentations into pieces,
found by a forward pass; a text scores the sum of its words' log
probabilities. The piece probabilities are fitted by expectation maximisation,
with the same sums, on a bounded sample of labelled texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm.common import slices
from tidemart.session import staged

UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
# Longest piece, and the longest run of letters that is scored as one word;
# longer runs are scored in parts, none of them left out.
PIECE_CHARS = 6
WORD_CHARS = 48
CACHED_WORDS = 400_000
# A character is worth about this factor, which keeps the sums of long words in range.
SCALE = 16.0


def vocabulary(path: str | None = None) -> list[str]:
    """Lower-case letter pieces of a public SentencePiece model, a word's start marked by ``▁``."""
    import sentencepiece
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces
                  if len(p) <= PIECE_CHARS and (p == "▁" or LETTERS.fullmatch(p.removeprefix("▁"))))


@dataclass
class Model:
    """A trie over the pieces and, per trie node and language, the piece's probability.

    Node 0 is a dead end and node 1 the root; nodes that end no piece have
    probability 0. ``codes`` maps a code point to a letter's number: 0 is
    padding, 1 stands for all letters outside the vocabulary, as does the last
    entry for code points beyond it. The trie's branches are sorted ``keys``,
    node * number of letters + letter, and the nodes they lead ``to``: a
    fraction of a megabyte, where a table of nodes by letters takes hundreds.
    """

    languages: list[str]
    codes: np.ndarray
    letters: int
    keys: np.ndarray
    to: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def uniform(cls, languages: list[str], pieces: list[str]) -> Model:
        letters = sorted({c for p in pieces for c in p})
        codes = np.ones(ord(letters[-1]) + 2, np.int32)
        codes[0] = 0
        codes[[ord(c) for c in letters]] = np.arange(2, len(letters) + 2)
        branches: dict[tuple[int, int], int] = {}
        final = set()
        for piece in [(1,), *((c,) for c in range(2, len(letters) + 2)), *(codes[[ord(c) for c in p]].tolist() for p in pieces)]:
            node = 1
            for c in piece:
                node = branches.setdefault((node, c), len(branches) + 2)
            final.add(node)
        ordered = sorted(branches)
        width = len(letters) + 2
        start = np.zeros((len(branches) + 2, len(languages)))
        start[sorted(final)] = 1 / len(final)
        return cls(languages, codes, width, np.array([node * width + c for node, c in ordered]),
                   np.array([branches[b] for b in ordered], np.int32), start)

    def step(self, node: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """The nodes that ``letter`` leads to from ``node``, 0 where it leads nowhere."""
        key = node.astype(np.int64) * self.letters + letter
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.to[at], 0)

    def forward(self, words: list[str], keep: bool = False) -> tuple[np.ndarray, np.ndarray, list]:
        """Sums over all segmentations of every prefix, rescaled per character to
        stay in range; the words' lengths; and, if asked to ``keep`` them, the pieces met: (start, end, words, nodes)."""
        width = max(map(len, words))
        points = np.array(words, dtype=f"<U{width}").view(np.uint32).reshape(len(words), width)
        letters = np.ascontiguousarray(self.codes[np.minimum(points, len(self.codes) - 1)].T)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        alpha = np.zeros((width + 1, len(words), self.probabilities.shape[1]))
        alpha[0] = 1
        met = []
        for start in range(width):
            at = np.flatnonzero(letters[start])
            node = np.ones(len(at), np.int32)
            for end in range(start + 1, min(start + PIECE_CHARS, width) + 1):
                node = self.step(node, letters[end - 1, at])
                alive = np.flatnonzero(node)
                if not len(alive):
                    break
                at, node = at[alive], node[alive]
                alpha[end, at] += alpha[start, at] * (self.probabilities[node] * SCALE ** (end - start))
                if keep:
                    met.append((start, end, at, node))
        return alpha, lengths, met

    def score(self, whole: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        split = [_parts(w) for w in whole]
        words = [p for parts in split for p in parts]
        out = np.zeros((len(words), len(self.languages)))
        order = np.argsort(np.fromiter(map(len, words), np.int64, len(words)), kind="stable")
        for i in range(0, len(words), 4000):
            part = order[i:i + 4000]
            alpha, lengths, _ = self.forward([words[k] for k in part])
            out[part] = np.log(alpha[lengths, np.arange(len(part))]) - lengths[:, None] * np.log(SCALE)
        return np.add.reduceat(out, np.cumsum([0, *map(len, split[:-1])]), axis=0)

    def expected(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """Expected uses of each piece over all segmentations of the weighted words."""
        alpha, lengths, met = self.forward(words, keep=True)
        rows = np.arange(len(words))
        beta = np.zeros_like(alpha)
        beta[lengths, rows] = weights[:, None] / alpha[lengths, rows]
        out = np.zeros_like(self.probabilities)
        for start, end, at, node in reversed(met):
            use = self.probabilities[node] * SCALE ** (end - start) * beta[end, at]
            for k in range(out.shape[1]):
                out[:, k] += np.bincount(node, alpha[start, at, k] * use[:, k], len(out))
            beta[start, at] += use
        return out


def _parts(word: str) -> list[str]:
    """A word with its start marked; a very long run of letters comes in parts."""
    marked = "▁" + word
    return [marked[i:i + WORD_CHARS] for i in range(0, len(marked), WORD_CHARS)]


def fit(labelled: DataFrame, text: str = "text", label: str = "lang", texts_per_language: int = 400,
        rounds: int = 4, vocabulary_path: str | None = None) -> Model | None:
    """Fit piece probabilities on about ``texts_per_language`` labelled texts per language.

    The sample is chosen by a hash of the text, so reruns agree. Words are
    counted in Spark; each round sums expected piece counts in tasks, so the
    driver only ever holds one number per piece and language. Returns None
    when there is no labelled text with a letter.
    """
    known = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(
        F.col(text).alias("text"), F.col(label).alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, texts_per_language / n))])
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("label")] * 1_000_000)

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label_value, part in batch.groupby("label"):
                found = pd.Series([w for t in part["text"] for w in LETTERS.findall(t.lower())], dtype=object)
                counts = found.map(_parts).explode().value_counts()
                yield pd.DataFrame({"label": label_value, "word": counts.index, "n": counts.to_numpy()})

    counted = staged(chosen.mapInPandas(words, "label string, word string, n long")
                     .groupBy("label", "word").agg(F.sum("n").alias("n")), "language-words")
    languages = sorted(r["label"] for r in counted.select("label").distinct().collect())
    if not languages:
        return None
    model = Model.uniform(languages, vocabulary(vocabulary_path))
    final = model.probabilities > 0
    for _ in range(rounds):
        def expect(batches: Iterator[pd.DataFrame], model: Model = model) -> Iterator[pd.DataFrame]:
            sums = np.zeros_like(model.probabilities)
            for batch in batches:
                for k, language in enumerate(model.languages):
                    one = replace(model, probabilities=model.probabilities[:, k:k + 1])
                    own = batch[batch["label"] == language]
                    own = own.iloc[np.argsort(own["word"].str.len().to_numpy(), kind="stable")]
                    for i in range(0, len(own), 4000):
                        part = own.iloc[i:i + 4000]
                        sums[:, k] += one.expected(part["word"].tolist(), part["n"].to_numpy(float))[:, 0]
            node, language = np.nonzero(sums)
            yield pd.DataFrame({"node": node, "language": language, "n": sums[node, language]})

        found = counted.mapInPandas(expect, "node int, language int, n double").groupBy(
            "node", "language").agg(F.sum("n").alias("n")).toPandas()
        counts = np.where(final, 0.02, 0)
        counts[found["node"], found["language"]] += found["n"]
        model = replace(model, probabilities=counts / counts.sum(axis=0))
    return model


def identify(df: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its posterior probability, 0 to 1) to ``df``.

    Whole texts are scored. A text that is null or has no letter gets ``und``
    with score 0, as does every text when there is no model; equal scores go
    to the first language in order of name. Columns of ``df`` with those two
    names are replaced.
    """
    df = df.drop("lang_pred", "score")
    if model is None:
        return df.select("*", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    names = np.array([*model.languages, UNDETERMINED], dtype=object)

    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        cache: dict[str, int] = {}
        scores = np.zeros((0, len(model.languages)))
        for series in texts:
            column = series.fillna("").tolist()
            best, sure = np.full(len(column), len(names) - 1), np.zeros(len(column))
            for start, end in slices(column):
                split = [LETTERS.findall(t.lower()) for t in column[start:end]]
                words = [w for part in split for w in part]
                if not words:
                    continue
                if len(cache) > CACHED_WORDS:
                    cache, scores = {}, scores[:0]
                new = list(set(words).difference(cache))
                if new:
                    cache.update(zip(new, range(len(cache), len(cache) + len(new))))
                    scores = np.vstack([scores, model.score(new)])
                ids = np.fromiter(map(cache.__getitem__, words), np.int64, len(words))
                counts = np.fromiter(map(len, split), np.int64, len(split))
                some = np.flatnonzero(counts)
                total = np.add.reduceat(scores[ids], (np.cumsum(counts) - counts)[some], axis=0)
                odds = np.exp(total - total.max(axis=1, keepdims=True))
                best[start + some] = total.argmax(axis=1)
                sure[start + some] = (odds.max(axis=1) / odds.sum(axis=1))
            yield pd.DataFrame({"lang_pred": names[best], "score": sure})

    # Called nondeterministic so that Spark doesn't predict anew for each use of the result.
    guess: Column = F.pandas_udf(predict, "lang_pred string, score double").asNondeterministic()(F.col(text))
    return df.withColumn("_guess", guess).select(*[df[c] for c in df.columns], "_guess.lang_pred", "_guess.score")
