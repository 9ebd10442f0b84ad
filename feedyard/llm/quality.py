"""Quality classifier: gradient-boosted trees over histograms of document statistics.

Each tree is a full binary tree of fixed depth stored in two flat arrays (the statistic and the bin to
compare at every inner node) and one of leaf values, so numpy walks all documents down a tree at once.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from feedyard.llm.text import fewest_hashes, held_out, read_corpus

STATISTICS = ("length", "words", "word_length", "distinct_words", "commonest_word", "repeated_next", "short_words",
              "upper_case", "digits", "stops", "symbols", "not_ascii", "lines", "distinct_lines", "longest_word")
_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123))
_UPPER, _DIGITS, _STOPS = bytes(range(65, 91)), b"0123456789", b".,;:?'\"-()"
_SYMBOLS = bytes(c for c in range(33, 127) if c not in _LETTERS + _DIGITS + _STOPS)
_NOT_ASCII = bytes(range(128, 256))


def statistics(text: bytes) -> list[float]:
    """The numbers in ``STATISTICS`` for one whole text."""
    words, lines = text.split(), text.split(b"\n")
    size, n = max(1, len(text)), max(1, len(words))
    share = lambda kind: (len(text) - len(text.translate(None, kind))) / size
    counts = Counter(words)
    lengths = [len(w) for w in words] or [0]
    return [
        np.log1p(len(text)), np.log1p(len(words)), sum(lengths) / n, len(counts) / n,
        max(counts.values(), default=0) / n, sum(map(bytes.__eq__, words, words[1:])) / n,
        sum(map((3).__gt__, lengths)) / n, share(_UPPER), share(_DIGITS), share(_STOPS), share(_SYMBOLS),
        share(_NOT_ASCII), len(lines) / n, len(set(lines)) / len(lines), max(lengths)]


@dataclass
class BoostedTrees:
    """Boosted trees for a 0/1 label. Without rows of both labels the score is their constant share."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    rate: float = 0.15
    least_weight: float = 2.0
    base: float = 0.0
    edges: list = field(default_factory=list)
    nodes: list = field(default_factory=list)

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="left") for j, e in enumerate(self.edges)], axis=1)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        share = (y.sum() + 0.5) / (len(y) + 1)
        self.base = float(np.log(share / (1 - share)))
        if len(set(y.tolist())) < 2:
            return self
        cuts = np.linspace(0, 1, self.bins + 1)[1:-1]
        self.edges = [np.unique(np.quantile(x[:, j], cuts)) for j in range(x.shape[1])]
        binned, raw = self._binned(x), np.full(len(y), self.base)
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-raw))
            tree = self._tree(binned, p - y, p * (1 - p))
            self.nodes.append(tree)
            raw += self._leaves(tree, binned)
        return self

    def _tree(self, binned: np.ndarray, slope: np.ndarray, weight: np.ndarray):
        """One tree, a level at a time: for all nodes of a level, sum slopes and weights by bin."""
        inner, width = 2**self.depth - 1, binned.shape[1]
        column, limit = np.zeros(inner, np.int64), np.full(inner, self.bins)  # default: all rows go left
        at = np.zeros(len(binned), np.int64)
        for level in range(self.depth):
            n, first = 2**level, 2**level - 1
            best = np.full(n, 1e-6)
            for j in range(width):
                spot = (at - first) * self.bins + binned[:, j]
                g, h = (np.bincount(spot, v, n * self.bins).reshape(n, -1).cumsum(1) for v in (slope, weight))
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + 1) + rest_g**2 / (rest_h + 1) - g[:, -1:]**2 / (h[:, -1:] + 1)
                gain[(h < self.least_weight) | (rest_h < self.least_weight)] = 0
                top = gain.argmax(1)
                better = gain[np.arange(n), top] > best
                best = np.where(better, gain[np.arange(n), top], best)
                column[first:first + n][better], limit[first:first + n][better] = j, top[better]
            at = 2 * at + 1 + (binned[np.arange(len(at)), column[at]] > limit[at])
        g, h = (np.bincount(at - inner, v, inner + 1) for v in (slope, weight))
        return column, limit, -self.rate * g / (h + 1)

    def _leaves(self, tree, binned: np.ndarray) -> np.ndarray:
        column, limit, value = tree
        at, rows = np.zeros(len(binned), np.int64), np.arange(len(binned))
        for _ in range(self.depth):
            at = 2 * at + 1 + (binned[rows, column[at]] > limit[at])
        return value[at - len(column)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        raw = np.full(len(x), self.base)
        if self.nodes:
            binned = self._binned(x)
            raw += sum(self._leaves(tree, binned) for tree in self.nodes)
        return 1 / (1 + np.exp(-raw))


@F.pandas_udf(ArrayType(DoubleType()))
def text_statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([statistics(t.encode()) for t in texts])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", most_rows: int = 20_000) -> BoostedTrees:
    """Learn ``label_col`` from labelled documents outside the held-out fifth.

    ``most_rows`` bounds what is learned from: the labels whose ids have the smallest hashes. Only their
    statistics, a few numbers each, reach the driver. Labels or ids that are null are left out.
    """
    usable = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")).filter(
        F.col("_id").isNotNull() & F.col("_label").isNotNull() & ~held_out("_id"))
    chosen = fewest_hashes(usable, "_id", most_rows)  # small enough to broadcast, by its limit
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    rows = texts.join(F.broadcast(chosen), "_id").select(text_statistics("_text").alias("x"), "_label", "_id").toPandas()
    rows = rows.sort_values(["_id", "_label"], kind="stable")
    x = np.array(rows["x"].tolist(), dtype=float).reshape(-1, len(STATISTICS))
    return BoostedTrees().fit(x, rows["_label"].to_numpy(dtype=float))


def with_quality(docs: DataFrame, model: BoostedTrees, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a quality score from 0 to 1 for every whole text, null and empty ones included. A
    column of that name is replaced; repeated rows get equal scores."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t.encode()) for t in texts]).reshape(-1, len(STATISTICS))))

    return docs.withColumn(score_col, score(F.coalesce(F.col(text_col), F.lit(""))))


THRESHOLD = 0.3


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for every document, by a model learned from the labelled ones."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_corpus(spark, folder, "labels"))
    return with_quality(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
