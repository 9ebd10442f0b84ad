"""Language identification with unigram pieces, summed over all ways to cut a word into them.

Every language has a probability for each piece of one fixed, public vocabulary. A forward algorithm
adds up the probabilities of all segmentations of a word, and a text's score is the product over its
words. The piece probabilities are learned by expectation maximisation: the same sums, run forwards and
backwards, tell how often each piece is expected in the training words.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from feedyard.llm.text import chunks, held_out, read_corpus
from feedyard.session import stage

UNKNOWN = "und"
BOUNDARY = "▁"  # marks the beginning of a word in the vocabulary
LONGEST_WORD = 40  # longer runs of letters are scored as several words, so products never vanish
KNOWN_WORDS = 400_000
CHARS_AT_ONCE = 2_000_000
_LETTERS = re.compile(rf"[^\W\d_]{{1,{LONGEST_WORD}}}")


def words_of(text: str) -> list[str]:
    """Runs of letters, lower-cased. Signs that only count as numbers, like ``½`` or ``①``, are no letters."""
    runs = _LETTERS.findall(text.lower())
    if all(map(str.isalpha, runs)):
        return runs
    return [word for run in runs for word in "".join(c if c.isalpha() else " " for c in run).split()]


def piece_vocabulary(name: str = "piece_bpe_32k.model", folder: str | None = None) -> dict[str, int]:
    """Pieces of letters of a public vocabulary file in ``folder`` (default: ``TOKENIZER_DIR``), numbered
    from 1. Number 0 stands for any single character that is no piece."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    kept = sorted(p for p in pieces if p == BOUNDARY or p.removeprefix(BOUNDARY).isalpha())
    return {piece: i for i, piece in enumerate(kept, 1)}


@dataclass
class PieceModel:
    """``chances[piece, language]`` over ``pieces``; all zero-numbered characters share ``chances[0]``."""

    pieces: dict
    languages: list
    chances: np.ndarray

    def __post_init__(self):
        self.longest = max(map(len, self.pieces), default=1)

    def lattices(self, words: list[str]):
        """For the words of each length: their places in ``words``, and the arcs (start, end, pieces) of
        their segmentations, with the number of each word's piece there, or -1."""
        by_length = defaultdict(list)
        for at, word in enumerate(words):
            by_length[len(word) + 1].append(at)
        find = self.pieces.get
        for size, places in by_length.items():
            marked, arcs = [BOUNDARY + words[at] for at in places], []
            for end in range(1, size + 1):
                for start in range(max(0, end - self.longest), end):
                    missing = 0 if end - start == 1 else -1
                    found = np.array([find(w[start:end], missing) for w in marked])
                    if found.max() >= 0:
                        arcs.append((start, end, found))
            yield size, np.array(places), arcs

    def _forward(self, size: int, arcs: list, chances: np.ndarray) -> np.ndarray:
        sums = np.zeros((size + 1, len(arcs[0][2]), chances.shape[1]))
        sums[0] = 1
        for start, end, found in arcs:
            sums[end] += sums[start] * chances[found]
        return sums

    def log_chances(self, words: list[str]) -> np.ndarray:
        """Logarithm of each word's probability in each language."""
        out, chances = np.zeros((len(words), len(self.languages))), np.vstack([self.chances, np.zeros(len(self.languages))])
        for size, places, arcs in self.lattices(words):  # piece -1 is the last row: impossible
            out[places] = np.log(self._forward(size, arcs, chances)[size])
        return out

    def expected_pieces(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words that occur ``counts[word, language]`` times."""
        chances = np.vstack([self.chances, np.zeros(len(self.languages))])
        total = np.zeros_like(chances)
        for size, places, arcs in self.lattices(words):
            ahead = self._forward(size, arcs, chances)
            behind = np.zeros_like(ahead)
            behind[size] = counts[places] / ahead[size]
            for start, end, found in reversed(arcs):
                step = chances[found] * behind[end]
                np.add.at(total, found, ahead[start] * step)
                behind[start] += step
        return total[:-1]


def fit_languages(docs: DataFrame, pieces: dict, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  most_docs: int = 1000, rounds: int = 3, smoothing: float = 0.1) -> PieceModel:
    """Learn piece probabilities from documents with a language, outside the held-out fifth.

    Of each language, about ``most_docs`` documents are used: those with the smallest hashes of their ids. Words are
    counted and pieces summed on the executors; what reaches the driver is one number per piece and language.
    """
    usable = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter(
        F.col("text").isNotNull() & F.col("lang").isNotNull() & F.col("id").isNotNull() & ~held_out("id"))
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    model = PieceModel(pieces, languages, np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1)))
    if not languages:
        return model

    share = F.create_map(*[F.lit(v) for lang in languages for v in (lang, min(1.0, most_docs / sizes[lang]))])
    spot = F.shiftrightunsigned(F.xxhash64("id"), 33) / F.lit(float(2**31))

    def count(batches):
        for rows in batches:
            seen = Counter((lang, w) for lang, text in zip(rows["lang"], rows["text"]) for w in words_of(text))
            yield pd.DataFrame([(*key, n) for key, n in seen.items()], columns=["lang", "word", "n"])

    counted = usable.filter(spot < share[F.col("lang")]).select("lang", "text").mapInPandas(
        count, "lang string, word string, n long")
    words = stage(counted.groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    column = {lang: i for i, lang in enumerate(languages)}

    for _ in range(rounds):
        def expect(batches, model=model):
            total = np.zeros_like(model.chances)
            for rows in batches:
                counts = np.zeros((len(rows), len(languages)))
                counts[np.arange(len(rows)), rows["lang"].map(column)] = rows["n"]
                total += model.expected_pieces(rows["word"].tolist(), counts)
            piece, lang = np.nonzero(total)
            yield pd.DataFrame({"piece": piece, "lang": lang, "n": total[piece, lang]})

        sums = words.mapInPandas(expect, "piece int, lang int, n double").groupBy("piece", "lang").agg(
            F.sum("n").alias("n")).toPandas()
        found = np.full_like(model.chances, smoothing)
        found[sums["piece"], sums["lang"]] += sums["n"]
        model = PieceModel(pieces, languages, found / found.sum(0))
    return model


class TextScorer:
    """Log probabilities of whole texts. Each distinct word is scored once while it is remembered."""

    def __init__(self, model: PieceModel):
        self.model, self.known, self.table = model, {}, np.zeros((0, len(model.languages)))

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per text and language the logarithm of its probability, and per text its number of words."""
        words = [words_of(t) for t in texts]
        new = list(set(chain.from_iterable(words)) - self.known.keys())
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known, self.table, new = {}, self.table[:0], list(set(chain.from_iterable(words)))
        self.known.update(zip(new, range(len(self.table), len(self.table) + len(new))))
        self.table = np.vstack([self.table, self.model.log_chances(new)])
        counts = np.array([len(w) for w in words])
        rows = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())
        owner = np.repeat(np.arange(len(texts)), counts)
        sums = [np.bincount(owner, column[rows], len(texts)) for column in self.table.T]
        return np.stack(sums, axis=1) if sums else np.zeros((len(texts), 0)), counts


PREDICTION = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])


def with_language(docs: DataFrame, model: PieceModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language given the whole text.

    Texts that are null or have no letter are ``und`` with score 0, and so is every text if no language was
    learned. Ties go to the first language by name. Existing columns of those names are replaced; repeated
    rows get equal predictions.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)  # one number per piece and language

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = TextScorer(shipped.value)
        for batch in batches:
            texts, found = batch.tolist(), []
            for a, b in chunks(list(map(len, texts)), CHARS_AT_ONCE):
                sums, counts = scorer(texts[a:b])
                if not sums.shape[1]:
                    found += [(UNKNOWN, 0.0)] * (b - a)
                    continue
                best = sums.argmax(1)
                sure = 1 / np.exp(sums - sums.max(1, keepdims=True)).sum(1)
                found += [(scorer.model.languages[i], float(p)) if n else (UNKNOWN, 0.0)
                          for i, p, n in zip(best, sure, counts)]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    prediction = F.pandas_udf(predict, PREDICTION)(F.coalesce(F.col(text_col), F.lit("")))
    return docs.withColumn("_language", prediction).withColumns(
        {"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model learned from the documents whose language is given."""
    docs = read_corpus(spark, folder, "documents")
    model = fit_languages(docs, piece_vocabulary())
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
