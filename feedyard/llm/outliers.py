"""Quality rules by robust statistics: documents whose word statistics are far from what is usual for their
language and source are rejected.

Every document is described by a vector of transformed statistics. For each language and source, the centre and
covariance of the tightest part of these vectors (minimum covariance determinant) say what is usual, so junk in
the group doesn't shift them. A document is judged by its Mahalanobis distance from there.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedyard.llm.text import read_corpus
from feedyard.session import stage

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VECTOR = ["word_length", "symbol_share", "copied_lines", "repeated_share"]
PRODUCTS = list(combinations_with_replacement(range(len(VECTOR)), 2))
TIGHT_SHARE = 0.75  # of a group's documents, those nearest to its centre, that say what is usual
STEPS = 6  # each step can only tighten the estimate; a few are enough to settle
_FIRST_BYTES = bytes(b for b in range(256) if b >> 6 != 0b10)  # of a character in UTF-8


def word_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """``COUNTS`` of one text: words (runs of characters other than ASCII white space), code points in them,
    characters of ``#*$%&|<>``, lines with a word that equal an earlier line, and words inside runs of three words
    that the text holds more than once."""
    words = text.split()
    chars = sum(map(len, words)) - len(text.translate(None, _FIRST_BYTES))
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > 3:
        codes, _ = pd.factorize(np.array(words, object))
        pairs, _ = pd.factorize(codes[:-1] * len(words) + codes[1:])
        runs, _ = pd.factorize(pairs[:-1] * len(words) + codes[2:])
        often = np.bincount(runs)[runs] > 1
        inside = np.zeros(len(words), bool)
        for shift in range(3):
            inside[shift:len(often) + shift] |= often
        repeated = int(inside.sum())
    return len(words), chars, len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated


def document_counts(docs: DataFrame, id_col: str, text_col: str, group_cols: tuple) -> DataFrame:
    """``doc_id, usual_for`` (language and source as one text) and ``COUNTS`` of every row."""

    def count(batches):
        for batch in batches:
            counts = [word_statistics(t.encode()) for t in batch.pop("text")]
            yield pd.concat([batch, pd.DataFrame(counts, columns=COUNTS, index=batch.index)], axis=1)

    group = F.to_json(F.struct(*[F.col(c) for c in group_cols]))
    rows = docs.select(F.col(id_col).cast("string").alias("doc_id"), group.alias("usual_for"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInPandas(count, "doc_id string, usual_for string, " + ", ".join(f"{c} long" for c in COUNTS)).withColumn(
        "doc_id", F.col("doc_id").cast(id_type))


def vectors() -> dict[str, Column]:
    """The transformed statistics, each in units of a difference that is too small to matter."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words) / 0.05,
        "symbol_share": F.sqrt(F.col("n_symbols") / words) / 0.05,
        "copied_lines": F.log1p("n_dup_lines") / 0.5,
        "repeated_share": F.col("n_repeat_words") / words / 0.1,
    }


def _chi_square(x: float, half: int) -> float:
    """Probability that the squares of ``2 * half`` normal values add up to ``x`` at most."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(half))


def tight_part_scale(share: float) -> float:
    """How much larger the covariance of normal vectors is than that of the ``share`` of them nearest to the centre."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_square(middle, len(VECTOR) // 2) < share else (low, middle)
    return share / _chi_square(low, len(VECTOR) // 2 + 1)


def distance(of: str = "usual") -> Column:
    """Squared Mahalanobis distance of a row's vector from the struct ``of``: a centre, and axes that make the usual
    spread one in every direction."""
    apart = [F.col(name) - F.get(f"{of}.centre", F.lit(i)) for i, name in enumerate(VECTOR)]
    along = [sum(F.get(f"{of}.axes", F.lit(i * len(VECTOR) + j)) * apart[j] for j in range(len(VECTOR)))
             for i in range(len(VECTOR))]
    return sum(a * a for a in along)


def _spread(sums: DataFrame) -> DataFrame:
    """``usual_for, usual`` from the number, sums and sums of products of the vectors in each group's tight part."""
    size, scale = len(VECTOR), tight_part_scale(TIGHT_SHARE)

    def estimate(batches):
        for batch in batches:
            out = []
            for group, n, total, products in zip(batch["usual_for"], batch["n"], batch["total"], batch["products"]):
                centre, covariance = np.asarray(total) / n, np.zeros((size, size))
                for (i, j), product in zip(PRODUCTS, products):
                    covariance[i, j] = covariance[j, i] = (product / n - centre[i] * centre[j]) * scale
                spread, directions = np.linalg.eigh(covariance)
                # Statistics that hardly vary in a group keep a spread of one: smaller differences never matter.
                axes = directions.T / np.sqrt(np.maximum(spread, 1))[:, None]
                out.append((group, {"centre": centre.tolist(), "axes": axes.ravel().tolist()}))
            yield pd.DataFrame(out, columns=["usual_for", "usual"])

    return sums.mapInPandas(estimate, "usual_for string, usual struct<centre:array<double>,axes:array<double>>")


def usual_vectors(rows: DataFrame) -> DataFrame:
    """``usual_for, usual``: centre and axes of the tight part of each group's vectors.

    The first centre is the median of each statistic. Each step then takes the documents nearest to the estimate
    and estimates again from them. Sums are kept per group and narrow range of distances, so a step reads the rows
    once, and a group of any size is a few hundred rows when its nearest part is cut off.
    """
    unit = [float(i == j) for i in range(len(VECTOR)) for j in range(len(VECTOR))]
    usual = stage(rows.groupBy("usual_for").agg(F.struct(
        F.array(*[F.percentile_approx(c, 0.5) for c in VECTOR]).alias("centre"),
        F.array(*[F.lit(x) for x in unit]).alias("axes")).alias("usual")), "usual-vectors")
    sums = [F.count("*").alias("n"), *[F.sum(c).alias(f"sum{i}") for i, c in enumerate(VECTOR)],
            *[F.sum(F.col(VECTOR[i]) * F.col(VECTOR[j])).alias(f"sum{i}_{j}") for i, j in PRODUCTS]]
    nearer = W.partitionBy("usual_for").orderBy("ring").rowsBetween(W.unboundedPreceding, -1)
    for _ in range(STEPS):
        rings = rows.join(usual, "usual_for").groupBy("usual_for", F.floor(F.log1p(distance()) * 50).alias("ring")).agg(*sums)
        tight = rings.withColumns({
            "before": F.coalesce(F.sum("n").over(nearer), F.lit(0)), "all": F.sum("n").over(W.partitionBy("usual_for")),
        }).filter(F.col("before") < TIGHT_SHARE * F.col("all")).groupBy("usual_for").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(f"sum{i}") for i in range(len(VECTOR))]).alias("total"),
            F.array(*[F.sum(f"sum{i}_{j}") for i, j in PRODUCTS]).alias("products"))
        usual = stage(_spread(tight), "usual-vectors")
    return usual


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_cols: tuple = ("lang", "source"),
                    min_words: int = 50, max_repeated: int = 50, cutoff: float = 6.0, least_docs: int = 20) -> DataFrame:
    """One row per document: ``doc_id``, its counts (see :func:`word_statistics`), ``base_failed``, ``distance``, ``kept``.

    ``base_failed`` marks texts with fewer than ``min_words`` words, or with more than ``max_repeated`` percent of them in
    repeated runs. They are rejected and say nothing about what is usual. Of the others, those more than ``cutoff``
    from the centre of their group are rejected; about one in three million normal vectors is. Groups with
    fewer than ``least_docs`` such documents don't tell what is usual: theirs are kept, with a null ``distance``.

    A null text has no words. Null languages and sources are groups of their own. Repeated rows count and are returned
    each. An empty table gives an empty result; other columns are ignored.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    counted = stage(document_counts(docs, id_col, text_col, group_cols).withColumn("base_failed", failed), "document-counts")
    rows = counted.withColumns(vectors())
    sound = rows.filter("NOT base_failed")
    known = sound.groupBy("usual_for").count().filter(F.col("count") >= least_docs).select("usual_for")
    usual = stage(usual_vectors(sound).join(known, "usual_for"), "usual-vectors")
    far = F.when(~F.col("base_failed"), F.sqrt(distance()))
    return rows.join(usual, "usual_for", "left").select("doc_id", *COUNTS, "base_failed", far.alias("distance")).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= cutoff, F.lit(True)))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its word statistics and whether the quality rules keep it."""
    return judge_documents(read_corpus(spark, folder, "documents"))
