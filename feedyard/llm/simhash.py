"""Near-duplicate documents by SimHash: 64-bit fingerprints of word shingles, linked when few bits
differ.

Fingerprints within ``d`` bits of each other are found by equality joins alone. A fingerprint is
cut into so few segments (``d // 2 + 1``) that one of them differs by at most one bit. For every bit
of every segment, the segment is indexed with that bit left out: two segments that differ in at
most one bit then agree in at least one of these variants. The whole fingerprints of each match are
compared, and a pair is reported under one variant only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.text import read_corpus
from feedyard.operators.components import component_labels
from feedyard.session import stage

HASH_SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """Fingerprint of one text as a signed 64-bit number.

    Words are runs of characters other than ASCII white space, A-Z lower-cased. A text with fewer
    words than ``shingle`` is one shingle; a text without words has fingerprint 0. A bit is set if
    more than half of the shingles' hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    first = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle, len(words)) - 1:]
    counts, hash_of = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(last), 50_000):  # a very long text is hashed piece by piece
        spans = zip(first[at:at + 50_000].tolist(), last[at:at + 50_000].tolist())
        hashes = np.array([hash_of(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(counts * 2 > len(last), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``doc_id, bits`` for every row."""

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t.encode(), shingle) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), bits(F.coalesce(F.col(text_col), F.lit(""))).alias("bits"))


def _signed(bits: int) -> int:
    return bits - 2**64 if bits >= 2**63 else bits


def close_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``a, b`` of the distinct values in column ``bits`` that differ in at most ``max_distance``
    bits, each pair once."""
    n = max_distance // 2 + 1
    cuts = [64 * i // n for i in range(n + 1)]
    masks = [_signed((1 << hi) - (1 << lo)) for lo, hi in zip(cuts, cuts[1:])]
    segment_of = [max(i for i in range(n) if cuts[i] <= bit) for bit in range(64)]
    of_bit = F.array(*[F.lit(_signed(masks[s] % 2**64 & ~(1 << bit))).cast("long") for bit, s in enumerate(segment_of)])
    variants = prints.select("bits").distinct().select("bits", F.posexplode(of_bit).alias("bit", "mask")).select(
        "bits", "bit", F.col("bits").bitwiseAND(F.col("mask")).alias("rest"))

    a, b = variants.alias("a"), variants.alias("b")
    differ = F.col("a.bits").bitwiseXOR(F.col("b.bits"))
    # The one variant that reports a pair: in the first segment with at most one differing bit,
    # the variant without that bit, or without the segment's first bit if none differs.
    place = F.lit(-1)
    for lo, mask in reversed(list(zip(cuts, masks))):
        within = differ.bitwiseAND(F.lit(mask).cast("long"))
        own = F.when(within == 0, F.lit(lo)).otherwise(F.col("a.bit"))
        here = F.array(*[F.lit(s) for s in segment_of])
        place = F.when(F.bit_count(within) <= 1, F.when(
            F.get(here, F.col("a.bit")) == F.lit(cuts.index(lo)), own)).otherwise(place)
    # Spark takes an exploded table for about as small as the one before, and would broadcast all variants.
    return a.hint("merge").join(b, (F.col("a.bit") == F.col("b.bit")) & (F.col("a.rest") == F.col("b.rest"))
                  & (F.col("a.bits") < F.col("b.bits")) & (F.bit_count(differ) <= max_distance)
                  & (F.col("a.bit") == place)).select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    max_distance: int = 4) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked, and
    ``component_id`` is the smallest id among all that a document reaches over links, itself included.
    ``fingerprint`` is written as 16 hexadecimal digits. A null text counts as empty, and texts
    without words are linked like any other equal texts. Rows without an id belong to components but
    never name them; repeated rows share one. An empty table gives an empty result; other columns are
    ignored.

    Copies collapse before the search: it works on distinct fingerprints, so thousands of equal texts
    are one entry, and near copies with few unstable bits have few.
    """
    prints = stage(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    labels = component_labels(close_fingerprints(prints, max_distance), "a", "b")
    firsts = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    grouped = stage(firsts.join(labels, F.col("bits") == F.col("node"), "left").select(
        "bits", "first_id", F.coalesce("label", "bits").alias("label")), "labelled-fingerprints")
    smallest = stage(grouped.groupBy("label").agg(F.min("first_id").alias("component_id")), "component-names")
    named = stage(grouped.join(smallest, "label").select("bits", "component_id"), "components")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document left of each component: the one with the smallest id. Rows that share
    that id all stay, and so do rows without an id."""
    found = near_duplicates(docs, id_col, **options)
    later = found.filter(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(stage(later, "near-duplicates"), id_col, "left_anti")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the component of near duplicates it belongs to."""
    return near_duplicates(read_corpus(spark, folder, "documents"))
