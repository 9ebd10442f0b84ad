"""Exact deduplication: group texts by a 128-bit content hash, keep one id of each group, and
compare the bytes inside groups so that a hash collision never merges two different texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.text import content_hash, read_corpus
from feedyard.session import stage


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Callable[[Column], Column] = F.min,
    normalise: Callable[[Column], Column] = lambda text: text,
    hash_of: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep`` picks the id that stays in a group: its smallest (the default) or largest (``F.max``).
    A null text counts as empty. Rows without an id belong to groups and count in their size, but
    stay only if nobody in the group has an id. Repeated rows count each; all rows that carry the
    kept id are ``kept``. An empty table gives an empty result; other columns are ignored.

    Only hashes, ids and counts are aggregated, before the shuffle, so a text with very many copies
    costs one row per task there. Each text then moves once, to meet its group, and those without
    a copy go no further. What is known per group is stored before it is joined, which lets adaptive
    execution split a hot group over several tasks.
    """
    text = normalise(F.coalesce(F.col(text_col), F.lit("")))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).withColumn("hash", hash_of(F.col("text")))
    groups = stage(
        rows.groupBy("hash").agg(keep("doc_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1"),
        "copy-groups")
    placed = stage(
        # The groups grow with the documents, so this join is planned as a merge join at any size.
        rows.join(groups.hint("merge"), "hash", "left").select(
            "doc_id", "hash", "first_id", "n", F.sha2("text", 256).alias("text_sha256"),
            F.when(F.col("n") > 1, F.col("text")).alias("text")),
        "copies")

    single = placed.filter("n IS NULL").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    copies = placed.filter("n > 1")
    models = stage(copies.filter(F.col("doc_id").eqNullSafe(F.col("first_id"))).groupBy("hash").agg(
        F.min("text").alias("model")), "copy-models")
    # ``other`` is null for texts equal to the group's model: all of them, unless hashes collide.
    compared = stage(copies.join(models, "hash").select(
        "doc_id", "hash", "text_sha256", F.when(F.col("text") != F.col("model"), F.col("text")).alias("other")),
        "copies-compared")
    classes = stage(
        compared.groupBy("hash", "other").agg(keep("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
        "copy-classes")
    c, k = compared.alias("c"), classes.alias("k")
    same = (F.col("c.hash") == F.col("k.hash")) & F.col("c.other").eqNullSafe(F.col("k.other"))
    grouped = c.join(k, same).select("c.doc_id", "k.keep_id", "k.group_size", "c.text_sha256")
    return single.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays of its group of equal texts (the latest id)."""
    return exact_duplicates(read_corpus(spark, folder, "documents"), keep=F.max)


DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(COALESCE(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY COALESCE(text, ''))
"""
