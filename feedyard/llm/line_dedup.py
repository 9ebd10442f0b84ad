"""Line deduplication: lines that many documents share (headers, footers, licence notes) are
dropped everywhere, and each document is put together again from its other lines, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.text import ASCII_SPACE, ascii_lower, content_hash, read_corpus
from feedyard.operators.columns import evaluate_once
from feedyard.session import stage


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_docs: int = 10, min_length: int = 1) -> DataFrame:
    """One row per document: ``doc_id, n_lines, n_dropped, text`` with the common lines dropped.

    Lines are compared without white space at their ends and with A-Z lower-cased; keys of
    ``min_length`` characters or more that occur in at least ``min_docs`` documents (rows) are
    dropped. A null or empty text is one empty line. Repeated rows count as documents of their own
    and all get the same result; rows without an id are handled like others. An empty table
    gives an empty result; other columns are ignored.

    A line counts once per document before anything is shuffled, and the counts combine on the map
    side. Only hashes and positions of lines travel; every text moves once, to meet the
    positions of its dropped lines.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    lines = F.split("text", "\n", -1)
    keys = F.transform(lines, lambda line: ascii_lower(F.trim(line, F.lit(ASCII_SPACE))))
    long_enough = F.length("key") >= min_length

    # Stored before it is joined, so that a line found in very many documents can be split.
    common = stage((
        rows.select(F.explode(F.array_distinct(keys)).alias("key")).filter(long_enough)
        .groupBy(content_hash(F.col("key")).alias("hash")).agg(F.count("*").alias("n_docs"))
        .filter(F.col("n_docs") >= min_docs).select("hash")), "common-lines")
    # A document is known by its id and its text's hash, so repeated ids don't mix their lines.
    drops = (
        rows.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(keys).alias("pos", "key"))
        .filter(long_enough).select("doc_id", "version", "pos", content_hash(F.col("key")).alias("hash"))
        .join(common, "hash")
        .groupBy("doc_id", "version").agg(F.collect_set("pos").alias("dropped")))
    d, r = drops.alias("d"), rows.withColumn("version", F.xxhash64("text")).alias("r")
    same = F.col("r.doc_id").eqNullSafe(F.col("d.doc_id")) & (F.col("r.version") == F.col("d.version"))
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1
    # Texts that lose lines are split once; the positions left then pick their lines.
    met = evaluate_once(r.join(d, same, "left"), lines=F.when(F.col("dropped").isNotNull(), lines))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    kept = F.array_join(F.transform(left, lambda at: F.get("lines", at)), "\n")
    return met.select(
        "r.doc_id", n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text"))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many lines it has and loses, and the hash of the text that stays."""
    return drop_common_lines(read_corpus(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


COMMON_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, pos, all_lines[pos] AS line,
         translate(trim(all_lines[pos], E' \t\n\x0b\x0c\r'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                   'abcdefghijklmnopqrstuvwxyz') AS key
  FROM (SELECT doc_id, string_split(COALESCE(text, ''), chr(10)) AS all_lines,
               unnest(range(1, len(string_split(COALESCE(text, ''), chr(10))) + 1)) AS pos FROM documents)),
common AS (SELECT key FROM lines WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (common.key IS NOT NULL) AS n_dropped,
       sha256(COALESCE(string_agg(line, chr(10) ORDER BY pos) FILTER (common.key IS NULL), '')) AS kept_sha256
FROM lines LEFT JOIN common USING (key) GROUP BY doc_id
"""
