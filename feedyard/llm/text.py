"""Column expressions and numpy helpers that several corpus jobs share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.sources.tables import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ASCII_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
HASH_STEP = 0x9E3779B97F4A7C15  # 2**64 divided by the golden ratio: odd, with well-mixed bits


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``, in the splits Spark gives it."""
    return spark.read.parquet(table_path(folder, name))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def content_hash(text: Column) -> Column:
    """128-bit hash of a text's UTF-8 bytes."""
    return F.unhex(F.md5(text))


def held_out(doc_id: str, folds: int = 5) -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == 0


def fewest_hashes(frame: DataFrame, column: str, rows: int) -> DataFrame:
    """``rows`` rows at most: those whose ``column`` has the smallest hashes, the same each run."""
    return frame.orderBy(F.xxhash64(F.col(column)), column).limit(rows)


def chunks(lengths: list[int], most: int):
    """Cut a batch into consecutive slices of about ``most`` in total length (one text at least), so that
    memory per task is bounded whatever the batch holds. Yields (start, end)."""
    start = size = 0
    for at, length in enumerate(lengths):
        if size and size + length > most:
            yield start, at
            start, size = at, 0
        size += length
    if start < len(lengths):
        yield start, len(lengths)


def run_hashes(values: np.ndarray, q: int) -> np.ndarray:
    """64-bit hash of every run of ``q`` values, built from runs of half the length."""
    if len(values) < q:
        return np.zeros(0, np.uint64)
    grown, have, power = values.astype(np.uint64) + np.uint64(1), 1, HASH_STEP
    out, done = None, 0
    while True:
        if q & have:
            if out is None:
                out = grown
            else:  # put the runs of ``have`` values behind those already hashed
                n = len(values) - done - have + 1
                out = out[:n] * np.uint64(power) + grown[done:done + n]
            done += have
        if done == q:
            return (out ^ (out >> np.uint64(29))) * np.uint64(HASH_STEP)
        grown = grown[:-have] * np.uint64(power) + grown[have:]
        power, have = power * power % 2**64, 2 * have
