"""Text files as numbered lines, without moving a whole file into one task.

``spark.read.text`` gives each line, its file and the byte offset of the split that read it.
Inside one split, ``monotonically_increasing_id`` rises in file order, so
``(split start, id)`` orders a file. Dense 1-based line numbers come from a tiny per-split count
table: a split's first line number is one plus the lines of all earlier splits of its file.
Both branches of that join come from the same scan in one plan, so they agree on the ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path, line_sep: str = "\n") -> DataFrame:
    """Read text files as ``(feed_name, line_no, value)``; ``feed_name`` is the file name, or the whole path of files that
    share a name with one in another folder."""
    raw = (
        spark.read.option("lineSep", line_sep)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_name").alias("feed_name"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_id"),
            "value",
        )
    )
    splits = raw.groupBy("_path", "_split", "feed_name").agg(F.min("_id").alias("_first_id"), F.count("*").alias("_n"))
    # Window over one row per split of a file: tiny, however large the file is.
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    named = Window.partitionBy("feed_name")
    alone = F.min("_path").over(named) == F.max("_path").over(named)
    splits = splits.withColumn("feed_name", F.when(alone, F.col("feed_name")).otherwise(F.col("_path")))
    return raw.drop("feed_name").join(splits.select("_path", "_split", "_first_id", "_before", "feed_name"), ["_path", "_split"]).select(
        "feed_name",
        (F.col("_before") + F.col("_id") - F.col("_first_id") + 1).alias("line_no"),
        "value",
    )
