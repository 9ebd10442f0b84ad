"""Line rules for delimited feed files held as ``(file, line number, text)`` rows.

Every line gets exactly one class:

* ``header``  equal to the file's first line (every copy, anywhere in the file)
* ``footer``  the last remaining line of its file once headers are gone, whatever it holds
* ``blank``   no character above U+0020
* ``nokey``   the expected width but both id fields empty
* ``record``  the expected width and both ids 32-bit integers
* ``reject``  anything else

The per-file facts (first line, last non-header line) are two tiny tables with one row per file,
joined back on the file name through :func:`feedyard.operators.joins.join_facts`: they are
materialized, counted and broadcast when small, so the line table is scanned but never shuffled
and no file, however large, lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.functions.parse import FEED_DATE_FORMATS, INTEGER_TEXT, date_any
from feedyard.functions.text import first_field, is_blank, legacy_field_count, split_fields
from feedyard.operators.columns import evaluate_once
from feedyard.operators.joins import join_facts

HEADER, FOOTER, BLANK, NOKEY, RECORD, REJECT = "header", "footer", "blank", "nokey", "record", "reject"
LINE_KINDS = (HEADER, FOOTER, BLANK, REJECT, NOKEY, RECORD)

# Column names of the insurance feed, in file order, as its header line states them.
FEED_COLUMNS = [
    "IssuerId", "IssuerId2", "BusinessDate", "StateCode", "SourceName",
    "NetworkName", "NetworkURL", "custnum", "MarketCoverage", "DentalOnlyPlan",
]


def _int32_text(c):
    return c.rlike(INTEGER_TEXT) & c.try_cast("int").isNotNull()


def mark_headers(lines: DataFrame, file_col: str = "feed_name", pos_col: str = "line_no",
                 value_col: str = "value") -> DataFrame:
    """Add ``_is_header``: the line equals its file's first line (``pos_col`` = 1)."""
    heads = lines.filter(F.col(pos_col) == 1).select(F.col(file_col), F.col(value_col).alias("_header"))
    return (
        join_facts(lines, heads, file_col, "left")
        .withColumn("_is_header", F.coalesce(F.col(value_col) == F.col("_header"), F.lit(False)))
        .drop("_header")
    )


def classify_lines(lines: DataFrame, width: int = 10, sep: str = ",", file_col: str = "feed_name",
                   pos_col: str = "line_no", value_col: str = "value") -> DataFrame:
    """Add ``kind`` (one of :data:`LINE_KINDS`) and ``fields`` (the split line) to every line."""
    marked = mark_headers(lines, file_col, pos_col, value_col)
    last = (
        marked.filter(~F.col("_is_header"))
        .groupBy(file_col).agg(F.max(pos_col).alias("_footer_pos"))
    )
    id1, id2 = F.get(F.col("fields"), 0), F.get(F.col("fields"), 1)
    wide = F.size("fields") == width
    kind = (
        F.when(F.col("_is_header"), HEADER)
        .when(F.col(pos_col) == F.col("_footer_pos"), FOOTER)
        .when(is_blank(value_col), BLANK)
        .when(wide & (id1 == "") & (id2 == ""), NOKEY)
        .when(wide & _int32_text(id1) & _int32_text(id2), RECORD)
        .otherwise(REJECT)
    )
    joined = evaluate_once(join_facts(marked, last, file_col, "left"), fields=split_fields(value_col, sep))
    return evaluate_once(joined, kind=kind).drop("_is_header", "_footer_pos")


def strip_headers(lines: DataFrame, **cols) -> DataFrame:
    """Every line whose text differs from its file's first line."""
    return mark_headers(lines, **cols).filter(~F.col("_is_header")).drop("_is_header")


def strip_header_footer_blank(classified: DataFrame) -> DataFrame:
    """Lines left after removing headers, then the last remaining line, then blank lines."""
    return classified.filter(F.col("kind").isin(REJECT, NOKEY, RECORD))


def strip_marker(lines: DataFrame, marker: str = "count", value_col: str = "value", **cols) -> DataFrame:
    """Remove header copies, every line containing ``marker`` (case-sensitive) and blank lines."""
    kept = strip_headers(lines, value_col=value_col, **cols)
    return kept.filter(~F.col(value_col).contains(marker) & ~is_blank(value_col))


def feed_records(classified: DataFrame, file_col: str = "feed_name", pos_col: str = "line_no") -> DataFrame:
    """Typed records of ``record`` lines: two int ids, the business date, eight texts as written."""
    f = F.col("fields")
    cols = [
        F.get(f, 0).try_cast("int").alias("IssuerId"),
        F.get(f, 1).try_cast("int").alias("IssuerId2"),
        date_any(F.get(f, 2), FEED_DATE_FORMATS).alias("BusinessDate"),
    ] + [F.get(f, i).alias(name) for i, name in enumerate(FEED_COLUMNS) if i >= 3]
    return classified.filter(F.col("kind") == RECORD).select(file_col, pos_col, *cols)


def rejects(classified: DataFrame, value_col: str = "value", sep: str = ",") -> DataFrame:
    """Reject lines with their field count and first field."""
    return classified.filter(F.col("kind") == REJECT).select(
        "feed_name", "line_no", value_col,
        F.size("fields").cast("int").alias("field_count"),
        first_field(value_col, sep).alias("first_field"),
    )


def cleanse_audit(classified: DataFrame, file_col: str = "feed_name") -> DataFrame:
    """Per file: all lines, lines of each class, and removed = all but clean records."""
    counts = [F.count_if(F.col("kind") == k).alias(f"{'clean' if k == RECORD else k}_lines") for k in LINE_KINDS]
    return (
        classified.groupBy(file_col)
        .agg(F.count("*").alias("input_lines"), *counts)
        .withColumn("removed_lines", F.col("input_lines") - F.col("clean_lines"))
    )


def field_count_profile(lines: DataFrame, sep: str = ",", file_col: str = "feed_name",
                        value_col: str = "value") -> DataFrame:
    """Lines per file by field count, keeping and dropping empty trailing fields."""
    return (
        lines.select(file_col,
                     F.size(split_fields(value_col, sep)).cast("int").alias("field_count"),
                     legacy_field_count(value_col, sep).cast("int").alias("legacy_field_count"))
        .groupBy(file_col, "field_count", "legacy_field_count").agg(F.count("*").alias("lines"))
    )


FOOTER_TEXT = r"^footer count is ([0-9]+)$"


def footer_reconcile(lines: DataFrame, file_col: str = "feed_name", pos_col: str = "line_no",
                     value_col: str = "value") -> DataFrame:
    """Per file: the count a ``footer count is N`` last line states, the lines between the first
    line and the footer (or after the first line when there is no footer), and whether they agree."""
    per_file = lines.groupBy(file_col).agg(
        F.max_by(value_col, pos_col).alias("_last"),
        F.min(pos_col).alias("_first_pos"), F.max(pos_col).alias("_last_pos"), F.count("*").alias("_n"),
    )
    has_footer = F.col("_last").rlike(FOOTER_TEXT)
    stated = F.when(has_footer, F.regexp_extract("_last", FOOTER_TEXT, 1).try_cast("bigint"))
    data_lines = (
        F.when(~has_footer, F.col("_n") - 1)
        .when(F.col("_last_pos") > F.col("_first_pos"), F.col("_n") - 2)
        .otherwise(F.lit(0))
    )
    return per_file.select(
        file_col, stated.alias("stated_count"), data_lines.cast("bigint").alias("data_lines"),
    ).withColumn("matches", F.col("stated_count") == F.col("data_lines"))


# Why a line was rejected, in the order the rules are checked.
WRONG_WIDTH, BAD_ID = "wrong_width", "bad_id"


def reject_reasons(classified: DataFrame, width: int = 10, file_col: str = "feed_name") -> DataFrame:
    """Rejected lines per file by reason: the wrong number of fields, or ids that are not both
    32-bit integers (one empty id included)."""
    reason = F.when(F.size("fields") != width, WRONG_WIDTH).otherwise(BAD_ID)
    return (
        classified.filter(F.col("kind") == REJECT)
        .groupBy(file_col, reason.alias("reason")).agg(F.count("*").alias("lines"))
    )
