"""Parsing of streamed messages and lines; the same functions serve batch frames.

All are native expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.labels import join_fields
from feedyard.functions.parse import (
    decimal_text, integer_text, number_text, signed_number, utc_timestamp,
)
from feedyard.functions.text import split_fields, split_legacy, tokens

# Field order of a transaction message: category comes before product.
TXN_FIELDS = ["txnid", "txndate", "custid", "amount", "category", "product", "city", "state", "paytype"]
MARK_FIELDS = ["Studid", "StudName", "Mark1", "Mark2", "Mark3"]
MOVIE_FIELDS = ["movieid", "title", "year", "rating", "duration"]
CUSTOMER_FIELDS = ["custid", "fname", "lname", "age", "prof"]
STORE_CELLS = ["txndate", "txncustid", "amount", "category", "product", "city", "state", "paymenttype"]


def decoded(messages: DataFrame) -> DataFrame:
    """Broker messages with ``value`` decoded as UTF-8 text."""
    return messages.withColumn("value", F.col("value").cast("string"))


def txn_fields(messages: DataFrame) -> DataFrame:
    """Transaction messages with exactly nine fields once empty trailing fields are dropped."""
    f = split_legacy(F.col("value").cast("string"))
    return (
        messages.select("*", f.alias("_f")).filter(F.size("_f") == len(TXN_FIELDS))
        .select("*", *[F.get(F.col("_f"), i).alias(f"f_{n}") for i, n in enumerate(TXN_FIELDS)])
        .drop("_f")
    )


def typed_txns(messages: DataFrame) -> DataFrame:
    """Transactions keyed by an integer txnid, with UTC event time and a two-place amount."""
    t = txn_fields(messages)
    return t.select(
        "partition", "offset", "timestamp",
        integer_text("f_txnid", "bigint").alias("txnid"),
        utc_timestamp("f_txndate").alias("event_time"),
        F.col("f_custid").alias("custid"),
        decimal_text("f_amount", 12, 2).alias("amount"),
        *[F.col(f"f_{n}").alias(n) for n in ("category", "product", "city", "state", "paytype")],
    ).filter(F.col("txnid").isNotNull())


def txn_rows_for_database(messages: DataFrame) -> DataFrame:
    """Transactions in the database layout: integer ids, float amount, other fields as text."""
    t = txn_fields(messages)
    return t.select(
        integer_text("f_txnid", "bigint").alias("txnid"), F.col("f_txndate").alias("txndate"),
        integer_text("f_custid", "bigint").alias("txncustid"), number_text("f_amount", "float").alias("txnamt"),
        F.col("f_category").alias("txncategory"), F.col("f_product").alias("txnproduct"),
        F.col("f_city").alias("txncity"), F.col("f_state").alias("txnstate"), F.col("f_paytype").alias("txnpaytype"),
    )


def txn_json(messages: DataFrame) -> DataFrame:
    """Each nine-field transaction message as a one-line JSON object of string fields."""
    t = txn_fields(messages)
    return t.select(F.to_json(F.struct(*[F.col(f"f_{n}").alias(n) for n in TXN_FIELDS])).alias("value"))


def marks(messages: DataFrame) -> DataFrame:
    """Student marks parsed leniently: five text fields by position, and their total.

    TotalMarks is NULL when any mark is missing, empty or not a number.
    """
    f = split_fields(F.col("value").cast("string"))
    cols = [F.get(f, i).alias(n) for i, n in enumerate(MARK_FIELDS)]
    parsed = messages.select(*cols)
    total = signed_number("Mark1") + signed_number("Mark2") + signed_number("Mark3")
    return parsed.withColumn("TotalMarks", total)


def marks_message(parsed_marks: DataFrame) -> Column:
    """Marks and total as one comma line; NULL written as ``null`` so positions never shift."""
    return join_fields([*MARK_FIELDS, "TotalMarks"], ",", "null")


def movies(lines: DataFrame) -> DataFrame:
    """Five-field movie lines (after dropping empty trailing fields), typed."""
    f = split_legacy("value")
    return lines.select("*", f.alias("_f")).filter(F.size("_f") == 5).select(
        integer_text(F.get(F.col("_f"), 0), "bigint").alias("movieid"),
        F.get(F.col("_f"), 1).alias("title"),
        integer_text(F.get(F.col("_f"), 2), "int").alias("year"),
        number_text(F.get(F.col("_f"), 3), "float").alias("rating"),
        integer_text(F.get(F.col("_f"), 4), "int").alias("duration"),
    )


def customers(lines: DataFrame) -> DataFrame:
    """Five-field customer lines (after dropping empty trailing fields), typed."""
    f = split_legacy("value")
    return lines.select("*", f.alias("_f")).filter(F.size("_f") == 5).select(
        integer_text(F.get(F.col("_f"), 0), "bigint").alias("custid"),
        F.get(F.col("_f"), 1).alias("fname"), F.get(F.col("_f"), 2).alias("lname"),
        integer_text(F.get(F.col("_f"), 3), "int").alias("age"), F.get(F.col("_f"), 4).alias("prof"),
    )


def line_tokens(lines: DataFrame, keep=("line_id",)) -> DataFrame:
    """One row per token with its 0-based position in the line."""
    return lines.select(*keep, F.posexplode(tokens("value")).alias("position", "token")).withColumn(
        "position", F.col("position").cast("int"))


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session read JSON objects that repeat a key, which are valid; the last value holds."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_one_json_object(col="value") -> Column:
    """True when the text is exactly one complete JSON object, with nothing but blanks after it.

    Spark's JSON parser stops after the first value, so three native checks are combined: the
    text parses as an object, it ends with the object's closing brace, and wrapped in ``[...]``
    it is a valid array of exactly one element (so no second value or stray bracket follows).
    """
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.try_parse_json(c)
    wrapped = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    return F.coalesce(
        parsed.isNotNull()
        & F.schema_of_variant(parsed).startswith("OBJECT")
        & c.rlike(r"\}[ \t\r\n]*$")
        & wrapped.isNotNull()
        & F.variant_get(wrapped, "$[1]", "variant").isNull(),
        F.lit(False),
    )


_INTEGER_KINDS = "^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUMBER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def _kind(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def books(lines: DataFrame, keep=("line_id",)) -> DataFrame:
    """Typed books from JSON lines that are one complete object.

    Strings must be JSON strings, year_written a JSON integer within 32 bits, price a JSON
    number; anything else is NULL, as are missing keys.
    """
    v = F.try_parse_json("value")
    ok = lines.filter(is_one_json_object("value")).select(*keep, v.alias("_v"))
    def text(name):
        return F.when(_kind(F.col("_v"), f"$.{name}") == "STRING", F.try_variant_get("_v", f"$.{name}", "string"))
    year = F.when(_kind(F.col("_v"), "$.year_written").rlike(_INTEGER_KINDS),
                  F.try_variant_get("_v", "$.year_written", "int"))
    price = F.when(_kind(F.col("_v"), "$.price").rlike(_NUMBER_KINDS), F.try_variant_get("_v", "$.price", "double"))
    return ok.select(*keep, text("title").alias("title"), text("author").alias("author"),
                     year.alias("year_written"), text("edition").alias("edition"), price.alias("price"))
