"""CSV readers: files with a declared, inferred or positional schema, and CSV text held in a column.

Parsing CSV text already held in a DataFrame column uses ``from_csv``, so delimited lines that
arrived through another source (a table of raw lines, a message stream) are typed by the same
native parser as files, with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.parse import INTEGER_TEXT, NUMBER_TEXT


def read_csv(spark: SparkSession, path, schema=None, header: bool = False, sep: str = ",",
             mode: str = "PERMISSIVE", infer: bool = False, names=None, **options) -> DataFrame:
    """Read CSV files with a declared schema, inferred types, or positional names (all strings)."""
    reader = spark.read.option("header", header).option("sep", sep).option("mode", mode)
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.toDF(*names) if names else df


MALFORMED = "_malformed"


def parse_csv_text(col, names, sep: str = ",") -> Column:
    """Parse CSV text into a struct of string fields named ``names``, and ``_malformed``.

    Double quotes enclose fields and are removed (a doubled quote inside is one quote). An empty field is NULL
    or, when quoted, the empty string. Text with another number of fields is kept in ``_malformed``, which is
    NULL otherwise; its missing fields are NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    schema = ", ".join(f"`{n}` string" for n in [*names, MALFORMED])
    return F.from_csv(c, schema, {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE",
                                  "columnNameOfCorruptRecord": MALFORMED})


def infer_column_types(df: DataFrame, columns=None) -> dict:
    """Infer int, bigint, double or string for string columns in one aggregation pass.

    A column takes the narrowest type that every non-NULL value parses as; an all-NULL column
    stays a string. Returns ``{column: type}``.
    """
    columns = columns or df.columns
    checks = []
    for name in columns:
        c = F.col(name)
        is_int = c.rlike(INTEGER_TEXT)
        checks += [
            F.count_if(c.isNotNull()).alias(f"{name}\u0000n"),
            F.count_if(is_int & c.try_cast("int").isNotNull()).alias(f"{name}\u0000int"),
            F.count_if(is_int & c.try_cast("bigint").isNotNull()).alias(f"{name}\u0000bigint"),
            F.count_if(c.rlike(NUMBER_TEXT)).alias(f"{name}\u0000double"),
        ]
    row = df.agg(*checks).first()
    types = {}
    for name in columns:
        n = row[f"{name}\u0000n"]
        chosen = "string"
        if n:
            for t in ("int", "bigint", "double"):
                if row[f"{name}\u0000{t}"] == n:
                    chosen = t
                    break
        types[name] = chosen
    return types
