"""A caller's own Python function, applied column-wise through Arrow batches.

Built-in expressions are always preferred (the name cleaner, for one, is native and also
registered as a SQL function); these helpers are for logic Spark has no expression for. A function that takes a
whole pandas Series runs once per batch; one that takes a single value is called for each.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType


def vectorized(fn, return_type: DataType = StringType(), by_series: bool = False):
    """Wrap a function as a Pandas UDF: ``fn(value)``, where NULL in gives NULL out, or ``fn(series)``."""

    def apply(values: pd.Series) -> pd.Series:
        return fn(values) if by_series else values.map(lambda v: None if v is None else fn(v))

    return F.pandas_udf(apply, return_type)


def apply_function(df: DataFrame, fn, col: str, out: str, return_type: DataType = StringType(),
                   by_series: bool = False) -> DataFrame:
    """Add column ``out`` = ``fn`` applied to ``col``, value by value or by whole series."""
    return df.withColumn(out, vectorized(fn, return_type, by_series)(F.col(col)))


def register_function(spark: SparkSession, name: str, fn, return_type: DataType = StringType(),
                      by_series: bool = False) -> None:
    """Make ``fn`` callable from SQL as ``name(column)``."""
    spark.udf.register(name, vectorized(fn, return_type, by_series))


def call(name: str, *cols) -> Column:
    """Call a function registered for SQL by name."""
    return F.call_function(name, *cols)
