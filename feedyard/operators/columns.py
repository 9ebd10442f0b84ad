"""Evaluate an expensive per-row expression exactly once.

Catalyst pushes filters below projections by substituting each alias with its expression, so a
parse referenced by several predicates would run once per reference. Producing the value from a
generator (``inline`` over a one-element array) keeps it a plain column that later filters and
projections read, while the parse itself runs once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add the named columns, each computed once per row, whatever filters follow."""
    packed = F.struct(*[expr.alias(name) for name, expr in exprs.items()])
    return df.select("*", F.inline(F.array(packed)))
