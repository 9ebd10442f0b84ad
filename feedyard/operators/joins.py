"""Joining a computed table of few facts per key onto a large table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedyard.session import stage


def join_facts(big: DataFrame, facts: DataFrame, on, how: str = "left") -> DataFrame:
    """Join ``facts`` (a table keyed by ``on``, typically one row per key) onto ``big``.

    The facts are stored in the shared checkpoint folder first: they are computed once, survive executor loss,
    and Spark knows their size in bytes. Below its own threshold it broadcasts them, so the large side
    isn't shuffled; above, the join is a shuffle join whose skewed partitions adaptive execution splits.
    """
    return big.join(stage(facts, "facts"), on, how)


def fits_broadcast(stored: DataFrame) -> bool:
    """Whether Spark broadcasts a stored table in a join: its size in bytes is within the session's own threshold."""
    size = stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size <= stored.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
