"""Connected components of an undirected graph given as an edge DataFrame.

The graph is contracted until no edge is left, all as DataFrame joins and aggregations:

1. every linked node points at the smallest id among itself and its neighbours;
2. nodes jump to what their target points at until all point at a node that points at itself,
   which halves chains each time, so long paths need a logarithmic number of steps;
3. edges are moved to those targets, and the ones that then join a node to itself disappear, so
   a dense group takes part once and is a single node afterwards.

The smallest id of a component always points at itself, so it is what remains and names the
component. Each step is checkpointed to the shared checkpoint folder, cutting the lineage, so a
lost executor recomputes one step, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.session import checkpoint_root


def _label_sum(labels: DataFrame):
    return labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]


def _settled(targets: DataFrame) -> DataFrame:
    """``node, label`` with every label replaced by the one at the end of its chain."""
    total, before = _label_sum(targets), None
    while total != before:
        nxt = targets.select(F.col("node").alias("label"), F.col("label").alias("further"))
        targets = targets.join(nxt, "label", "left").select("node", F.coalesce("further", "label").alias("label")).checkpoint()
        total, before = _label_sum(targets), total
    return targets


def component_labels(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, label)`` for every node linked to another one; label = smallest id of its component."""
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).filter(
        F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col("a") != F.col("b"))).distinct().checkpoint()
    labels = None
    while labels is None or not links.isEmpty():
        smallest = links.select("b", "a").union(links).toDF("node", "next").groupBy("node").agg(F.min("next").alias("next"))
        targets = _settled(smallest.select("node", F.least("node", "next").alias("label")).checkpoint())
        if labels is None:
            labels = targets
        else:
            labels = labels.join(targets.toDF("label", "further"), "label", "left").select(
                "node", F.coalesce("further", "label").alias("label")).checkpoint()
        moved = links.join(targets.toDF("a", "to_a"), "a").join(targets.toDF("b", "to_b"), "b")
        links = moved.filter("to_a != to_b").select(
            F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct().checkpoint()
    return labels


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, group_id, group_size)`` for every node of ``edges``; group_id = smallest node id.

    Sizes are stored before they are joined back, so the join sees a plain table and a group that
    holds a large share of all nodes can be split over several tasks.
    """
    ends = edges.filter(F.col(src).isNotNull() & F.col(dst).isNotNull())
    nodes = ends.select(F.col(src).alias("node")).union(ends.select(F.col(dst).alias("node"))).distinct()
    grouped = nodes.join(component_labels(edges, src, dst), "node", "left").select(
        "node", F.coalesce("label", "node").alias("group_id")).checkpoint()
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size")).checkpoint()
    return grouped.join(sizes, "group_id").select("node", "group_id", "group_size")
