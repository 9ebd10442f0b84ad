"""Mixing sources to target weights: documents are put in a random order within their source and
taken from the front until the source's budget of words is used up, several times over if need be."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedyard.llm.text import WORD, read_corpus
from feedyard.session import stage

MIX_COLUMNS = ("size", "source_size", "target", "taken", "copies")


def source_targets(sources: DataFrame, weights: tuple = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """``source, source_size`` with the words each source should give: column ``target``.

    The sources, in code-point order with null last, weigh ``weights`` in turn and share the total
    size in proportion. No target exceeds ``max_epochs`` times its source; what is cut off there is
    shared among the others, by weight again, until none is above. In the order of limit per
    weight, the sources at their limit come first, so one pass over running sums finds them all.
    The table has one row per source, which is why these windows need no partitions.
    """
    by_name = W.orderBy(F.col("source").isNull(), "source")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    ranked = sources.withColumn("weight", weight).withColumn("limit", F.lit(float(max_epochs)) * F.col("source_size"))
    order = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before, everything = order.rowsBetween(W.unboundedPreceding, -1), W.partitionBy()
    total = F.sum(F.col("source_size").cast("double")).over(everything)
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    marked = ranked.withColumn("total", total).withColumn("full", F.col("limit") / F.col("weight") <= level)
    free = F.col("total") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)
    free_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return marked.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(
        free * F.col("weight") / free_weight).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple = (1, 2, 3), max_epochs: int = 3, seed: int = 7) -> DataFrame:
    """``docs`` with what the mix takes of each document:

    * ``size``: its words; ``source_size``, ``target``: words its source has and should give;
    * ``taken``: its words in the mix, repeats counted. Each source gives exactly its target,
      rounded to a word: the document in which the budget ends is taken in part;
    * ``copies``: how often the whole document belongs into a mix of whole documents. There, the
      document in which the budget ends counts if at least half of it was taken.

    A null text has no words; documents without words follow their neighbours in the random order.
    A null source is a source of its own. Repeated rows are documents of their own, equal ones in
    either order; the result is the same each run. An empty table gives an empty result. Columns of
    ``docs`` that have one of the names above are replaced.

    The random order is that of a hash of the id. Its range is cut into about as many buckets as a
    bucket has documents, so neither the sums per bucket nor the documents of one bucket
    are ever many: running sums over buckets, then inside each, replace one sort per source.
    """
    kept = [c for c in docs.columns if c.lower() not in MIX_COLUMNS]
    # Own names for all columns, so that none can clash with what is computed here.
    own = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    docs = docs.toDF(*own.values())
    id_col, text_col, source_col = own[id_col], own[text_col], own[source_col]
    buckets = max(1, round(docs.count() ** 0.5))
    spot = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 33)
    keyed = docs.select(
        "*", F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        spot.alias("_spot"), F.floor(spot * F.lit(buckets) / F.lit(2**31)).alias("_bucket"))
    sums = stage(keyed.groupBy(F.col(source_col).alias("source"), "_bucket").agg(F.sum("size").alias("_size")),
                 "mix-sizes")
    targets = source_targets(sums.groupBy("source").agg(F.sum("_size").alias("source_size")), weights, max_epochs)
    earlier = W.partitionBy("source").orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)
    starts = sums.withColumn("_start", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).drop("_size").alias("s")
    t = targets.alias("t")
    plan = starts.join(t, F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("_source"), F.col("_bucket").alias("_at"), "_start", "source_size", "target").alias("p")
    placed = keyed.alias("k").join(
        plan, F.col(f"k.{source_col}").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_at")))

    inside = W.partitionBy("_source", "_bucket").orderBy("_spot", id_col, "size").rowsBetween(W.unboundedPreceding, -1)
    size, budget = F.col("size"), F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - epochs * F.col("source_size") - F.col("_start") - F.coalesce(F.sum("size").over(inside), F.lit(0))
    last = F.greatest(F.lit(0), F.least(size, F.col("_rest")))
    return placed.withColumns({"_epochs": epochs, "_rest": rest}).select(
        *[F.col(f"k.{own[c]}").alias(c) for c in kept], "size", "source_size", "target",
        (F.col("_epochs") * size + last).alias("taken"),
        (F.col("_epochs") + F.when((F.col("_rest") > 0) & (2 * F.col("_rest") >= size), 1).otherwise(0)).alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as whole documents: each row of ``docs`` as often as the mix holds it."""
    mixed = mix_sources(docs, **options).filter("copies > 0")
    return mixed.select(F.inline(F.array_repeat(F.struct(*docs.columns), F.col("copies").cast("int"))))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all document sources, weighing 1, 2 and 3 in turn, takes of each document."""
    return mix_sources(read_corpus(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
