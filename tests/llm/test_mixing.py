"""Source mixing: targets against a loop that reshares, budgets met to the word, odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from feedyard.llm import mixing


def reshared(sizes, weights=(1, 2, 3), most=3):
    """Share the total by weight, hold back what exceeds a source's limit, and share that again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-6 and free:
        whole = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / whole
        left = sum(max(0, target[s] - most * sizes[s]) for s in free)
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
        free = {s for s in free if target[s] < most * sizes[s]}
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 5, "d": 40, None: 7}, {"a": 1}, {"a": 0, "b": 9}, {"a": 0}, {f"s{i}": i * i for i in range(40)},
    {"é": 3, "z": 400, "Z": 2, "": 5},
])
def test_targets(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert got == pytest.approx(reshared(sizes), abs=1e-3)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_budgets_are_met_and_reruns_agree(spark, scale):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "documents.parquet"))
    mixed = mixing.mix_sources(docs).toPandas()
    assert len(mixed) == docs.count() and (mixed.taken <= 3 * mixed["size"]).all() and (mixed.taken >= 0).all()
    words = {r.doc_id: len((r.text or "").encode().split()) for r in docs.collect()}
    assert dict(zip(mixed.doc_id, mixed["size"])) == words
    for _, rows in mixed.groupby("source", dropna=False):
        assert rows.source_size.iloc[0] == rows["size"].sum() and abs(rows.taken.sum() - rows.target.iloc[0]) <= 0.5
    again = mixing.mix_sources(docs.repartition(7)).toPandas()
    assert dict(zip(mixed.doc_id, mixed.taken)) == dict(zip(again.doc_id, again.taken))


def test_whole_documents_come_near_the_targets(spark):
    rows = [(i, "w " * (i % 7 + 1), "big" if i % 3 else "small") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mixing.mixed_documents(docs, weights=(1, 4)).groupBy("source").agg(F.sum(F.length("text") / 2).alias("n"))
    want = reshared({"big": sum(len(t) // 2 for _, t, s in rows if s == "big"), "small": sum(len(t) // 2 for _, t, s in rows if s == "small")}, (1, 4))
    assert {r.source: r.n for r in out.collect()} == pytest.approx(want, abs=7)


def test_odd_rows_and_tables(spark):
    # Made up for the test: nulls everywhere, repeated rows, columns named like the result's.
    rows = [(1, None, None, 5), (None, "a b", None, 5), (3, "", "x", 5), (4, "a " * 50_000, "x", 5), (4, "a " * 50_000, "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    assert mixing.mix_sources(docs).count() == 5
    assert mixing.mixed_documents(docs.limit(0)).count() == 0 and mixing.mix_sources(docs.filter("size = 0")).count() == 0


def test_any_column_names(spark):
    names = ["_bucket", "_start", "_source", "_copy", "_spot", "k", "s"]
    docs = spark.createDataFrame([(i, "a b", "x", *names) for i in range(30)], ["doc_id", "text", "source", *names])
    out = mixing.mixed_documents(docs).collect()
    assert len(out) == 30 and all(list(r)[3:] == names for r in out)
