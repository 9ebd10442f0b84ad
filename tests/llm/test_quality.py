"""Quality classifier: held-out accuracy, and scores for odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from feedyard.llm import quality


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = quality.document_quality(spark, folder).join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out").toPandas()
    good, bad = rows[rows.quality == 1], rows[rows.quality == 0]
    print("good kept", good.predicted.mean(), "bad dropped", 1 - bad.predicted.mean(), len(good), len(bad))
    assert good.predicted.mean() > 0.99 and bad.predicted.mean() < 0.1


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    model = quality.BoostedTrees().fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97


def test_odd_rows_and_tables(spark):
    # Made up for the test.
    docs = spark.createDataFrame(
        [(1, None, "x"), (2, "", "x"), (3, " \n ", "x"), (None, "some text", "x"), (5, "w " * 60_000, "x"), (5, "again", "x")],
        "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (5, 0), (None, 1), (3, None)], "doc_id long, quality int")
    for known in (labels, labels.limit(0), labels.filter("quality = 1")):
        scored = quality.with_quality(docs, quality.fit_quality(docs, known))
        assert scored.columns == docs.columns and scored.filter(F.col("score").between(0, 1)).count() == 6
    assert quality.with_quality(docs.limit(0), quality.fit_quality(docs.limit(0), labels)).count() == 0


def test_any_column_names(spark):
    docs = spark.createDataFrame([(i, "text " * (i + 1), "x", "y", "z") for i in range(40)], ["doc_id", "text", "_id", "_text", "_label"])
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    assert quality.with_quality(docs, quality.fit_quality(docs, labels)).filter("score BETWEEN 0 AND 1").count() == 40
