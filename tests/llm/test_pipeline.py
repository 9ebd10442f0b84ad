"""The corpus pipeline: each stage does its work on what the one before kept."""

import os

import corpus_pipeline
from feedyard.llm import simhash
from feedyard.session import stage


def test_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    kept = []
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs = stage(apply(spark, docs, folder), "test-stage")
        assert docs.columns == before.columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    good, single, clean, mixed = kept
    assert good > single > clean >= mixed and len(mixed) > 500
    wrong = [i for i, q in labels.items() if (i in good) != (q == 1)]
    assert len(wrong) < 0.02 * len(labels)
    groups = simhash.near_duplicates(before.filter(before.doc_id.isin(sorted(good)))).toPandas()
    assert single == set(groups.component_id)
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert last.count() == docs.count()


def test_odd_and_empty_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert corpus_pipeline.run(spark, folder).count() > 0
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, apply in corpus_pipeline.STAGES:
        assert apply(spark, docs, folder).count() == 0
