"""From raw documents to training sequences: ``run`` applies the stages in ``STAGES`` in turn.

Each stage takes the session, the documents that the stage before it kept, and the folder of the tables. Its result
is stored in the shared checkpoint folder and read back for the next one, so a lost executor repeats a part of one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.decontaminate import with_benchmark_matches
from feedyard.llm.mixing import mixed_documents
from feedyard.llm.quality import THRESHOLD, fit_quality, with_quality
from feedyard.llm.simhash import without_near_duplicates
from feedyard.llm.text import read_corpus
from feedyard.llm.token_files import encode_documents
from feedyard.session import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labelled ones, doesn't reject."""
    model = fit_quality(docs, read_corpus(spark, folder, "labels"))
    return with_quality(docs, model, score_col="_quality").filter(F.col("_quality") >= THRESHOLD).select(*docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs, shingle=4, max_distance=4).select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any item of the benchmark."""
    found = with_benchmark_matches(docs, read_corpus(spark, folder, "benchmark"))
    return found.filter(F.size("benchmark_matches") == 0).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources holds it."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the mix; per document where its ids begin, how many there are, and their checksum."""
    return encode_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mixing", mix),
    ("token files", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return what the last one gives."""
    docs = read_corpus(spark, folder, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
    return docs
