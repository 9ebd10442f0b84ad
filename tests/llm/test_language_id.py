"""Language identification: the forward sums against brute force, held-out accuracy, odd rows."""

import os

import numpy as np
import pytest

from feedyard.llm import language_id


def every_cut(word):
    if not word:
        yield []
    for n in range(1, len(word) + 1):
        for rest in every_cut(word[n:]):
            yield [word[:n], *rest]


def test_forward_sums_all_segmentations():
    pieces = {p: i for i, p in enumerate(["▁", "▁a", "a", "b", "ab", "▁ab", "ba", "bab"], 1)}
    rng = np.random.default_rng(3)
    model = language_id.PieceModel(pieces, ["x", "y"], rng.dirichlet(np.ones(9), 2).T)
    words = ["abab", "a", "cab", "babab"]
    cuts = [[[pieces.get(p, 0) for p in cut] for cut in every_cut("▁" + w) if all(p in pieces or len(p) == 1 for p in cut)]
            for w in words]
    sums = np.array([sum(model.chances[cut].prod(0) for cut in own) for own in cuts])
    assert np.allclose(model.log_chances(words), np.log(sums))

    counts = rng.integers(0, 5, (4, 2)).astype(float)
    want = np.zeros((9, 2))
    for own, total, n in zip(cuts, sums, counts):
        for cut in own:
            np.add.at(want, cut, model.chances[cut].prod(0) / total * n)
    assert np.allclose(model.expected_pieces(words, counts), want)


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = language_id.document_languages(spark, folder).join(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id").filter("held_out").toPandas()
    assert (rows.lang_pred == rows.lang).mean() > 0.98, rows[rows.lang_pred != rows.lang].head(20)


@pytest.mark.parametrize("known", [0, 3])
def test_odd_rows_and_tables(spark, known):
    # Made up for the test.
    docs = spark.createDataFrame(
        [(1, None, "en", "x"), (2, "", "en", "x"), (3, "12 | 3_4 !", None, "x"), (None, "the thing", "en", "x"),
         (5, "word " * 60_000, "fr", "x"), (5, "x" * 100_000, "fr", "x")], "doc_id long, text string, lang string, score string")
    model = language_id.fit_languages(docs.limit(0) if not known else docs, {"a": 1})
    got = language_id.with_language(docs, model).select("lang_pred", "score").collect()
    assert [r.lang_pred for r in got[:3]] == ["und"] * 3 and all(0 <= r.score <= 1 for r in got)
    assert language_id.with_language(docs.limit(0), model).count() == 0


def test_number_signs_are_no_letters():
    assert language_id.words_of("½ ² ① ") == [] and language_id.words_of("x² Ab1c ⅷd") == ["x", "ab", "c", "d"]
