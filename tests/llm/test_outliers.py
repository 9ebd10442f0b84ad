"""Word statistics against a plain count, and the robust estimate against planted junk."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from feedyard.llm import outliers

SCHEMA = "doc_id long, text string, lang string, source string, distance string, n string"


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    inside = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(inside))


@pytest.mark.parametrize("text", [
    "", " \n\t", "a", "a b c", "a b c a b c", "a a a a", "x a a a y", "é#  ü b\n é#  ü b\né#  ü b\n\n\n", "a\x1cb \x85 c",
    " ".join(random.Random(1).choices("abc", k=200)), "\n".join(random.Random(2).choices(["a b", "a  b", " ", "c*"], k=60)),
])
def test_statistics_match_a_plain_count(text):
    assert outliers.word_statistics(text.encode()) == plain_statistics(text)


def test_estimate_matches_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(4000, 4)) @ np.array([[3, 1, 0, 0], [0, 2, 0, 1], [0, 0, 4, 0], [0, 0, 0, 2.]]) + [5, -3, 0, 9]
    junk = np.full((200, 4), 60.0) + rng.normal(size=(200, 4))  # would move a plain mean by three
    rows = [("g", *map(float, v)) for v in np.concatenate([vectors, junk])]
    frame = spark.createDataFrame(rows, "usual_for string, " + ", ".join(f"{c} double" for c in outliers.VECTOR))
    usual = outliers.usual_vectors(frame).first().usual
    axes = np.array(usual.axes).reshape(4, 4)
    assert np.allclose(usual.centre, vectors.mean(0), atol=0.5)
    assert np.allclose(np.linalg.inv(axes.T @ axes), np.cov(vectors.T), rtol=0.2, atol=0.5)


def test_junk_goes_and_clean_documents_stay(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(5000)]
    clean = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(50, 900))), "en" if i % 2 else None, "s", "x", "y") for i in range(300)]
    # Made up for the test: a third as much junk as text, with symbols behind each word.
    junk = [(1000 + i, " ".join(w + "$$$" for w in rng.choices(vocabulary, k=200)), "en", "s", "x", "y") for i in range(50)]
    odd = [(2000, None, "en", "s", "x", "y"), (2001, "a b c " * 40, "en", "s", "x", "y"), (None, clean[1][1], "en", "s", "x", "y"),
           (2002, junk[0][1], "xx", "rare", "x", "y"), clean[3], clean[3]]
    got = outliers.judge_documents(spark.createDataFrame(clean + junk + odd, SCHEMA)).collect()
    kept = Counter(r.doc_id for r in got if r.kept)
    assert len(got) == len(clean) + len(junk) + len(odd)
    assert kept == Counter([r[0] for r in clean] + [None, 2002, 3, 3])
    assert {r.doc_id for r in got if r.base_failed} == {2000, 2001}


def test_empty_table(spark):
    assert outliers.judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0
