"""Benchmark matches against a brute-force edit distance, on random texts with edited items."""

import random

import numpy as np

from feedyard.llm import decontaminate as d
from feedyard.llm.text import run_hashes


def fewest_edits(item, text):
    """Fewest edits between ``item`` and any part of ``text``."""
    cost = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(cost[j - 1] + (a != b), cost[j] + 1, new[j - 1] + 1))
        cost = new
    return min(cost)


def edited(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        chars[at:at + rng.randrange(2)] = rng.choice(["", "x", "ß"])
    return "".join(chars)


def test_hashes_name_runs_of_characters():
    chars = np.array([5, 1, 2, 3, 4, 5, 6, 7, 9, 1, 2, 3, 4, 5, 6, 7], "<u4")
    for q in range(1, 8):
        hashes, runs = run_hashes(chars, q), [tuple(chars[i:i + q]) for i in range(len(chars) - q + 1)]
        assert len(hashes) == len(runs) and len(set(hashes.tolist())) == len(set(runs))


def test_matches_are_those_within_the_edit_budget():
    rng = random.Random(5)
    words = ["ab", "bca", "cab", "d", "abcd", "é"]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(i, say(rng.randrange(12, 40))) for i in range(6)]
    texts = ["", items[0][1], items[1][1].upper().replace(" ", " \n ")]
    texts += [say(rng.randrange(30)) + " " + edited(rng, rng.choice(items)[1], rng.randrange(7)) + " " + say(rng.randrange(30))
              for _ in range(80)]
    for q, rate in ((5, 0.1), (8, 0.05)):
        index = d.ItemIndex.build(items, q, rate)
        got = {(text, item): edits for text, item, _, edits in d.find_items(texts, index, q)}
        want = {}
        for t, text in enumerate(texts):
            for k, (i, item) in enumerate(items):
                edits = fewest_edits(d.plain(item), d.plain(text))
                if edits <= index.edits[k]:
                    want[t, i] = edits
        assert got == want and len(want) > 20


def test_short_items_are_found_as_whole_words():
    # Made up for the test.
    items = [(1, "首都はどこ？"), (2, "2 + 2 = ?"), (3, "Who am I"), (4, "who  am i"), (5, " "), (6, "a question that is longer")]
    texts = ["問題\n首都はどこ？\n東京", "so WHO\nam I?", "who am it, anywho am i", "is 2 + 2 = ? hard", "", "who am i"]
    got = d.find_items(texts, d.ItemIndex.build(items, d.Q, d.EDIT_RATE), d.Q)
    assert sorted(got) == [(0, 1, 9, 0), (1, 3, 11, 0), (1, 4, 11, 0), (3, 2, 12, 0), (5, 3, 8, 0), (5, 4, 8, 0)]


def test_odd_rows_blocks_and_empty_tables(spark, monkeypatch):
    # Made up for the test.
    item = "What is the capital of the country whose flag has a maple leaf?"
    rows = [(1, None, "x"), (2, "", "x"), (None, f"intro {item} outro", "x"), (4, "word " * 50_000 + item, "x"), (4, "clean", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, benchmark_matches string")
    benchmark = spark.createDataFrame(
        [(7, item), (8, item.replace("maple", "mapel")), (9, "short"), (None, item), (10, None)], "item_id long, text string")
    for block in (d.BLOCK_CHARS, 40):
        monkeypatch.setattr(d, "BLOCK_CHARS", block)
        got = d.with_benchmark_matches(docs, benchmark, edit_rate=0.1).collect()
        assert sorted((r.doc_id or 0, sorted(m.item_id for m in r.benchmark_matches)) for r in got) == [
            (0, [7, 8]), (1, []), (2, []), (4, []), (4, [7, 8])]
    assert d.with_benchmark_matches(docs.limit(0), benchmark).count() == 0
    assert all(not r.benchmark_matches for r in d.with_benchmark_matches(docs, benchmark.limit(0)).collect())
