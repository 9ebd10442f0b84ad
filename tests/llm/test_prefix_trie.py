"""The prefix trie against a brute-force tree, on small odd conversations."""

import hashlib
import random
from collections import Counter, defaultdict

from feedyard.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string, key string"


def brute_force(conversations):
    """Every node's columns from the definition: members, children, leaves and savings by plain loops."""
    turns = {i: tuple((r or "", t or "") for r, t in said or ()) for i, said in conversations}
    members = defaultdict(list)
    for i, said in turns.items():
        for depth in range(len(said) + 1):
            members[said[:depth]].append(i)
    children = Counter(node[:-1] for node in members if node)
    below = lambda top: [n for n in members if n[:len(top)] == top]
    save = lambda n: (len(members[n]) - 1) * len(n[-1][1].encode()) if n else 0
    return Counter((
        min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node],
        sum(not children[n] for n in below(node)), sum(map(save, below(node))),
        hashlib.sha256(",".join(str(i) for i in sorted(ids) if len(turns[i]) == len(node)).encode()).hexdigest(),
    ) for node, ids in members.items())


def report(spark, conversations):
    frame = spark.createDataFrame([(i, said, "x", "y") for i, said in conversations], SCHEMA)
    return Counter(map(tuple, prefix_trie.trie_report(frame).collect()))


def test_odd_conversations_match_brute_force(spark):
    # Made up for the test: null turns, roles and texts, equal, nested and very long conversations.
    a, b, null = ("user", "é hello"), ("assistant", "hi"), (None, None)
    rows = [(1, None), (2, []), (3, [a]), (40, [a, b]), (5, [a, b]), (-6, [a, b, a]), (7, [a, null]), (8, [null]), (9, [("", "")]),
            (10, [("us", "er")]), (11, [("user", "")]), (12, [a] * 300), (13, [a] * 300 + [b])]
    assert report(spark, rows) == brute_force(rows)


def test_many_equal_conversations_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_PER_BLOCK", 7)
    rng = random.Random(4)
    rows = [(i, [("user", rng.choice("aab")) for _ in range(rng.choice([0, 1, 2, 2, 2, 5]))]) for i in range(-20, 400)]
    assert report(spark, rows) == brute_force(rows)


def test_empty_table(spark):
    assert not report(spark, [])
