"""Exact copies, common lines and near duplicates against brute force, on small odd rows."""

import hashlib
import os
from collections import Counter

import oracle
import pytest
import xxhash
from pyspark.sql import functions as F

from feedyard.llm import exact_dedup, line_dedup, simhash

SCHEMA = "doc_id long, text string, size string, hash string"
# Made up for the test: nulls, empty and very long texts, repeated rows and ids, clashing columns.
ODD = [
    (1, "a b c d e", "x", "y"), (2, "a b c d e", None, None), (3, "A b c d e", "x", "y"), (4, None, "x", "y"),
    (5, "", "x", "y"), (6, " \n\t", "x", "y"), (7, "w " * 60_000, "x", "y"), (8, "w " * 60_000, "x", "y"),
    (None, "a b c d e", "x", "y"), (None, "only here", "x", "y"), (9, "twice", "x", "y"), (9, "twice", "x", "y"),
]


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [
    (exact_dedup.document_copies, exact_dedup.DOCUMENT_COPIES_SQL),
    (line_dedup.documents_without_common_lines, line_dedup.COMMON_LINES_SQL),
])
def test_documents_match_reference_sql(spark, query, sql, scale):
    assert oracle.compare(query(spark, folder(scale)), oracle.duck(folder(scale)), sql) is None


@pytest.mark.parametrize("hash_of", [exact_dedup.content_hash, lambda text: F.length(text) % 3])
def test_copies_even_when_hashes_collide(spark, hash_of):
    got = exact_dedup.exact_duplicates(spark.createDataFrame(ODD, SCHEMA), hash_of=hash_of).collect()
    sizes = Counter(t or "" for _, t, *_ in ODD)
    first = {k: min((i for i, t, *_ in ODD if (t or "") == k and i is not None), default=None) for k in sizes}
    want = Counter((i, first[t or ""], sizes[t or ""], i == first[t or ""],
                    hashlib.sha256((t or "").encode()).hexdigest()) for i, t, *_ in ODD)
    assert Counter(map(tuple, got)) == want


def test_common_lines_go_everywhere_and_order_stays(spark):
    rows = [(i, f"top {i}\n  SHARED line\r\nÄ end {i}\nshared LINE", "x", "y") for i in range(3)]
    rows += [(None, "Shared line", "x", "y"), (7, None, "x", "y"), (7, "\n\n", "x", "y"), (7, "x\nshared line", "x", "y")]
    out = line_dedup.drop_common_lines(spark.createDataFrame(rows, SCHEMA), min_docs=5).collect()
    assert Counter(map(tuple, out)) == Counter(
        [(i, 4, 2, f"top {i}\nÄ end {i}") for i in range(3)] + [(None, 1, 1, ""), (7, 1, 0, ""), (7, 3, 0, "\n\n"), (7, 2, 1, "x")])


def brute_fingerprint(text, k=4):
    words = (text or "").encode().lower().split()
    spans = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in spans]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    table = spark.read.parquet(f"{folder('sf0.001')}/documents.parquet").select("doc_id", "text").collect()
    base = table[3].text.split()
    near = [(1000 + i, " ".join(base[:5 * i] + ["changed"] + base[5 * i + 1:])) for i in range(60)]
    rows = [tuple(r) for r in table] + near + [(i, t) for i, t, *_ in ODD if i is not None and i != 9]
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}

    prints = [(i, brute_fingerprint(t)) for i, t in rows]
    label = {bits: bits for _, bits in prints}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    for a in label:
        for b in label:
            if (a ^ b).bit_count() <= 4:
                label[root(a)] = root(b)
    smallest = {}
    for i, bits in prints:
        smallest[root(bits)] = min(i, smallest.get(root(bits), i))
    assert got == {(i, f"{bits:016x}", smallest[root(bits)]) for i, bits in prints}
    assert len({c for _, _, c in got}) < len(label)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4, 7])
def test_every_close_pair_is_found_once(spark, distance):
    import random

    rng = random.Random(distance)
    bits = {rng.getrandbits(64) for _ in range(30)}
    bits |= {b ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(1, 9))) for b in list(bits) for _ in range(6)}
    signed = [b % 2**64 - (2**64 if b % 2**64 >= 2**63 else 0) for b in bits]
    found = simhash.close_fingerprints(spark.createDataFrame([(b,) for b in signed], "bits long"), distance).collect()
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= distance}
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_variants_of_fingerprints_are_not_broadcast(spark, scratch):
    spark.range(1000).select(F.xxhash64("id").alias("bits")).write.parquet(f"{scratch}/prints")
    pairs = simhash.close_fingerprints(spark.read.parquet(f"{scratch}/prints"), 4)
    pairs.collect()
    assert "BroadcastHashJoin" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_empty_and_odd_tables(spark):
    empty, odd = spark.createDataFrame([], SCHEMA), spark.createDataFrame(ODD, SCHEMA)
    for job in (exact_dedup.exact_duplicates, line_dedup.drop_common_lines, simhash.near_duplicates):
        assert job(empty).count() == 0
        assert job(odd).count() == len(ODD)
