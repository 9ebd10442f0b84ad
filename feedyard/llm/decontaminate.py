"""Benchmark decontamination: find benchmark items inside documents, allowing for small edits.

Q-gram lemma filtering: an item of ``m`` characters that occurs with at most ``e`` edits shares at least
``m - q + 1 - q * e`` of its character q-grams with the text, and those lie on diagonals (place in the text
minus place in the item) at most ``e`` apart. Shared q-grams are therefore counted in overlapping bands
of diagonals, every region that reaches this number is retained, and a banded alignment of the item
with the region decides. Items shorter than ``q`` have no q-gram; they are looked up as whole words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from feedyard.llm.text import chunks, read_corpus, run_hashes

Q = 12
EDIT_RATE = 0.05
BLOCK_CHARS = 4_000_000
CHARS_AT_ONCE = 1_000_000
_BANDS = 2**40


def plain(text: str) -> str:
    """Lower case, with runs of white space as one space: differences that don't count as edits."""
    return " ".join(text.lower().split())


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


@dataclass
class ItemIndex:
    """The q-grams of a bounded block of benchmark items, sorted by hash."""

    ids: np.ndarray
    texts: list
    edits: np.ndarray
    needed: np.ndarray
    hashes: np.ndarray
    item: np.ndarray
    place: np.ndarray
    seen: np.ndarray
    short: dict[int, dict[bytes, list[int]]]  # ids of the items under ``q`` characters, by length and text

    @staticmethod
    def build(items: list[tuple[int, str]], q: int, edit_rate: float) -> ItemIndex:
        items = [(i, codes(plain(t))) for i, t in items]
        short: dict[int, dict[bytes, list[int]]] = {}
        for i, t in items:
            if 0 < len(t) < q:
                short.setdefault(len(t), {}).setdefault(t.tobytes(), []).append(i)
        items = [(i, t) for i, t in items if len(t) >= q]
        sizes = np.array([len(t) for _, t in items], np.int64)
        # Short items get fewer edits, so that the lemma always asks for a shared q-gram.
        edits = np.minimum((sizes * edit_rate).astype(np.int64), (sizes - q) // q)
        grams = [run_hashes(t, q) for _, t in items]
        hashes = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(hashes, kind="stable")
        seen = np.zeros(2**22, bool)
        seen[hashes >> np.uint64(42)] = True
        return ItemIndex(
            np.array([i for i, _ in items], np.int64), [t for _, t in items], edits, sizes - q + 1 - q * edits, hashes[order],
            np.repeat(np.arange(len(items)), sizes - q + 1)[order],
            np.concatenate([np.zeros(0, np.int64), *[np.arange(len(g)) for g in grams]])[order], seen, short)


def best_alignment(item: np.ndarray, region: np.ndarray, low: int, high: int) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a part of ``region``, and where that part ends, over alignments
    whose diagonals lie from ``low`` to ``high``."""
    shift = np.arange(high - low + 1)
    far = len(item) + len(region) + 1
    inside = lambda row: (shift + low + row >= 0) & (shift + low + row <= len(region))
    cost = np.where(inside(0), 0, far)
    for row, char in enumerate(item, 1):
        at = shift + low + row - 1  # the character of the region that a diagonal step takes
        same = region[np.clip(at, 0, len(region) - 1)] == char
        new = np.where((at >= 0) & (at < len(region)), cost + ~same, far)
        new[:-1] = np.minimum(new[:-1], cost[1:] + 1)
        new = np.where(inside(row), new, far)
        cost = np.minimum.accumulate(new - shift) + shift
    best = int(cost.argmin())
    return int(cost[best]), best + low + len(item)


def find_words(joined: np.ndarray, short: dict[int, dict[bytes, list[int]]]) -> Iterator[tuple[int, int, int]]:
    """``(begin, end, item)`` for every place where a short item stands with no letter or digit going on at its ends."""

    def goes_on(at: int) -> bool:
        return 0 < at < len(joined) and all(c <= 0x10FFFF and chr(c).isalnum() for c in joined[at - 1:at + 1].tolist())

    for size, items in short.items():
        wanted = run_hashes(np.concatenate([np.frombuffer(t, "<u4") for t in items]), size)[::size]
        for at in np.flatnonzero(np.isin(run_hashes(joined, size), wanted)).tolist():
            if not goes_on(at) and not goes_on(at + size):
                yield from ((at, at + size, item) for item in items.get(joined[at:at + size].tobytes(), []))


def find_items(texts: list[str], index: ItemIndex, q: int) -> list[tuple[int, int, int, int, int]]:
    """``(text, item, start, end, edits)`` for every item found in a text, its best place each."""
    parts = [codes(plain(t)) for t in texts]
    # All texts in a row with a separator that no item has, so that one pass covers short and long texts.
    stops = np.cumsum([len(p) + 1 for p in parts])
    joined = np.concatenate([c for p in parts for c in (p, np.array([0xFFFFFFFF], np.uint32))])
    hashes = run_hashes(joined, q)
    spots = np.flatnonzero(index.seen[hashes >> np.uint64(42)])
    first = np.searchsorted(index.hashes, hashes[spots], "left")
    n = np.searchsorted(index.hashes, hashes[spots], "right") - first
    spots, first, n = spots[n > 0], first[n > 0], n[n > 0]
    entry = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
    at, item = np.repeat(spots, n), index.item[entry]
    diagonal = at - index.place[entry]

    # Bands of twice the width, half of it apart: diagonals within ``edits`` of each other share one.
    band = diagonal // (index.edits[item] + 1)
    keys, counts = np.unique(np.concatenate([item * _BANDS + band, item * _BANDS + band - 1]), return_counts=True)
    item, band = (keys + _BANDS // 2) // _BANDS, (keys + _BANDS // 2) % _BANDS - _BANDS // 2
    retained = counts >= index.needed[item]
    found: dict[tuple[int, int], tuple[int, int]] = {}
    for item, band in zip(item[retained].tolist(), band[retained].tolist()):
        pattern, edits = index.texts[item], int(index.edits[item])
        low, high = band * (edits + 1), (band + 2) * (edits + 1)
        text = int(np.searchsorted(stops, max(low + len(pattern) // 2, 0), "right"))
        if text == len(parts) or found.get((text, item), (1, 0))[0] == 0:
            continue
        begin = int(stops[text]) - len(parts[text]) - 1
        match = best_alignment(pattern, parts[text], low - edits - begin, high + edits - begin)
        if match[0] <= edits:
            found[text, item] = min(match, found.get((text, item), match))
    whole: dict[tuple[int, int, int], int] = {}
    for at, end, item in find_words(joined, index.short):
        text = int(np.searchsorted(stops, at, "right"))
        whole.setdefault((text, item, end - at), end - int(stops[text]) + len(parts[text]) + 1)
    return [(text, int(index.ids[item]), end, cost) for (text, item), (cost, end) in sorted(found.items())] + [
        (text, item, end, 0) for (text, item, _), end in whole.items()]


MATCHES = ArrayType(StructType([
    StructField("item_id", LongType()), StructField("end", IntegerType()), StructField("edits", IntegerType())]))


def _matcher(index: Broadcast, q: int):
    def matches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts, out = batch.tolist(), [[] for _ in batch]
            for a, b in chunks(list(map(len, texts)), CHARS_AT_ONCE):
                for text, *match in find_items(texts[a:b], index.value, q):
                    out[a + text].append(tuple(match))
            yield pd.Series(out, dtype=object)

    return F.pandas_udf(matches, MATCHES)


def with_benchmark_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id",
                           item_text: str = "text", q: int = Q, edit_rate: float = EDIT_RATE) -> DataFrame:
    """``docs`` with a column ``benchmark_matches``: the items found in each text, where the best match of each ends
    (in :func:`plain` text) and how many edits it has.

    An item is found if a part of the text equals it but for ``edit_rate`` of its characters, white space and
    case aside. Items with fewer than ``q`` characters must stand in it unchanged, as whole words or lines. Items
    without id or text are left out. Repeated items are found each. A null text counts as empty and holds nothing. Repeated rows get equal
    matches; an existing column of that name is replaced.

    The benchmark is a stated query set against all documents. It is shipped in blocks of about ``BLOCK_CHARS``
    characters. All blocks are looked up in one scan of the documents, each in a Python worker of its own, so a machine needs
    memory for the whole benchmark.
    """
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).dropna()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // BLOCK_CHARS + 1
    found = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex.build([tuple(r) for r in rows], q, edit_rate))
        found.append(_matcher(index, q)(F.coalesce(F.col(text_col), F.lit(""))))
    return docs.withColumn("benchmark_matches", F.concat(*found) if len(found) > 1 else found[0])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document: ``doc_id, item_id, end, edits``."""
    found = with_benchmark_matches(
        read_corpus(spark, folder, "documents").select("doc_id", "text"), read_corpus(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("benchmark_matches").alias("m")).select("doc_id", "m.*")
