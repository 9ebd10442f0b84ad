"""Phrase collocation mining: word sequences that occur together far more often than their parts would suggest.

1. Fingerprints: running polynomial sums over the bytes of many texts give the hash of any word sequence by one
   subtraction (Rabin-Karp), so texts are never cut into strings.
2. Counts: single words first, then longer and longer phrases. A phrase is only looked at if both phrases one
   word shorter are frequent; a bitmap of fixed size tells that.
3. Only fingerprints are shuffled, each with its count and a pointer to a document that holds the phrase.
4. The texts of frequent phrases are read where the pointers lead. A second hash shows when different phrases
   met under one fingerprint; those are counted again by their text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedyard.llm.text import HASH_STEP, chunks, read_corpus
from feedyard.session import stage

BYTES_AT_ONCE = 1 << 19
PHRASES_AT_ONCE = 1_500_000  # held by a task before they are sent on
WORDS_PER_PART = 1_000_000  # of the corpus, for each part into which fingerprints are divided
FILTER_BITS = 27  # the bitmap of frequent fingerprints takes 2**27 bits, 16 MB, whatever the corpus holds

_KIND = np.zeros(256, np.uint8)  # 0: part of a word
_KIND[list(b" \t")], _KIND[list(b".,;:!?\n\x0b\x0c\r")] = 1, 2  # between words; between pieces of text


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(HASH_STEP)
    return x ^ (x >> np.uint64(29))


_VALUE_OF_BYTE = _mixed(_mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(HASH_STEP)))
_BASES = (HASH_STEP, 0xD1342543DE82EF95)  # odd numbers: they have an inverse among 64-bit numbers


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS = [(_powers(b, 2 * BYTES_AT_ONCE), _powers(pow(b, -1, 2**64), 2 * BYTES_AT_ONCE)) for b in _BASES]


class Phrases:
    """All word sequences of some texts. ``seeds`` keeps equal phrases of texts with different seeds apart."""

    def __init__(self, texts: list[bytes], seeds: np.ndarray, fingerprint_bits: int = 64):
        data = np.frombuffer((b"\n".join(texts) + b"\n").lower(), np.uint8)
        kind = _KIND[data]
        edges = np.flatnonzero(np.diff(kind == 0, prepend=False))
        begin, end = edges[::2], edges[1::2]
        self.owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), begin, side="right")
        self.piece = np.cumsum(kind == 2)[begin]
        # The texts again with one space behind each word, so equal phrases are equal bytes.
        kept = kind == 0
        kept[end] = True
        self.text = np.where(kind == 0, data, np.uint8(32))[kept]
        self.end = np.cumsum(end - begin + 1) - 1
        self.begin = self.end - (end - begin)
        self.seeds = seeds.astype(np.uint64)[self.owner]
        self.drop = np.uint64(64 - fingerprint_bits)
        self.sums = []
        for base, (up, down) in zip(_BASES, _POWERS):
            if len(self.text) > len(up):
                up, down = _powers(base, len(self.text)), _powers(pow(base, -1, 2**64), len(self.text))
            sums = np.cumsum(_VALUE_OF_BYTE[self.text] * up[:len(self.text)], dtype=np.uint64)
            self.sums.append((np.concatenate([np.zeros(1, np.uint64), sums]), down))

    def places(self, n: int) -> np.ndarray:
        """First words of the sequences of ``n`` words that lie within one piece of text."""
        last = self.piece[n - 1:]
        return np.flatnonzero(self.piece[:len(last)] == last)

    def hashes(self, first: np.ndarray, n: int, which: int = 0) -> np.ndarray:
        """Fingerprints (``which=0``) or check values (1) of the ``n`` words from each place on."""
        sums, down = self.sums[which]
        begin = self.begin[first]
        found = _mixed((sums[self.end[first + n - 1]] - sums[begin]) * down[begin] + self.seeds[first])
        return found >> self.drop << self.drop if which == 0 else found.astype(np.uint32)

    def words(self, first: int, n: int) -> str:
        return self.text[self.begin[first]:self.end[first + n - 1]].tobytes().decode()


def phrases_of(batches, fingerprint_bits: int):
    """Cut Arrow batches with columns ``seed`` and ``text`` into :class:`Phrases` of bounded size. Yields the rows as well."""
    for batch in batches:
        for low, high in chunks(pc.binary_length(batch["text"]).to_pylist(), BYTES_AT_ONCE):
            part = batch.slice(low, high - low)
            yield part, Phrases(part["text"].cast(pa.binary()).to_pylist(), part["seed"].to_numpy(), fingerprint_bits)


def arrow(rows: pd.DataFrame) -> pa.RecordBatch:
    return pa.RecordBatch.from_pandas(rows, preserve_index=False)


def frequent_fingerprints(frequent: DataFrame) -> np.ndarray:
    """A bitmap of ``2**FILTER_BITS`` bits: those at the first bits of each fingerprint in ``frequent`` are set."""
    spot = F.shiftrightunsigned("fingerprint", 64 - FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(fingerprint, {64 - FILTER_BITS}) & 63 AS int))")
    found = frequent.groupBy(F.shiftrightunsigned(spot, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(2 ** (FILTER_BITS - 6), np.uint64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def is_set(bitmap: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    spot = fingerprints >> np.uint64(64 - FILTER_BITS)
    return (bitmap[spot >> np.uint64(6)] >> (spot & np.uint64(63)) & np.uint64(1)).astype(bool)


def count_phrases(rows: DataFrame, n: int, shorter, parts: int, min_count: int, fingerprint_bits: int) -> DataFrame:
    """``fingerprint, count, clash, doc`` of the phrases of ``n`` words with ``min_count`` occurrences or more.

    ``shorter`` is the broadcast bitmap of those one word shorter, or None. ``clash`` tells that different phrases met
    under the fingerprint. Each task adds up equal phrases, then sends fingerprints and their counts as
    arrays, one for each of ``parts`` ranges, so a phrase however common arrives once from each task.
    """

    def packed(fingerprints, checks, owners):
        order = np.argsort(fingerprints, kind="stable")
        fingerprints, checks, owners = fingerprints[order], checks[order], owners[order]
        new = np.flatnonzero(np.append(True, (np.diff(fingerprints) != 0) | (np.diff(checks) != 0)))
        counts = np.diff(np.append(new, len(order))).astype(np.uint32)
        fingerprints, checks, owners = fingerprints[new], checks[new], owners[new]
        part = (fingerprints >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        out = []
        for low, high in zip(cuts, cuts[1:]):
            docs, owner = np.unique(owners[low:high], return_inverse=True)
            out.append((int(part[low]), fingerprints[low:high].tobytes(), checks[low:high].tobytes(),
                        counts[low:high].tobytes(), owner.astype(np.uint32).tobytes(), docs.tobytes()))
        return arrow(pd.DataFrame(out, columns=["part", "fingerprints", "checks", "counts", "owners", "docs"]))

    def count(batches):
        held, size = [], 0
        for part, phrases in phrases_of(batches, fingerprint_bits):
            first = phrases.places(n)
            if shorter is not None:
                known = phrases.places(n - 1)
                often = np.zeros(len(phrases.begin) + 1, bool)
                often[known] = is_set(shorter.value, phrases.hashes(known, n - 1))
                first = first[often[first] & often[first + 1]]
            held.append((phrases.hashes(first, n), phrases.hashes(first, n, 1), part["doc"].to_numpy()[phrases.owner[first]]))
            size += len(first)
            if size >= PHRASES_AT_ONCE:
                yield packed(*map(np.concatenate, zip(*held)))
                held, size = [], 0
        if size:
            yield packed(*map(np.concatenate, zip(*held)))

    def add_up(part: pd.DataFrame) -> pd.DataFrame:
        columns = [np.concatenate([np.frombuffer(b, kind) for b in part.pop(name)])
                   for name, kind in (("fingerprints", np.uint64), ("checks", np.uint32), ("counts", np.uint32))]
        docs = np.concatenate([np.frombuffer(d, np.int64)[np.frombuffer(o, np.uint32)] for d, o in zip(part["docs"], part["owners"])])
        order = np.argsort(columns[0], kind="stable")
        fingerprints, checks, counts = (c[order] for c in columns)
        new = np.flatnonzero(np.append(True, np.diff(fingerprints) != 0))
        total = np.add.reduceat(counts, new, dtype=np.int64)
        often = total >= min_count
        return pd.DataFrame({
            "fingerprint": fingerprints[new].view(np.int64), "count": total, "doc": np.minimum.reduceat(docs[order], new),
            "clash": np.minimum.reduceat(checks, new) != np.maximum.reduceat(checks, new)})[often]

    sent = rows.select("doc", "seed", "text").mapInArrow(count, "part long, fingerprints binary, checks binary, counts binary, owners binary, docs binary")
    return sent.groupBy("part").applyInPandas(add_up, "fingerprint long, count long, doc long, clash boolean")


def read_phrases(rows: DataFrame, frequent: DataFrame, fingerprint_bits: int) -> DataFrame:
    """``lang, words, phrase, count``: the frequent phrases as text, read in the documents that their pointers name."""

    def read(batches):
        for part, phrases in phrases_of(batches, fingerprint_bits):
            words, wanted, counts = (part[c].flatten().to_numpy() for c in ("words", "fingerprints", "counts"))
            langs = part["lang"].take(pc.list_parent_indices(part["words"]))
            for n in np.unique(words).tolist():
                first = phrases.places(n)
                hashes = phrases.hashes(first, n).view(np.int64)
                order = np.argsort(hashes, kind="stable")
                asked = np.flatnonzero(words == n)
                at = np.searchsorted(hashes, wanted[asked], sorter=order)
                asked, at = asked[at < len(order)], order[at[at < len(order)]]
                found = hashes[at] == wanted[asked]
                asked, at = asked[found], first[at[found]]
                yield pa.RecordBatch.from_arrays([
                    langs.take(pa.array(asked)), pa.array(words[asked]), pa.array(wanted[asked]), pa.array(counts[asked]),
                    pa.array([phrases.words(i, n) for i in at.tolist()], pa.string())], ["lang", "words", "fingerprint", "count", "phrase"])

    wanted = frequent.groupBy("doc").agg(F.collect_list(F.struct("words", "fingerprint", "count")).alias("wanted"))
    found = rows.join(wanted, "doc").select(
        "lang", "seed", "text", "wanted.words", F.col("wanted.fingerprint").alias("fingerprints"), F.col("wanted.count").alias("counts"),
    ).mapInArrow(read, "lang string, words int, fingerprint long, count long, phrase string")
    # Repeated rows, and documents that share a number, may give a phrase more than once.
    return found.dropDuplicates(["words", "fingerprint"]).drop("fingerprint")


def count_texts(rows: DataFrame, clashes: DataFrame, min_count: int, fingerprint_bits: int) -> DataFrame:
    """``lang, words, phrase, count`` of the phrases whose fingerprints are in ``clashes``, counted by their text."""
    sizes = [r.words for r in clashes.select("words").distinct().collect()]
    bitmaps = {n: rows.sparkSession.sparkContext.broadcast(frequent_fingerprints(clashes.filter(F.col("words") == n))) for n in sizes}

    def count(batches):
        for part, phrases in phrases_of(batches, fingerprint_bits):
            out, langs = [], part["lang"].to_pylist()
            for n, bitmap in bitmaps.items():
                first = phrases.places(n)
                hashes = phrases.hashes(first, n)
                hit = is_set(bitmap.value, hashes)
                out += [(langs[phrases.owner[i]], n, h, phrases.words(i, n))
                        for i, h in zip(first[hit].tolist(), hashes[hit].view(np.int64).tolist())]
            if out:
                yield arrow(pd.DataFrame(out, columns=["lang", "words", "fingerprint", "phrase"]).astype({"words": "int32"}))

    found = rows.select("lang", "seed", "text").mapInArrow(count, "lang string, words int, fingerprint long, phrase string").groupBy(
        "lang", "words", "fingerprint", "phrase").agg(F.count("*").alias("count")).filter(F.col("count") >= min_count)
    return found.join(clashes, ["words", "fingerprint"], "left_semi").select("lang", "words", "count", "phrase")


def frequent_phrases(docs: DataFrame, total_words: int, max_words: int, min_count: int, fingerprint_bits: int = 64) -> DataFrame:
    """``lang, words, phrase, count`` of all phrases of 1 to ``max_words`` words with at least ``min_count`` occurrences.
    ``docs`` has ``lang, text``."""
    rows = docs.select("lang", "text", F.xxhash64("text", "lang").alias("doc"), F.xxhash64("lang").alias("seed"))
    parts, shorter, levels = total_words // WORDS_PER_PART + 1, None, []
    for n in range(1, max_words + 1):
        level = stage(count_phrases(rows, n, shorter, parts, min_count, fingerprint_bits), f"phrases-of-{n}")
        levels.append(level.withColumn("words", F.lit(n)))
        if n < max_words:
            shorter = docs.sparkSession.sparkContext.broadcast(frequent_fingerprints(level))
    frequent = levels[0]
    for level in levels[1:]:
        frequent = frequent.unionByName(level)
    phrases = read_phrases(rows, frequent.filter("NOT clash"), fingerprint_bits)
    clashes = frequent.filter("clash").select("words", "fingerprint")
    if not clashes.isEmpty():
        phrases = phrases.unionByName(count_texts(rows, clashes, min_count, fingerprint_bits))
    return stage(phrases, "frequent-phrases")


def scored_phrases(phrases: DataFrame, max_words: int, inside_percent: int) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of the phrases of two words or more that no longer one takes the place of."""
    known = phrases.select("lang", "phrase", "count")
    words = F.split("phrase", " ")

    def joined(first, n):
        return F.array_join(F.slice(words, first, n), " ")

    cuts = phrases.filter("words > 1").select(
        "lang", "phrase", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"),
    ).withColumns({"head": joined(F.lit(1), F.col("k")), "rest": joined(F.col("k") + 1, F.size(words) - F.col("k"))})
    parted = cuts.join(known.toDF("lang", "head", "l"), ["lang", "head"]).join(known.toDF("lang", "rest", "r"), ["lang", "rest"])
    # Whole numbers of up to 38 digits; ``div`` cuts off what follows the point.
    score = F.expr("(cast(a AS decimal(16,0)) * cast(a AS decimal(16,0)) * 1000000BD) div "
                   "(cast(l AS decimal(19,0)) * cast(r AS decimal(19,0)))")
    scored = parted.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    spans = [(first, n) for n in range(2, max_words) for first in range(1, max_words - n + 2)]
    longer = phrases.filter("words > 2").select("lang", "count", F.size(words).alias("size"), F.explode(F.array(*[
        F.when((F.size(words) > n) & (F.size(words) >= first + n - 1), joined(F.lit(first), F.lit(n))) for first, n in spans
    ])).alias("phrase")) if spans else None
    if longer is None:
        return scored
    most = longer.filter("phrase IS NOT NULL").groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    return scored.join(most, ["lang", "phrase"], "left").filter(
        F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True))).drop("longer")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = 3, min_count: int = 10,
                 inside_percent: int = 50, top: int = 2000, fingerprint_bits: int = 64) -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Phrases are 2 to ``max_words`` words in a row with no punctuation between, A-Z lower-cased, that occur ``min_count``
    times or more (``a``). ``n`` counts all words of the language. A phrase can be cut into two parts that occur ``l``
    and ``r`` times; the cut with the lowest ``1000000 * a * a / (l * r)``, rounded down, gives ``score``, the earliest of equals.
    Phrases inside a longer one that has at least ``inside_percent`` of their occurrences are left out.

    Null texts have no words, a null language is ``und``, repeated rows count each. An empty table gives an empty
    result; other columns are ignored. ``fingerprint_bits`` is for tests: with few, phrases often share a fingerprint.
    """
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    totals = stage(rows.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(r"[^ \t.,;:!?\x0A-\x0D]+"))).alias("n")), "words-by-language")
    total_words = totals.agg(F.sum("n")).first()[0] or 0
    phrases = frequent_phrases(rows, total_words, max_words, min_count, fingerprint_bits)
    best = W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored_phrases(phrases, max_words, inside_percent).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language in the documents."""
    return collocations(read_corpus(spark, folder, "documents"))
