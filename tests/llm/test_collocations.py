"""Collocations against a plain count over all phrases, also when fingerprints collide."""

import random
import re
from collections import Counter, defaultdict

import pytest

from feedyard.llm import collocations as C

SCHEMA = "doc_id long, text string, lang string, phrase string, count string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, max_words, min_count, top, inside=50):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        found = [p for p, a in f.items() if len(p) > 1 and a >= min_count]
        kept = []
        for p in found:
            a = f[p]
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            longer = [q for q in found if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) and 100 * f[q] >= inside * a]
            if not longer:
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top], 1)}
    return out


def made_up_rows():
    """Random words of few kinds, so phrases repeat, with odd separators, languages and texts."""
    rng = random.Random(8)
    words = ["a", "B", "b", "É", "é", "new", "york", "New", "x\x1cy", "$", "ß", "w" * 3000]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\x0b", "! ", " ;"]
    def text(n):
        return "".join(rng.choices(words, [9, 5, 5, 4, 4, 9, 9, 3, 2, 2, 2, .02])[0] + rng.choice(gaps) for _ in range(n))
    rows = [(text(rng.randrange(60)), rng.choice(["en", "en", "fr", None, "und"])) for _ in range(300)]
    return rows + [("new york new york city", "en")] * 40 + [(None, "en"), ("", None), (" . ", "xx"), (text(9000), "en")]


@pytest.mark.parametrize("bits,max_words,top", [(64, 3, 2000), (64, 4, 7), (9, 3, 50)])
def test_collocations_match_a_plain_count(spark, monkeypatch, bits, max_words, top):
    monkeypatch.setattr(C, "WORDS_PER_PART", 2000)
    monkeypatch.setattr(C, "BYTES_AT_ONCE", 5000)
    rows = made_up_rows()
    frame = spark.createDataFrame([(i, t, lang, "x", "y") for i, (t, lang) in enumerate(rows)], SCHEMA)
    got = C.collocations(frame, max_words=max_words, top=top, fingerprint_bits=bits).collect()
    want = plain_collocations(rows, max_words, 10, top)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_empty_table(spark):
    assert C.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
