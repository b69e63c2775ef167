"""Phrases that stand together, against plain counts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from riskfold.llm import collocations


def plain_collocations(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            found["n"] += len(words)
            found.update(tuple(words[i : i + size]) for size in (1, 2, 3) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        n, scored = found.pop("n"), []
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        for phrase, a in candidates.items():
            inside = (p for p in candidates if len(p) > len(phrase) and phrase in (p[:-1], p[1:]))
            if any(100 * candidates[p] >= 50 * a for p in inside):
                continue
            score, _, l, r = min((10**6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k, found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        result += [(lang, k, p.decode(), -a, l, r, n, -s) for k, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def test_three_way_partitions_count_rows():
    draw = np.random.default_rng(2)
    for size in (0, 1, 2, 500, 3_000):
        words, times = draw.integers(0, 7, (size, 3)).astype(np.uint64), draw.integers(1, 4, size)
        expected = Counter()
        for row, count in zip(map(tuple, words.tolist()), times.tolist()):
            expected[row] += count
        found, counts = collocations.frequent_phrases(words, times, 9)
        assert dict(zip(map(tuple, found.tolist()), counts.tolist())) == {row: c for row, c in expected.items() if c >= 9}


def test_same_phrases_as_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "GROUP_SUFFIXES", 200)
    draw = random.Random(5)
    words = ["the", "The", "of", "bank", "Ünder", "ünder", "a b", "x|y", "new", "york", "city", ""]
    rows = [
        (draw.choice(["en", "de", None]), "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", "  ", ". ", "\n", "!"]) for _ in range(150)))
        for _ in range(60)
    ]
    rows += [("en", "new york city " * 30), ("en", "new york city " * 30), ("en", None), ("fr", ""), ("und", "the bank of the bank, " * 12)]
    documents = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as word", "2 as w1", "'x' as phrase")
    for top in (4, 2_000):
        found = sorted(map(tuple, collocations.collocations(documents.repartition(5), top=top).collect()))
        assert found == plain_collocations(rows, 10, top)
    assert collocations.collocations(documents.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3 * 10**12 + 1, 4 * 10**12 + 3, 9 * 10**12 + 7
    frame = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    score = frame.select(collocations._score(*(frame[c] for c in "alr"))).first()[0]
    assert score == 10**6 * a * a // (left * right)
