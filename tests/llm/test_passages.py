"""Removal of passages that earlier documents hold, against all windows in a dictionary."""

from __future__ import annotations

import random

from riskfold.llm import passages


def plain_kept(rows: list[tuple], length: int) -> list[tuple]:
    first: dict[tuple, int] = {}
    for doc_id, text in rows:
        words = (text or "").split()
        for i in range(len(words) - length + 1 if doc_id is not None else 0):
            window = tuple(words[i : i + length])
            first[window] = min(first.get(window, doc_id), doc_id)
    result = []
    for doc_id, text in rows:
        words, gone = (text or "").split(), set()
        for i in range(len(words) - length + 1 if doc_id is not None else 0):
            if first[tuple(words[i : i + length])] < doc_id:
                gone |= set(range(i, i + length))
        result.append((str(doc_id), len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(result)


def test_same_words_as_all_windows(spark):
    draw = random.Random(4)
    prose = [draw.choice("ab") if k % 900 < 60 else f"w{draw.randrange(500)}" for k in range(6_000)]
    rows = []
    for doc_id in range(70):
        parts = []
        for _ in range(draw.randrange(1, 5)):
            start = draw.randrange(len(prose))
            parts += prose[start : start + draw.randrange(5, 160)]
            parts += [f"own{draw.randrange(10**6)}"] * draw.randrange(3)
        rows.append((doc_id, " ".join(parts)))
    same = " ".join(prose[100:200])
    rows += [(80, same), (81, same), (81, same), (None, same), (None, None), (82, None), (83, ""), (84, "same " * 120), (85, "same " * 90)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as path", "'x' as known", "2 as first")
    for length in (20, 50):
        found = passages.without_known_passages(documents.repartition(6), length).collect()
        assert sorted((str(r.document.doc_id), r.n_words, r.n_removed, r.kept) for r in found) == plain_kept(rows, length)
        assert all(r.n_removed == sum(s.end - s.start for s in r.removed) for r in found)
    assert passages.without_known_passages(documents.limit(0)).count() == 0
