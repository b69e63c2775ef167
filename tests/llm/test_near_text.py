"""Near-duplicate groups against exact similarities of all pairs."""

from __future__ import annotations

import random

import numpy as np

from riskfold.llm.near_text import near_duplicates, shingles, sketches, without_near_copies


def test_sketches_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(1)
    base = rng.integers(1, 2**62, 900).astype(np.uint64)
    sets = [base[:600], base[150:750], np.zeros(0, np.uint64), base[:1]]
    rows = sketches(sets, [np.ones(len(s)) for s in sets], 4000)
    assert abs((rows[0] == rows[1]).mean() - 450 / 750) < 0.03
    assert not rows[2].any() and (rows[3] == base[0]).all()


def test_sketches_follow_weights():
    elements = np.array([11, 22, 33], np.uint64)
    rows = sketches([elements], [np.array([6.0, 3.0, 1.0])], 6000)
    assert np.allclose([(rows == e).mean() for e in elements], [0.6, 0.3, 0.1], atol=0.03)


def edited(rng: random.Random, text: str, changes: int) -> str:
    found = text.split()
    for _ in range(changes):
        found[rng.randrange(len(found))] = f"changed{rng.randrange(10**6)}"
    return " ".join(found)


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = {}
    for family in range(12):
        base = " ".join(f"word{rng.randrange(4000)}" for _ in range(rng.choice([4, 30, 150, 400])))
        for _ in range(8):
            texts[len(texts)] = edited(rng, base, rng.choice([0, 0, 1, 3, 8]))
    texts |= {500: "", 501: None, 502: "", 503: "?!", 504: "One, TWO", 505: "one two", 506: "same line " * 300}
    documents = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, band int")
    sets = {i: set(shingles((t or "").encode())[0].tolist()) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in range(len(texts)):
        before = dict(group)
        for i in texts:
            for j in texts:
                if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
        if before == group:
            break
    rows = near_duplicates(documents).collect()
    assert {r.doc_id: r.group_id for r in rows} == group
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert {r.doc_id for r in rows if r.kept} == set(group.values())
    assert near_duplicates(documents.limit(0)).count() == 0


def test_one_row_stays_of_repeated_and_missing_ids(spark):
    first, second, third = (" ".join(f"{name}{i}" for i in range(60)) for name in ("red", "green", "blue"))
    rows = [(7, first), (7, first), (None, first), (8, second), (8, third), (None, third + " more"), (None, "only here"), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates(documents).collect()
    assert sorted((r.doc_id or 0, r.group_id or 0, r.kept) for r in found) == [
        (0, 0, True), (0, 0, True), (0, 7, False), (0, 8, False), (7, 7, False), (7, 7, True), (8, 8, True), (8, 8, True),
    ]
    kept = [tuple(r) for r in without_near_copies(documents).collect()]
    assert sorted(kept, key=str) == sorted([(7, first), (8, second), (8, third), (None, "only here"), (None, None)], key=str)
