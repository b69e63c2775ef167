"""Suffix arrays and removed repeats against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from riskfold.llm.substrings import remove_repeats, repeat_report
from riskfold.llm.suffix_array import suffix_array


def test_suffix_arrays_are_sorted():
    rng = random.Random(2)
    for _ in range(3000):
        symbols = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randrange(16))]
        assert suffix_array(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def by_hand(texts: list[str | None], length: int = 200) -> list[tuple]:
    raw = [(t or "").encode() for t in texts]
    counts = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    rows = []
    for t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = len([run for run in bytes(gone).split(b"\0") if run])
        rows.append((len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return rows


def odd_texts() -> list[str | None]:
    """Texts that share passages of just under, at and over 200 bytes, periodic ones and copies."""
    rng = random.Random(4)

    def fresh(n: int) -> str:
        return "".join(rng.choice("abcdefgh é") for _ in range(n))[:n]

    shared = [fresh(n) for n in (150, 199, 200, 201, 260, 500)]
    texts: list[str | None] = [None, "", "short", "a" * 199, "b" * 200, "c" * 201, "xyz" * 150, fresh(900)]
    for _ in range(60):
        texts.append("".join(fresh(rng.randrange(150)) + rng.choice(shared) for _ in range(rng.randrange(1, 4))))
    cut = fresh(700)
    return [*texts, cut, cut, cut[100:400] + fresh(50), fresh(30) + cut[250:650], cut[:230], fresh(5) + "d" * 450]


def test_equals_brute_force(spark):
    texts = odd_texts()
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, repeats string")
    rows = {r.doc_id: r for r in repeat_report(documents.repartition(5)).collect()}
    expected = by_hand(texts)
    assert len(rows) == len(texts)
    for number, row in enumerate(expected):
        r = rows[number]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == row, number


def test_texts_keep_what_is_left(spark):
    passage = "é" * 150
    rows = [(1, f"one {passage} end", 7), (2, f"{passage}.", None), (3, None, 1), (None, "left alone", 2)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n long")
    found = {r.doc_id: (r.text, r.n) for r in remove_repeats(documents).collect()}
    assert found == {1: ("one  end", 7), 2: (".", None), 3: (None, 1), None: ("left alone", 2)}
    assert remove_repeats(documents.limit(0)).count() == 0
