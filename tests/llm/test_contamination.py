"""Benchmark passages against a plain search through every window."""

from __future__ import annotations

import re

from riskfold.llm.contamination import find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


ITEMS = [
    (1, "one two three four five six seven eight nine ten eleven twelve"),
    (2, "Short ITEM, here!"),
    (10, "three four five six seven eight nine ten eleven twelve thirteen"),
    (4, None),
    (5, "..."),
    (None, "an item without any id"),
    (6, "émile éric"),
]
TEXTS = [
    "One two; three-four five six seven eight\nnine ten eleven twelve thirteen.",
    "Ünd so: short item here, short item here and Short item, HERE",
    "one two three four five six seven eight nine",
    "xx an item without any id yy",
    "É mile émile éric émile",
    "",
    None,
    "short item here " * 400,
]


def by_hand(text: str | None) -> tuple:
    found = WORD.findall(lower(text or ""))
    hit, ids = set(), set()
    for item_id, item in ITEMS:
        known = WORD.findall(lower(item or ""))
        for i in range(max(len(known) - 10, 0) + 1 if known else 0):
            window = known[i : i + 10]
            for j in range(len(found) - len(window) + 1):
                if found[j : j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    ids |= {str(item_id)} if item_id is not None else set()
    return len(found), len(hit), sorted(ids)


def check(spark, **options):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, found string")
    benchmark = spark.createDataFrame([(*item, 1) for item in ITEMS], "item_id long, text string, doc_id long")
    for row in find_passages(documents, benchmark, **options).collect():
        found = row.found
        assert (found.n_words, found.n_hit, found.items) == by_hand(row.text)
        covered = [WORD.findall(lower(row.text[a:b])) for a, b in zip(found.starts, found.ends)]
        assert sum(map(len, covered)) == found.n_hit


def test_equals_a_plain_search(spark):
    check(spark)


def test_a_benchmark_in_several_blocks_gives_the_same(spark):
    check(spark, block_bytes=40)


def test_no_items_and_no_documents(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert [r.found.n_hit for r in find_passages(documents, benchmark).collect()] == [0]
    assert find_passages(documents.limit(0), benchmark).count() == 0
