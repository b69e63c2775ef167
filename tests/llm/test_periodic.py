"""Periodic runs of words, against a search that tries every period."""

from __future__ import annotations

import numpy as np
import pytest

from riskfold.llm import periodic


def plain_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for place in range(len(words) - period + 1):
            if place == len(words) - period or words[place] != words[place + period]:
                length = place - start + period
                if length >= max(least, 2 * period):
                    found.setdefault((start, length), period)
                start = place + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_transform_is_exact():
    rows = np.random.default_rng(1).integers(0, periodic.PRIME, (3, 16)).astype(np.uint64)
    assert np.array_equal(periodic.transform(periodic.transform(rows), inverse=True), rows)


@pytest.mark.parametrize("letters", [1, 2, 3, 5, 400])
def test_same_runs_as_every_period_tried(letters):
    random = np.random.default_rng(letters)
    for size in [*range(9, 40), 77, 150, 301]:
        words = random.integers(0, letters, size)
        start, period = random.integers(0, size // 2), random.integers(1, size // 3)
        words[start:] = words[start + np.arange(size - start) % period] if size % 3 else words[start:]
        if size % 2:
            words[-1] = letters
        least = int(random.integers(10, 14))
        assert [tuple(run) for run in periodic.find_runs(words, least).tolist()] == plain_runs(words.tolist(), least)


def test_coincident_sums_are_settled(monkeypatch):
    monkeypatch.setattr(periodic._Repeats, "alike", lambda self, first, distance, length: np.ones(len(first), bool))
    words = np.array([*range(10), *[50, 51, 52] * 6, *range(20, 40)])
    assert periodic.find_runs(words).tolist() == [[10, 18, 3]]


def test_documents(spark):
    line = "made up line of a test \t"
    rows = [
        (1, None, "a"), (1, "", "b"), (None, line * 4 + "end", "c"), (2, "no word  comes back", "d"), (2, "x " * 200_000, "e"),
        (2, "x " * 200_000, "e"),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {(row.document.doc_id, row.document.runs): row for row in periodic.with_runs(documents).collect()}
    assert [tuple(run) for run in found[None, "c"].runs] == [(0, 24, 6)]
    assert found[None, "c"].collapsed == "made up line of a test end"
    assert found[1, "a"].runs == found[1, "b"].runs == [] and found[1, "a"].collapsed == found[1, "b"].collapsed == ""
    assert found[2, "d"].collapsed == "no word comes back"
    assert [tuple(run) for run in found[2, "e"].runs] == [(0, 200_000, 1)] and found[2, "e"].collapsed == "x"
    assert periodic.with_runs(documents.limit(0)).count() == 0
