"""Held-out accuracy of the classifiers on made-up texts, and their results for odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskfold.llm import language, quality, toxicity
from riskfold.llm.boosting import fit_boosted_trees

ODD = [(9000, None), (9001, ""), (9002, "123 ?!"), (None, "some words"), (9003, "word " * 40_000)]


def texts(spark, kinds: dict, n: int = 240):
    """Made-up texts: ``kinds`` has the syllables of each label; every fourth text has no label."""
    rng = random.Random(6)
    rows = []
    for i in range(n):
        label = rng.choice(list(kinds))
        parts = ["".join(rng.choices(kinds[label], k=rng.randrange(1, 4))) for _ in range(rng.randrange(20, 60))]
        rows.append((i, " ".join(parts), label))
    schema = f"doc_id long, text string, label {'int' if 0 in kinds else 'string'}"
    return spark.createDataFrame(rows + [(*odd, None) for odd in ODD], schema)


def accuracy(documents, column) -> float:
    rows = documents.where("doc_id % 4 = 0 and label is not null").select("label", column.alias("found")).collect()
    return float(np.mean([r.label == r.found for r in rows]))


def test_languages(spark):
    documents = texts(spark, {"aa": ["ka", "to", "mi"], "bb": ["scht", "ung", "ei"], "cc": ["é", "aux", "ou"]})
    model = language.fit_language(documents.where("doc_id % 4 <> 0"), "label", sample_rows=150, landmarks=40)
    assert accuracy(documents, language.language_of(model)["lang"]) > 0.95
    odd = {r.doc_id: r.found for r in documents.where("label is null").select("doc_id", language.language_of(model).alias("found")).collect()}
    assert all((odd[i].lang, odd[i].score) == ("und", 0.0) for i in (9000, 9001, 9002))
    assert odd[9003].lang != "und" and 0 <= odd[9003].score <= 1
    untaught = language.fit_language(documents.limit(0), "label")
    assert {r[0] for r in documents.select(language.language_of(untaught)["lang"]).collect()} == {"und"}


@pytest.mark.parametrize("fit, score", [
    (toxicity.fit_toxicity, toxicity.with_toxicity),
    (quality.fit_quality, lambda documents, model: documents.withColumn("score", quality.quality_score(model))),
])
def test_two_labels(spark, fit, score):
    documents = texts(spark, {0: ["ka", "to", "mi"], 1: ["ka", "to", "MI!", "$$ "]})
    labels = documents.where("doc_id % 4 <> 0 or doc_id is null").select("doc_id", "label")
    model = fit(documents.select("doc_id", "text"), labels, "label")
    scored = score(documents, model)
    assert accuracy(scored, (F.col("score") >= 0.5).cast("int")) > 0.9
    assert scored.count() == documents.count()
    assert all(0 <= r[0] <= 1 for r in scored.select("score").collect())
    untaught = fit(documents.select("doc_id", "text"), labels.limit(0), "label")
    assert len({round(r[0], 9) for r in score(documents, untaught).select("score").collect()}) == 1


def test_toxicity_tells_long_words_of_other_scripts_apart(spark):
    """The made-up words of both labels have the same letters, and the same sequences of four but for a few."""
    documents = texts(spark, {0: ["адад дада ", "ддаа аадд "], 1: ["адда дада ", "даад аадд "]}, 400)
    labels = documents.where("doc_id % 4 <> 0").select("doc_id", "label")
    model = toxicity.fit_toxicity(documents.select("doc_id", "text"), labels, "label")
    assert accuracy(toxicity.with_toxicity(documents, model), (F.col("score") >= 0.5).cast("int")) > 0.95


def test_words_without_gaps_count_by_pairs():
    def codes(text: str) -> list[int]:
        return toxicity.word_codes(text.encode()).tolist()

    assert codes("One, two") == codes("one") + codes("TWO") and len(codes("слово é")) == 2
    assert codes("你好吗")[:2] == [codes("你好")[0], codes("好吗")[0]]
    assert codes("") == codes("?!") == []


def test_smoothed_ratios_equal_a_plain_calculation():
    rng = np.random.default_rng(8)
    size, discount = 1 << toxicity.BITS, toxicity.DISCOUNT
    places = rng.choice(size**4, 3_000, replace=False) % size**2 * 37 % size**4
    toxic, ordinary, rest = (np.zeros(size**4) for _ in range(3))
    for counts in (toxic, ordinary, rest):
        np.add.at(counts, rng.choice(places, 900), 1)
    corpus = toxic + ordinary + rest

    def seen(counts) -> dict[tuple, int]:
        return {tuple(place // size**k % size for k in (3, 2, 1, 0)): int(counts[place]) for place in np.flatnonzero(counts).tolist()}

    def chance(counts: dict[tuple, int], word: tuple, shorter) -> float:
        same = {k: c for k, c in counts.items() if k[:-1] == word[:-1]}
        total = sum(same.values())
        return (max(same.get(word, 0) - discount, 0) + discount * len(same) * shorter(word[1:])) / total if total else shorter(word[1:])

    levels = [set(seen(corpus))]
    contexts = []
    for _ in range(3):
        found: dict[tuple, int] = {}
        for word in levels[-1]:
            found[word[1:]] = found.get(word[1:], 0) + 1
        contexts.append(found)
        levels.append(set(found))

    def shared(word: tuple) -> float:
        return chance(contexts[3 - len(word)], word, shared) if word else 1 / size

    ratios = toxicity.log_ratios(toxic, ordinary, corpus)
    for place in [*places[:60].tolist(), 5, size**4 - 1]:
        word = tuple(place // size**k % size for k in (3, 2, 1, 0))
        expected = np.log(chance(seen(toxic), word, shared) / chance(seen(ordinary), word, shared))
        assert abs(ratios[place] - expected) < 1e-5

    found = toxicity.word_log_ratios(np.array([3, 0, 1]), np.array([1, 2, 0]), np.array([10, 6, 4]))
    toxic_chance = [(2.25 + 1.5 * 0.5) / 4, 1.5 * 0.3 / 4, (0.25 + 1.5 * 0.2) / 4]
    ordinary_chance = [(0.25 + 1.5 * 0.5) / 3, (1.25 + 1.5 * 0.3) / 3, 1.5 * 0.2 / 3]
    assert np.allclose(found, np.log(np.array(toxic_chance) / ordinary_chance))


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(3000, 5))
    labels = ((rows[:, 1] > 0) ^ (rows[:, 3] > 0.5)).astype(float)
    model = fit_boosted_trees(rows[:2000], labels[:2000])
    assert ((model.probabilities(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.95


def test_the_most_frequent_word_counts_wherever_it_starts():
    place = len(quality.BYTE_CLASSES) + quality.OTHER_STATISTICS.index("common_word")
    assert quality.text_statistics(b"one two three four four four four four")[place] == 5 / 8
