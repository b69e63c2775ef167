"""Toxicity from character and word models: is a text likelier among toxic or ordinary ones?

The character models are Kneser-Ney models of the next character after three others. Each class
has its own counts of the longest sequences; the shorter ones, which fill in
for what a class has not seen, are counted over the whole corpus and shared. So
a rare word counts by its familiar parts, and what both classes lack cancels out.
The word models are the same for whole words in any script that labelled texts hold;
how common these are in general is counted over the whole corpus, and shared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.tables import balanced_sample, prepare_workers, text_bytes
from riskfold.llm.words import NORMAL

#: Labelled documents that the class counts come from, half of each label. They also bound the words of the model.
SAMPLE_ROWS = 16_000
ORDER = 4
BITS = 5
DISCOUNT = 0.75
#: a-z are 1 to 26, non-ASCII letters a lead symbol and one of four others, and all else ends a word.
SYMBOLS = np.array(
    [
        b % 32 if 65 <= b <= 90 or 97 <= b <= 122 else 0 if b < 128 else 28 + b % 4 if b < 192 else 27
        for b in range(256)
    ],
    np.int32,
)


#: A random number for each byte of a word, and none for gaps.
BYTE_CODES = np.random.default_rng(1).integers(1, 2**63, 256).astype(np.uint64) * (np.arange(256) != 32).astype(np.uint64)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ToxicityModel(NamedTuple):
    """Log-likelihood ratios of character sequences and words, and how a text's ratios become a chance."""

    ratios: np.ndarray
    words: np.ndarray  # in ascending order
    word_ratios: np.ndarray
    slopes: tuple[float, float]
    offset: float


def word_codes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word of a text.

    Chinese and Japanese have no gaps between words; there every two neighbouring characters count as one.
    """
    symbols = np.frombuffer(b" " + text.translate(NORMAL) + b" ", np.uint8)
    unspaced = (symbols >= 0xE3) & (symbols <= 0xE9)  # first of three bytes
    after = np.append(np.zeros(3, bool), unspaced)[: len(symbols)]
    gap = symbols == 32
    starts = np.flatnonzero(~gap & (np.append(True, gap[:-1]) | unspaced | after))
    if not len(starts):
        return np.zeros(0, np.int64)
    lengths = np.diff(np.append(starts, len(symbols)))
    place = np.arange(starts[0], len(symbols)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(lengths.max(), MULTIPLIER))
    codes = np.add.reduceat(BYTE_CODES[symbols[starts[0] :]] * powers[place], starts - starts[0])
    paired = np.flatnonzero(unspaced[starts[:-1]] & unspaced[starts[1:]] & (lengths[:-1] == 3))
    pairs = codes[paired] * MULTIPLIER + codes[paired + 1]
    codes[paired] = pairs
    return codes.view(np.int64)


def sequences(text: bytes) -> np.ndarray:
    """Numbers of all sequences of ORDER symbols in a text, with one gap between words."""
    symbols = SYMBOLS[np.frombuffer(b" " + text + b" ", np.uint8)]
    symbols = symbols[np.append(True, (symbols[1:] != 0) | (symbols[:-1] != 0))]
    found = symbols[: max(len(symbols) - ORDER + 1, 0)]
    for place in range(1, ORDER):
        found = (found << BITS) | symbols[place : place + len(found)]
    return found


def log_ratios(toxic: np.ndarray, ordinary: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log of how much likelier each sequence's last symbol is among toxic texts."""
    shared = corpus
    shorter = []
    for _ in range(ORDER - 1):
        shared = (shared > 0).reshape(1 << BITS, -1).sum(0)  # symbols that a sequence was seen after
        shorter.append(shared)
    chance = np.full(1 << BITS, 1 / (1 << BITS))
    for counts in reversed(shorter):
        chance = _smoothed(counts, chance)
    return np.log(_smoothed(toxic, chance) / _smoothed(ordinary, chance)).astype(np.float32)


def _smoothed(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Chance of each sequence's last symbol: discounted counts, and the rest by the shorter sequence."""
    rows = counts.reshape(-1, 1 << BITS)
    total = rows.sum(1, keepdims=True)
    rest = np.where(total > 0, DISCOUNT * (rows > 0).sum(1, keepdims=True) / np.maximum(total, 1), 1)
    below = np.resize(shorter, rows.shape)
    return (np.maximum(rows - DISCOUNT, 0) / np.maximum(total, 1) + rest * below).ravel()


def _count_sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    size = 1 << (BITS * ORDER)
    counts = np.zeros((3, size), np.int64)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            np.add.at(counts[label], sequences(text), 1)
    seen = np.flatnonzero(counts.any(0))
    toxic, ordinary, rest = counts[1, seen], counts[0, seen], counts[2, seen]
    yield pd.DataFrame({"sequence": seen, "toxic": toxic, "ordinary": ordinary, "corpus": toxic + ordinary + rest})


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [word_codes(text) for text in batch["text"]]
        words, which = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_inverse=True)
        labels = np.repeat(batch["label"].to_numpy(), [len(f) for f in found])
        toxic, ordinary = (np.bincount(which[labels == label], minlength=len(words)) for label in (1, 0))
        yield pd.DataFrame({"word": words, "toxic": toxic, "ordinary": ordinary})


def _count_known(known: np.ndarray):
    """How often each of the ``known`` words occurs in the texts of one task."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, places_of = np.zeros(len(known) + 1, np.int64), _places(known)
        for batch in batches:
            found = np.concatenate([np.zeros(0, np.int64), *map(word_codes, batch["text"])])
            counts += np.bincount(places_of(found), minlength=len(counts))
        seen = np.flatnonzero(counts[:-1])
        yield pd.DataFrame({"place": seen, "corpus": counts[seen]})

    return count


def _places(known: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function from words to their places among the ``known`` ones; their number stands for others."""
    padded = np.append(known, 0)

    def places(words: np.ndarray) -> np.ndarray:
        found, which = np.unique(words, return_inverse=True)  # in order, a search stays close to the last
        place = np.searchsorted(known, found)
        return np.where(padded[place] == found, place, len(known))[which]

    return places


def word_log_ratios(toxic: np.ndarray, ordinary: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log of how much likelier each word is among toxic texts; what a class lacks is filled in from the corpus."""
    if not (toxic.any() and ordinary.any()):
        return np.zeros(len(corpus))
    shared = corpus / corpus.sum()

    def chance(counts: np.ndarray) -> np.ndarray:
        return (np.maximum(counts - DISCOUNT, 0) + DISCOUNT * (counts > 0).sum() * shared) / counts.sum()

    return np.log(chance(toxic) / chance(ordinary))


def _fit_words(texts: DataFrame, taught: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The words of the ``taught`` texts and their log-likelihood ratios."""
    sample = texts.join(F.broadcast(taught), "doc_id").select("text", "label")
    counted = sample.mapInPandas(_count_words, "word long, toxic long, ordinary long").groupBy("word")
    found = counted.agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).toArrow().sort_by("word")
    words, toxic, ordinary = (found[c].to_numpy() for c in ("word", "toxic", "ordinary"))
    counts = texts.select("text").mapInPandas(_count_known(words), "place long, corpus long").groupBy("place").agg(F.sum("corpus").alias("corpus")).toArrow()
    corpus = np.zeros(len(words))
    corpus[counts["place"].to_numpy()] = counts["corpus"].to_numpy()
    return words, word_log_ratios(toxic, ordinary, corpus)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = SAMPLE_ROWS
) -> ToxicityModel:
    """Count words and sequences over all documents, and by class over a bounded sample of ``labels``.

    A fifth of the sample is kept out of the class counts; it sets how evidence
    becomes a chance. Rows with a null id or label teach nothing, and repeated
    rows count as often as they stand. Without labels, or documents, every text
    gets the same score.
    """
    prepare_workers(documents.sparkSession)
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("doc_id").isNotNull())
    sample = balanced_sample(known, "label", "doc_id", sample_rows)
    kept_out = F.pmod(F.xxhash64("doc_id", F.lit("kept out")), F.lit(5)) == 0
    texts = documents.select("doc_id", text_bytes().alias("text"))
    counted = (
        texts.join(F.broadcast(sample.where(~kept_out)), "doc_id", "left")
        .select("text", F.coalesce("label", F.lit(2)).alias("label"))
        .mapInPandas(_count_sequences, "sequence long, toxic long, ordinary long, corpus long")
        .groupBy("sequence")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"), F.sum("corpus").alias("corpus"))
        .toArrow()
    )
    counts = np.zeros((3, 1 << (BITS * ORDER)))
    counts[:, counted["sequence"].to_numpy()] = [counted[c].to_numpy() for c in ("toxic", "ordinary", "corpus")]
    evidence = (log_ratios(*counts), *_fit_words(texts, sample.where(~kept_out)))

    shares = {row.label: row["count"] for row in known.where("label is not null").groupBy("label").count().collect()}
    checked = texts.join(F.broadcast(sample.where(kept_out)), "doc_id").select("label", _evidence_column(*evidence)("text").alias("found"))
    found = checked.select("label", "found.*").toArrow().to_pandas()
    return ToxicityModel(*evidence, *_fit_chance(found[["sequences", "words"]].to_numpy(), found["label"].to_numpy(), shares))


def _evidence_column(ratios: np.ndarray, words: np.ndarray, word_ratios: np.ndarray):
    """Log-likelihood ratios of a text over the root of its length, so that chance differences weigh the same."""
    by_place, places = np.append(word_ratios, 0), _places(words)

    @F.pandas_udf("sequences double, words double")
    def evidence(texts: pd.Series) -> pd.DataFrame:
        found = [(ratios[sequences(text)], by_place[places(word_codes(text))]) for text in texts]
        return pd.DataFrame([[r.sum(dtype=float) / np.sqrt(max(len(r), 1)) for r in both] for both in found], columns=["sequences", "words"])

    return evidence


def _fit_chance(evidence: np.ndarray, labels: np.ndarray, shares: dict[int, int]) -> tuple[tuple[float, ...], float]:
    """Logistic regression on the columns of evidence, each class weighted by its share of all labels.

    From the second half of the steps on, a label counts less the less likely it
    is, so that mislabelled texts do not flatten the curve.
    """
    if len(set(labels)) < 2:
        return (0.0,) * evidence.shape[1], float(np.log((shares.get(1, 0) + 0.5) / (shares.get(0, 0) + 0.5)))
    weights = np.array([shares[k] / (labels == k).sum() for k in labels])
    weights *= len(labels) / weights.sum()
    scale = np.maximum(evidence.std(0), 1e-9)
    inputs = np.column_stack([evidence / scale, np.ones(len(evidence))])
    found = np.zeros(inputs.shape[1])
    for step_number in range(80):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        trust = weights * (np.where(labels == 1, chance, 1 - chance) if step_number >= 40 else 1)
        slope = inputs.T @ (trust * (labels - chance)) - 0.1 * found
        curve = (inputs * (trust * chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(len(found))
        step = np.linalg.solve(curve, slope)
        found += step / max(1.0, np.abs(step).max())
    return tuple((found[:-1] / scale).tolist()), float(found[-1])


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns but ``text``, and ``score``: the chance that a text is toxic, from 0 to 1.

    A null text scores like an empty one. Rows are judged by themselves.
    """
    evidence = _evidence_column(model.ratios, model.words, model.word_ratios)(text_bytes())
    found = documents.select(F.struct(*(c for c in documents.columns if c != "text")).alias("row"), evidence.alias("found"))
    value = F.lit(model.slopes[0]) * F.col("found.sequences") + F.lit(model.slopes[1]) * F.col("found.words") + F.lit(model.offset)
    return found.select("row.*", (1 / (1 + F.exp(-value))).alias("score"))
