"""Language of a text by kernel ridge regression on the letter sequences it contains.

The kernel of two texts is the number of distinct sequences of two to four
bytes that both have, over the root of the product of their own numbers. A
bounded set of landmark texts stands for the whole kernel (Nystroem), and one
regression per language says how much a text looks like it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.llm.tables import balanced_sample, prepare_workers, text_bytes

#: Documents with a known language that the regressions are fitted on, as many of each language.
SAMPLE_ROWS = 3_000
LANDMARKS = 300
SLOTS = 1 << 15
LENGTHS = (2, 3, 4)
BATCH = 64
UNDETERMINED = "und"
FOUND = "lang string, score double"
#: Lower-case letters and non-ASCII bytes stay; all else is a gap.
LETTERS = np.array(
    [b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32
)


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # slots x languages: the landmarks' sequences times their regression weights


def presence(texts: list[bytes]) -> np.ndarray:
    """Which sequences each text contains, one row of 0 and 1 per text."""
    rows = np.zeros((len(texts), SLOTS), np.float32)
    for row, text in zip(rows, texts):
        letters = LETTERS[np.frombuffer(b" " + text + b" ", np.uint8)]
        found = letters
        for length in range(2, LENGTHS[-1] + 1):
            found = found[:-1] * np.uint32(0x01000193) + letters[length - 1 :]
            if length in LENGTHS:
                row[(found * np.uint32(0x9E3779B1)) >> np.uint32(17)] = 1
            if len(found) < 2:
                break
    return rows


def fit_kernel_regression(bits: np.ndarray, languages: list[str], landmarks: int, penalty: float = 1.0) -> LanguageModel:
    """Nystroem features from the first ``landmarks`` texts, then ridge regression of each language on them.

    ``bits`` has the packed presence row of each text.
    """
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32))

    def unpacked(rows: np.ndarray) -> np.ndarray:
        found = np.unpackbits(rows, axis=1).astype(np.float32)
        return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))

    marks = unpacked(bits[:landmarks])
    batches = range(0, len(bits), BATCH)
    kernel = np.concatenate([unpacked(bits[start : start + BATCH]) @ marks.T for start in batches]).astype(float)
    values, vectors = np.linalg.eigh(kernel[: len(marks)])
    kept = values > 1e-6 * max(values.max(), 1e-6)
    root = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel @ root
    targets = np.array([[language == name for name in names] for language in languages], float)
    solved = np.linalg.solve(features.T @ features + penalty * np.eye(features.shape[1]), features.T @ targets)
    return LanguageModel(names, (marks.T @ (root @ solved)).astype(np.float32))


def fit_language(
    documents: DataFrame, language: str = "lang", sample_rows: int = SAMPLE_ROWS, landmarks: int = LANDMARKS
) -> LanguageModel:
    """Learn the languages of ``documents`` from a bounded sample; rows without one teach nothing."""
    prepare_workers(documents.sparkSession)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(presence([text])[0] > 0).tobytes() for text in texts])

    rows = documents.select("doc_id", F.col(language).alias("language"), text_bytes().alias("text"))
    sample = balanced_sample(rows, "language", "doc_id", sample_rows)
    taught = sample.select("doc_id", "language", packed("text").alias("bits")).toArrow().to_pandas()
    taught = taught.assign(order=pd.util.hash_array(taught["doc_id"].to_numpy())).sort_values(["order", "bits"])
    bits = np.frombuffer(b"".join(taught["bits"]), np.uint8).reshape(len(taught), SLOTS // 8)
    return fit_kernel_regression(bits, list(taught["language"]), landmarks)


def has_letters(text: str | Column = "text") -> Column:
    """Whether a text has any letter; a null text has none."""
    return F.coalesce((F.col(text) if isinstance(text, str) else text).rlike(r"\p{L}"), F.lit(False))


def language_of(model: LanguageModel, text: str | Column = "text") -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1); a text without letters, or null, is ``und`` with score 0."""

    @F.pandas_udf(FOUND)
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = [], []
        for start in range(0, len(texts), BATCH):
            batch = list(texts[start : start + BATCH])
            rows = presence(batch)
            values = rows @ model.weights / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))
            lettered = [any(map(str.isalpha, text.decode(errors="replace"))) for text in batch]
            for value, known in zip(values, lettered):
                known = known and len(value) > 0
                names.append(model.languages[value.argmax()] if known else UNDETERMINED)
                scores.append(float(np.clip(value.max(), 0, 1)) if known else 0.0)
        return pd.DataFrame({"lang": names, "score": scores})

    return predict(text_bytes(text))
