"""Text quality from document statistics, scored by boosted trees."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.llm.boosting import BoostedTrees, fit_boosted_trees
from riskfold.llm.tables import balanced_sample, prepare_workers, text_bytes

#: Labelled documents that a classifier is fitted on, half of each label.
SAMPLE_ROWS = 16_000

#: Byte classes whose shares are features: name and members.
BYTE_CLASSES = {
    "upper": bytes(range(65, 91)),
    "lower": bytes(range(97, 123)),
    "digits": b"0123456789",
    "other_script": bytes(range(128, 256)),
    "stops": b".!?",
    "commas": b",;:",
    "lines": b"\n",
    "bars": b"|",
    "symbols": b"#$%&*+=@^_~<>/\\{}[]",
    "quotes": b"\"'()-",
    "spaces": b" \t",
}
OTHER_STATISTICS = (
    "log_bytes", "word_length", "distinct_words", "common_word", "repeated_lines", "repeated_neighbours",
    "letter_words", "exclaimed_words", "distinct_bytes",
)
MEMBERS = np.array([[b in members for members in BYTE_CLASSES.values()] for b in range(256)], float)


def text_statistics(text: bytes) -> np.ndarray:
    """Shares and ratios that do not depend on any word list; an empty text has only zeros."""
    if not text:
        return np.zeros(len(BYTE_CLASSES) + len(OTHER_STATISTICS))
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    found = text.split()
    n = max(len(found), 1)
    distinct = set(found)
    lines = [line for line in text.split(b"\n") if line]
    return np.concatenate([
        counts @ MEMBERS / len(text),
        [
            np.log(len(text)),
            sum(map(len, found)) / n,
            len(distinct) / n,
            max(Counter(found).values(), default=0) / n,
            1 - len(set(lines)) / max(len(lines), 1),
            sum(map(bytes.__eq__, found, found[1:])) / n,
            sum(map(bytes.isalpha, found)) / n,
            sum(w.endswith(b"!") for w in distinct) / n,
            (counts > 0).sum() / 256,
        ],
    ])


def _statistics(texts: pd.Series) -> np.ndarray:
    width = len(BYTE_CLASSES) + len(OTHER_STATISTICS)
    return np.stack([text_statistics(t) for t in texts]) if len(texts) else np.zeros((0, width))


def fit_quality(
    documents: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS, **options
) -> BoostedTrees:
    """Trees fitted on a bounded sample of ``labels`` (``doc_id`` and ``label``, 0 or 1).

    Rows with a null id or label teach nothing. A label without its document is passed over.
    """
    prepare_workers(documents.sparkSession)

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_statistics(texts)))

    known = labels.select("doc_id", label).where(F.col("doc_id").isNotNull())
    sample = balanced_sample(known, label, "doc_id", sample_rows)
    taught = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select(F.col(label).alias("label"), statistics(text_bytes()).alias("statistics"))
        .toArrow()
        .to_pandas()
    )
    rows = np.stack(taught["statistics"]) if len(taught) else np.zeros((0, _statistics(pd.Series()).shape[1]))
    return fit_boosted_trees(rows, taught["label"].to_numpy(float), **options)


def quality_score(model: BoostedTrees, text: str | Column = "text") -> Column:
    """Chance that a text has label 1; a null text scores like an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probabilities(_statistics(texts)))

    return score(text_bytes(text))
