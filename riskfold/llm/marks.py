"""Bit maps of fixed size that tell which hashes were seen, or seen again.

A hash that was not seen may share its bit with one that was, so the maps only
rule rows out; what they let through is compared exactly later.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A map has 2**27 bits, in parts that are filled in parallel.
PARTS, PART_SLOTS = 256, 1 << 19
SLOTS = "part int, slots binary"


def slots_of(hashes: np.ndarray) -> pd.DataFrame:
    """The slots that hashes fall into, for each part of the map."""
    slot = np.sort(hashes.astype(np.uint64) >> np.uint64(64 - 27)).astype(np.uint32)
    edges = np.searchsorted(slot, np.arange(PARTS + 1) * PART_SLOTS)
    parts = [(slot[a:b] & np.uint32(PART_SLOTS - 1)).tobytes() for a, b in zip(edges, edges[1:])]
    return pd.DataFrame({"part": range(PARTS), "slots": parts})


def slot_map(slots: DataFrame, times: int) -> np.ndarray:
    """One bit per slot, set if it was hit at least ``times`` times (once or twice)."""

    def mark(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(PART_SLOTS, np.uint8)
        for packed in group["slots"]:
            found, hits = np.unique(np.frombuffer(packed, np.uint32), return_counts=True)
            counts[found] = np.minimum(counts[found] + hits, 2)
        return pd.DataFrame({"part": group["part"][:1], "bits": [np.packbits(counts >= times).tobytes()]})

    bits = np.zeros((PARTS, PART_SLOTS // 8), np.uint8)
    for part, found in slots.groupBy("part").applyInPandas(mark, "part int, bits binary").collect():
        bits[part] = np.frombuffer(found, np.uint8)
    return bits.ravel()


def is_set(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = (hashes.astype(np.uint64) >> np.uint64(64 - 27)).astype(np.int64)
    return (bits[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 > 0


def may_be_among(hashes: DataFrame) -> Callable[[Column], Column]:
    """A test for other 64-bit hashes: false only for those that are not in the one column of ``hashes``."""

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (slots_of(batch.iloc[:, 0].to_numpy()) for batch in batches)

    marked = hashes.sparkSession.sparkContext.broadcast(slot_map(hashes.mapInPandas(slots, SLOTS), 1))

    @F.pandas_udf("boolean")
    def among(values: pd.Series) -> pd.Series:
        return pd.Series(is_set(marked.value, values.to_numpy()))

    return among
