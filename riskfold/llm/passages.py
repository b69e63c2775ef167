"""Removal of long word passages that a document with a smaller id already holds.

Windows of 50 words are the edges of a de Bruijn graph: two follow each other if
they share 49 words. Each window is assigned to an anchor, the 16 words inside it
with the smallest hash. Windows in a row with one anchor form a path that is kept
as one row: a digest of its words. Equal passages of two documents thus break
into equal paths, except at their ends. Where an anchor stands in one path only,
the graph has no branch there, and one join decides for all its windows. Where it
stands in several, documents part ways nearby: these paths are taken apart again,
and their windows are compared one by one at the documents they come from.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.tables import prepare_workers, text_bytes, written

WINDOW_WORDS = 50
#: A power of two. Shorter phrases that many documents share cause no branches.
ANCHOR_WORDS = 16
MIX = np.uint64(0x9E3779B97F4A7C15)
PATHS = "doc_id long, path binary, anchor long"
WINDOWS = "doc_id long, path binary, place int, window binary"


def _digest(words: list[bytes]) -> bytes:
    return blake2b(b" ".join(words), digest_size=16).digest()


def paths(words: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """First window, end and anchor hash of each run of windows of ``length`` words that share an anchor."""
    if len(words) < length:
        return
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    size = 1
    while size < ANCHOR_WORDS:
        hashes = (hashes[:-size] * MIX) ^ (hashes[size:] >> np.uint64(7)) + hashes[size:]
        size *= 2
    windows = np.lib.stride_tricks.sliding_window_view(hashes, length - ANCHOR_WORDS + 1)
    anchors = np.arange(len(windows)) + windows.argmin(1)
    starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    ends = np.append(starts[1:], len(anchors))
    yield from zip(starts.tolist(), ends.tolist(), hashes[anchors[starts]].view(np.int64).tolist())


def _send_paths(length: int):
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = text.split()
                found = {_digest(words[start : end + length - 1]): anchor for start, end, anchor in paths(words, length)}
                rows += [(doc_id, path, anchor) for path, anchor in found.items()]
            yield pd.DataFrame(rows, columns=["doc_id", "path", "anchor"])

    return send


def _send_windows(length: int):
    """The single windows of those paths of each document that are asked for."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, asked in zip(batch["doc_id"], batch["text"], batch["paths"]):
                words, left = text.split(), set(asked)
                for start, end, _ in paths(words, length):
                    path = _digest(words[start : end + length - 1])
                    if path in left:
                        left.remove(path)
                        rows += [(doc_id, path, i - start, _digest(words[i : i + length])) for i in range(start, end)]
            yield pd.DataFrame(rows, columns=["doc_id", "path", "place", "window"])

    return send


def known_windows(texts: DataFrame, length: int) -> DataFrame:
    """``doc_id`` and ``known``: per path of a document, which of its windows a smaller id has as well (null: all).

    ``texts`` has ``doc_id``, not null, and ``text`` in bytes.
    """
    held = written(texts.mapInPandas(_send_paths(length), PATHS), "paths")
    ids = (F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    distinct = written(held.groupBy("path", "anchor").agg(*ids), "distinct_paths")
    forks = distinct.groupBy("anchor").agg(F.count("*").alias("paths"), F.min("first").alias("low"), F.max("last").alias("high"))
    forks = forks.where("paths > 1 and low < high").select("anchor")

    asked = distinct.join(forks, "anchor").groupBy(F.col("first").alias("doc_id")).agg(F.collect_list("path").alias("paths"))
    windows = written(texts.join(asked, "doc_id").select("doc_id", "text", "paths").mapInPandas(_send_windows(length), WINDOWS), "windows")
    shared = windows.groupBy("window").agg(*ids).where("first < last").select("window", "first")
    earlier = windows.join(shared, "window").where("first < doc_id")
    parts = earlier.groupBy("path").agg(F.collect_set(F.struct("place", "first")).alias("parts"))

    decided = distinct.join(parts, "path", "left").where("first < last or parts is not null").select("path", "first", "parts")
    found = held.join(decided, "path").select(
        "doc_id",
        "path",
        F.when(F.col("first") >= F.col("doc_id"), F.transform(F.filter("parts", lambda p: p.first < F.col("doc_id")), lambda p: p.place)).alias("places"),
        (F.col("first") < F.col("doc_id")).alias("whole"),
    )
    known = found.where("whole or size(places) > 0").select("doc_id", F.struct("path", "places").alias("known"))
    return known.groupBy("doc_id").agg(F.collect_list("known").alias("known"))


def covered(words: list[bytes], known: dict[bytes, list[int] | None], length: int) -> np.ndarray:
    """Which words lie in a known window."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, end, _ in paths(words, length):
        path = _digest(words[start : end + length - 1])
        if path in known:
            places = known[path]
            for place in range(end - start) if places is None else places:
                change[start + place] += 1
                change[start + place + length] -= 1
    return np.cumsum(change[:-1]) > 0


def without_known_passages(documents: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """``document`` (all columns but ``text``), ``n_words``, ``n_removed``, ``removed`` and ``kept`` of each row.

    A word goes if it lies in ``length`` words that also stand, in the same order,
    in a document with a smaller ``doc_id``. Texts are judged as given, not as they
    are left. ``removed`` has start and end of every stretch that goes, counted in
    words; ``kept`` has the other words with one space between them. Words are
    separated by ASCII white space; a null text has none. Rows that share a
    ``doc_id`` lose nothing to each other, and rows without one neither lose words
    nor cost others any.
    """
    if length < ANCHOR_WORDS:
        raise ValueError(f"passages must have {ANCHOR_WORDS} words at least")
    prepare_workers(documents.sparkSession)
    others = F.struct(*(c for c in documents.columns if c != "text")).alias("document")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    known = known_windows(texts.where(F.col("doc_id").isNotNull()), length)

    @F.pandas_udf("n_words long, n_removed long, removed array<struct<start:long,end:long>>, kept binary")
    def cut(text: pd.Series, known: pd.Series) -> pd.DataFrame:
        rows = []
        for words, found in zip(map(bytes.split, text), known):
            spans = []
            if found is not None:
                hit = covered(words, {k["path"]: k["places"] for k in found}, length)
                edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]))).tolist()
                spans = [{"start": start, "end": end} for start, end in zip(edges[::2], edges[1::2])]
                kept = [word for word, gone in zip(words, hit.tolist()) if not gone]
            else:
                kept = words
            rows.append((len(words), len(words) - len(kept), spans, b" ".join(kept)))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "removed", "kept"])

    named = documents.select(F.col("doc_id").cast("long").alias("doc_id"), others, text_bytes().alias("text"))
    found = named.join(known, "doc_id", "left").select("document", cut("text", "known").alias("found"))
    return found.select("document", "found.n_words", "found.n_removed", "found.removed", F.col("found.kept").cast("string").alias("kept"))
