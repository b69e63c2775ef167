"""Removal of every long byte string that stands more than once in a corpus.

Each string of the given length is assigned to an anchor, the 32 bytes inside it
with the smallest hash. Equal strings have equal anchors in the same place, so
it is enough to compare the surroundings of equal anchors. An equal string also
reaches half of its other bytes or more to one side of the anchor. A first scan
marks which anchors with that half beside them occur more than once, in a bit
map of fixed size. A second one sends their surroundings to where equal anchors
meet; there a suffix array over blocks finds what they share, and the bytes at
its edges are then compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.marks import SLOTS, is_set, may_be_among, slot_map, slots_of
from riskfold.llm.suffix_array import suffix_array
from riskfold.llm.tables import packed, prepare_workers, text_bytes, unpacked, written

REPEAT_BYTES = 200
ANCHOR_BYTES = 32
BLOCK_BYTES = 32
#: Texts are scanned in pieces of this length, so that a place fits into the low bits of a hash.
PIECE_BYTES = 1 << 22
PLACE_BITS = np.uint64(22 + 1)
#: Surroundings that leave a Python worker at a time.
SENT_ROWS = 20_000
#: Surroundings that one suffix array is built over, if a single anchor has no more.
CHUNK_BYTES = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hashes(text: np.ndarray, length: int) -> np.ndarray:
    """A hash of every string of ``length`` bytes, from hashes of its halves' halves."""
    power, total, done = MULTIPLIER, None, 0
    part = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    size, rows = 1, len(text) - length + 1
    with np.errstate(over="ignore"):
        while size <= length:
            if length & size:
                piece = part[done : done + rows]
                total = piece if total is None else total * power + piece
                done += size
            if size * 2 <= length:
                part = part[:-size] * power + part[size:]
            power, size = power * power, size * 2
        total = (total ^ (total >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return total ^ (total >> np.uint64(29))


class Ranges(NamedTuple):
    """Runs of strings that share an anchor, in text order."""

    anchors: np.ndarray  # hashes
    places: np.ndarray  # where the anchors stand
    starts: np.ndarray  # first string of each run
    ends: np.ndarray  # one past the start of its last string
    before: np.ndarray  # hashes of the anchors with the bytes before them
    after: np.ndarray  # hashes of the anchors with the bytes after them
    reaches_before: np.ndarray  # whether any string holds all of these bytes
    reaches_after: np.ndarray


def _half(length: int) -> int:
    """Bytes beside its anchor that every string has on one side at least."""
    return (length - ANCHOR_BYTES + 1) // 2


def anchored_ranges(text: bytes, length: int) -> Iterator[Ranges]:
    """The strings of ``length`` bytes of a text by their anchors, a piece of the text at a time."""
    half = _half(length)
    steps = [*range(0, half, ANCHOR_BYTES), half]
    for piece in range(0, max(len(text) - length + 1, 0), PIECE_BYTES):
        part = np.frombuffer(text[piece : piece + PIECE_BYTES + length - 1], np.uint8)
        hashes = _hashes(part, ANCHOR_BYTES)
        low = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
        least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        width, size = length - ANCHOR_BYTES + 1, 1
        while size * 2 <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if width > size:
            least = np.minimum(least[: len(least) - (width - size)], least[width - size :])
        places = (least & low).astype(np.int64)
        starts = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
        ends, places = np.append(starts[1:], len(places)), places[starts]

        def joined(firsts: np.ndarray, salt: int) -> np.ndarray:
            total = np.full(len(firsts), salt, np.uint64)
            for step in steps:
                total = (total ^ hashes[np.clip(firsts + step, 0, len(hashes) - 1)]) * MULTIPLIER
                total ^= total >> np.uint64(32)
            return total

        yield Ranges(
            hashes[places], places + piece, starts + piece, ends + piece, joined(places - half, 1), joined(places, 2),
            starts <= places - half, ends > places + half - (length - ANCHOR_BYTES),
        )


def _anchor_slots(length: int):
    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ranges = [r for text in batch["text"] for r in anchored_ranges(text, length)]
            if ranges:
                yield slots_of(np.concatenate([part for r in ranges for part in (r.before[r.reaches_before], r.after[r.reaches_after])]))

    return slots


def _surroundings(marked, length: int):
    half = _half(length)

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits, names = marked.value, ["anchor", "place", "bytes", "text_key", "start"]
        for batch in batches:
            rows = []
            for key, text in zip(batch["text_key"], batch["text"]):
                for r in anchored_ranges(text, length):
                    before, after = r.reaches_before & is_set(bits, r.before), r.reaches_after & is_set(bits, r.after)
                    starts = np.where(before, r.starts, np.maximum(r.starts, r.places + half - (length - ANCHOR_BYTES)))
                    ends = np.where(after, r.ends, np.minimum(r.ends, r.places - half + 1))
                    kept = (before | after) & (starts < ends)
                    parts = (part[kept].tolist() for part in (r.anchors.view(np.int64), r.places, starts, ends))
                    for anchor, place, start, end in zip(*parts):
                        rows.append((anchor, place - start, text[start : end + length - 1], key, start))
                        if len(rows) == SENT_ROWS:
                            yield pd.DataFrame(rows, columns=names)
                            rows = []
            yield pd.DataFrame(rows, columns=names)

    return surroundings


def repeated_starts(texts: list[bytes], places: list[int], copies: list[int], length: int) -> list[np.ndarray]:
    """For each text, which of its strings of ``length`` bytes stand more than once in all of them.

    ``places`` are where the texts' anchors stand. A suffix array over the blocks
    counted from the anchors tells which rows of whole blocks are shared; only
    strings around these are compared.
    """
    least = (length - BLOCK_BYTES + 1) // BLOCK_BYTES
    numbers: dict[bytes, int] = {}
    symbols, firsts = [], []
    for text, place in zip(texts, places):
        firsts.append(len(symbols))
        offsets = range(place % BLOCK_BYTES, len(text) - BLOCK_BYTES + 1, BLOCK_BYTES)
        symbols += [numbers.setdefault(text[at : at + BLOCK_BYTES], len(numbers)) for at in offsets]
        symbols.append(-1)
    ends = np.flatnonzero(np.array(symbols) < 0)
    for number, end in enumerate(ends.tolist(), len(numbers)):
        symbols[end] = number
    order = np.array(suffix_array(symbols))
    padded = np.append(symbols, np.arange(-least, 0))
    rows = np.stack([padded[i : i + len(symbols)] for i in range(least)], 1)[order]
    equal = (rows[1:] == rows[:-1]).all(1)
    shared = np.zeros(len(symbols) + 1, bool)
    shared[order[1:][equal]] = shared[order[:-1][equal]] = True

    found = [np.zeros(len(text) - length + 1, bool) for text in texts]
    owners, starts, hashes = [], [], []
    for owner, (text, place, first, count) in enumerate(zip(texts, places, firsts, copies)):
        if count > 1:
            found[owner][:] = True
        start = np.arange(len(found[owner]))
        block = first + -((place % BLOCK_BYTES - start) // BLOCK_BYTES)
        chosen = start[shared[np.maximum(block, first)]]
        if len(chosen):
            owners.append(np.full(len(chosen), owner))
            starts.append(chosen)
            hashes.append(_hashes(np.frombuffer(text, np.uint8), length)[chosen])
    if owners:
        owner, start = np.concatenate(owners), np.concatenate(starts)
        _, string, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        for o, s in zip(owner[times[string] > 1].tolist(), start[times[string] > 1].tolist()):
            found[o][s] = True
    return found


def _shared_spans(length: int):
    """Spans of repeated bytes, from surroundings that come sorted by anchor."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            yield from batch[["anchor", "place", "bytes", "text_key", "start"]].itertuples(index=False, name=None)

    def spans(chunk: list[tuple[int, bytes, list]]) -> pd.DataFrame:
        texts, places = [text for _, text, _ in chunk], [place for place, _, _ in chunk]
        result = []
        for (_, _, owners), starts in zip(chunk, repeated_starts(texts, places, [len(o) for *_, o in chunk], length)):
            edges = np.flatnonzero(np.diff(np.concatenate([[False], starts, [False]])))
            for first, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
                result += [(key, start + first, start + end - 1 + length) for key, start in owners]
        return pd.DataFrame(result, columns=["text_key", "first", "end"])

    def shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk, size = [], 0
        for _, same_anchor in groupby(rows(batches), key=lambda row: row[0]):
            distinct: dict[tuple[int, bytes], list] = {}
            for _, place, text, key, start in same_anchor:
                distinct.setdefault((place, text), []).append((key, start))
            if len(distinct) == 1 and len(next(iter(distinct.values()))) == 1:
                continue
            chunk += [(place, text, owners) for (place, text), owners in distinct.items()]
            size += sum(len(text) for _, text in distinct)
            if size >= CHUNK_BYTES:
                yield spans(chunk)
                chunk, size = [], 0
        if chunk:
            yield spans(chunk)

    return shared


def _with_spans(documents: DataFrame, length: int) -> DataFrame:
    """``documents`` with the repeated spans of each text: ``repeats``, an array of (first, end), or null.

    Most texts without repeats are told by a bit map of those that have some, and
    stay where they are.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    texts = documents.select(text_bytes().alias("text")).where(F.length("text") >= length)
    anchors = slot_map(texts.mapInPandas(_anchor_slots(length), SLOTS), 2)
    keyed = texts.select(F.xxhash64("text").alias("text_key"), "text")
    surroundings = _surroundings(spark.sparkContext.broadcast(anchors), length)
    found = keyed.mapInPandas(surroundings, "anchor long, place int, bytes binary, text_key long, start long")
    together = found.repartition("anchor").sortWithinPartitions("anchor")
    spans = written(together.mapInPandas(_shared_spans(length), "text_key long, first long, end long"), "repeats")
    by_text = spans.groupBy("text_key").agg(F.collect_set(F.struct("first", "end")).alias("repeats"))

    may_repeat = may_be_among(spans.select("text_key").distinct())
    key, plain = F.xxhash64(text_bytes()), documents.drop("repeats")
    joined = plain.where(may_repeat(key)).join(
        by_text.withColumnRenamed("text_key", "repeats_key"), key == F.col("repeats_key"), "left"
    )
    rest = plain.where(~may_repeat(key)).withColumn("repeats", F.lit(None).cast(by_text.schema["repeats"].dataType))
    return joined.drop("repeats_key").unionByName(rest)


def _kept(text: bytes, repeats: list | None) -> tuple[bytes, int]:
    """The bytes outside all spans, and the number of separate runs that go."""
    if repeats is None:
        return text, 0
    kept, end, runs = [], -1, 0
    for span in sorted((s["first"], s["end"]) for s in repeats):
        if span[0] > end:
            kept.append(text[max(end, 0) : span[0]])
            runs += 1
        end = max(end, span[1])
    return b"".join([*kept, text[max(end, 0) :]]), runs


def repeat_report(documents: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of each document.

    A byte is removed if a string of ``length`` bytes around it also starts
    anywhere else, in the same text or another. A null text is empty.
    """

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def report(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, repeats):
            kept, runs = _kept(text, spans)
            rows.append((len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = _with_spans(documents.select("doc_id", "text"), length)
    return found.select("doc_id", report(text_bytes(), "repeats").alias("report")).select("doc_id", "report.*")


def remove_repeats(documents: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """``documents`` with repeated strings cut out of ``text``; a character that is cut in two goes whole."""

    @F.pandas_udf("string")
    def remaining(texts: pd.Series, repeats: pd.Series) -> pd.Series:
        return pd.Series([_kept(t, spans)[0].decode(errors="ignore") for t, spans in zip(texts, repeats)])

    found = _with_spans(packed(documents, "text"), length)
    text = F.when(F.col("repeats").isNull(), F.col("text")).otherwise(remaining(text_bytes(), "repeats"))
    return unpacked(found.withColumn("text", text), documents.columns, "text")
