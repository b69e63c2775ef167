"""Benchmark passages inside documents, found with an Aho-Corasick automaton.

Items are cut into windows of ten consecutive words (a shorter item is one
window). Every word of the items gets a character of its own, so a window is a
short string and the automaton reads one character per document word. A single
scan of a document finds all windows, and their places lead back to the
original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.llm.tables import prepare_workers, text_bytes, written
from riskfold.llm.words import word_offsets, words

WINDOW_WORDS = 10
#: Item text per automaton. A larger benchmark is scanned for in several passes.
BLOCK_BYTES = 1 << 20
FOUND = "n_words long, n_hit long, items array<string>, hit_words array<int>, starts array<int>, ends array<int>"
OTHER_WORD = "\x01"

Item = tuple[str | None, bytes]


def _character(number: int) -> str:
    """A character for each word number, past the surrogates, which stand for no character."""
    return chr(number + 2 if number + 2 < 0xD800 else number + 2 + 0x800)


class PassageFinder:
    """Finds the windows of a bounded block of items in texts."""

    def __init__(self, items: list[Item], window: int = WINDOW_WORDS):
        self.characters: dict[bytes, str] = {}
        self.ids = [item_id for item_id, _ in items]
        owners: dict[str, set[int]] = {}
        for number, (_, text) in enumerate(items):
            coded = "".join(self.characters.setdefault(w, _character(len(self.characters))) for w in words(text))
            for start in range(max(len(coded) - window, 0) + 1 if coded else 0):
                owners.setdefault(coded[start : start + window], set()).add(number)
        self.automaton = ahocorasick.Automaton()
        for coded, numbers in owners.items():
            self.automaton.add_word(coded, (len(coded), numbers))
        if owners:
            self.automaton.make_automaton()
        self.empty = not owners

    def find(self, text: bytes, known: list[int] = ()) -> tuple:
        """Word count, hit words, item ids and hit places; ``known`` are places found earlier.

        Places are word intervals (start, end, start, end, ...) and the same
        passages as character offsets of the original text.
        """
        found = words(text)
        hit, items = bytearray(len(found)), set()
        for start, end in zip(known[::2], known[1::2]):
            hit[start:end] = b"\1" * (end - start)
        if not self.empty:
            coded = "".join(map(self.characters.get, found, repeat(OTHER_WORD)))
            for last, (length, numbers) in self.automaton.iter(coded):
                hit[last + 1 - length : last + 1] = b"\1" * length
                items |= numbers
        places, starts, ends = [], [], []
        if 1 in hit:
            offsets = word_offsets(text)
            start = hit.find(1)
            while start >= 0:
                end = hit.find(0, start)
                end = len(hit) if end < 0 else end
                places += [start, end]
                first, last = offsets[start][0], offsets[end - 1][1]
                starts.append(len(text[:first].decode(errors="replace")))
                ends.append(starts[-1] + len(text[first:last].decode(errors="replace")))
                start = hit.find(1, end)
        ids = sorted({self.ids[n] for n in items} - {None})
        return len(found), hit.count(1), ids, places, starts, ends


_finders: dict[int, PassageFinder] = {}


def _finder(block: Broadcast, number: int, window: int) -> PassageFinder:
    """The automaton of a block, built once in each Python worker."""
    if number not in _finders:
        _finders.clear()
        _finders[number] = PassageFinder(block.value, window)
    return _finders[number]


def item_blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[list[Item]]:
    """Items in blocks of bounded size; a longer item is cut where its parts share every window."""
    block, size = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), text_bytes()).toLocalIterator():
        text = bytes(text)
        parts = [text]
        if len(text) > block_bytes:
            found = words(text)
            step = max(window, block_bytes // 16)
            parts = [b" ".join(found[i : i + step + window - 1]) for i in range(0, max(1, len(found) - window + 1), step)]
        for part in parts:
            if block and size + len(part) > block_bytes:
                yield block
                block, size = [], 0
            block.append((item_id, part))
            size += len(part)
    yield block


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    column: str = "found",
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """All columns of ``documents`` and a struct of what ``benchmark`` shares with each text.

    The struct has ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``items`` (ids with an occurring window), ``hit_words`` (word
    intervals) and ``starts`` and ``ends`` (character offsets in the original).
    Documents are scanned where they lie, without a shuffle. A null or empty
    text has no words; an item without words never matches; items with a null id
    count as hits but are not listed. Any column of that name is replaced.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    blocks = item_blocks(benchmark, window, block_bytes)
    block, frame, earlier = next(blocks), documents.drop(column), None
    while block is not None:
        following = next(blocks, None)
        frame = frame.withColumn(column, _scan(spark.sparkContext.broadcast(block), window, earlier))
        if following is not None:
            frame = written(frame, "passages")
            earlier = F.col(column)
        block = following
    return frame


def _scan(block: Broadcast, window: int, earlier: Column | None) -> Column:
    number = block._jbroadcast.id() if block._jbroadcast is not None else id(block)

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series, known: pd.Series) -> pd.DataFrame:
        finder = _finder(block, number, window)
        rows = [finder.find(text, places) for text, places in zip(texts, known)]
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "hit_words", "starts", "ends"])

    if earlier is None:
        return scan(text_bytes(), F.array().cast("array<int>"))
    now = scan(text_bytes(), earlier["hit_words"])
    return now.withField("items", F.array_sort(F.array_union(now["items"], earlier["items"])))
