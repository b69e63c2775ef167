"""Phrases whose words stand together more often than chance, per language.

Each place of a text starts a suffix of up to three words. Suffixes are first
counted where they are read; what is equal travels once, and goes to a group
named by its leading words, so that a very common phrase makes no large group. A
group sorts pointers to its suffixes word by word with three-way partitions:
those below, equal to and above a pivot. Partitions with too few occurrences are
given up at once, and what is equal to the last word is a phrase with its count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.llm.tables import prepare_workers, text_bytes, written

MOST_WORDS = 3
LEAST_COUNT = 10
#: A phrase is left out if a longer one around it has at least this share of its occurrences, in percent.
COVERED_PERCENT = 50
TOP = 2_000
UNKNOWN = "und"

#: Pieces of a text end at .,;:!? and at line ends. These become a byte that no text in UTF-8 has; A-Z become a-z.
END = b"\xff"
NORMAL = bytes(END[0] if b in b".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Words that are counted together before anything is sent, and suffixes that meet in one group.
CHUNK_WORDS = 500_000
GROUP_SUFFIXES = 1_000_000
SUFFIXES = "part long, first binary, second binary, third binary, times binary"
MIX = np.uint64(0x9E3779B97F4A7C15)


class _Numbers(dict):
    """Numbers of one language's words, given out as words are asked for."""

    def __init__(self, lang: str, names: list[tuple[str, bytes]]):
        super().__init__({END: 0})
        self.lang, self.names = lang, names

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.names)
        self.names.append((self.lang, word))
        return number


def word_code(lang: str, word: bytes) -> int:
    """A 64-bit number for a word of one language, never 0, which stands for the end of a piece."""
    return xxhash.xxh3_64_intdigest(lang.encode() + b"\n" + word) or 1


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[tuple[str, bytes]], np.ndarray]]:
    """Words of many texts as numbers, with 0 between pieces, and the language and word of each number."""
    names, numbers, found, size = [("", b"")], {}, [], 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            if lang not in numbers:
                numbers[lang] = _Numbers(lang, names)
            words = text.translate(NORMAL).replace(END, b" " + END + b" ").split()
            found.append(np.fromiter(chain(map(numbers[lang].__getitem__, words), [0]), np.int32, len(words) + 1))
            size += len(words)
            if size >= CHUNK_WORDS:
                yield names, np.concatenate(found)
                names, numbers, found, size = [("", b"")], {}, [], 0
    if found:
        yield names, np.concatenate(found)


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for names, words in _chunks(batches):
        counts = np.bincount(words, minlength=len(names))[1:]
        langs, found = ([name[i] for name in names[1:]] for i in (0, 1))
        codes = np.array([word_code(*name) for name in names[1:]], np.uint64).view(np.int64)
        yield pd.DataFrame({"lang": langs, "word": found, "code": codes, "times": counts})


def local_suffixes(words: np.ndarray, most: int = MOST_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct suffixes of two words up to ``most`` that stay within a piece, one a row, and how often each occurs.

    A shorter suffix is counted wherever it stands, not just at the end of a piece; 0 fills it up.
    """
    padded = np.append(words, np.zeros(most, words.dtype))
    places = np.flatnonzero(words)
    suffix, found, counts = words[places], [], []
    for place in range(1, most):
        whole = padded[places + place] > 0
        places, suffix = places[whole], suffix[whole]
        keys = suffix.astype(np.int64) << 32 | padded[places + place]
        _, first, suffix, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        rows = np.zeros((len(first), most), words.dtype)
        for k in range(place + 1):
            rows[:, k] = padded[places[first] + k]
        found.append(rows)
        counts.append(times)
    return np.concatenate(found), np.concatenate(counts)


def _mixed(rows: np.ndarray) -> np.ndarray:
    """A hash of each row."""
    mixed = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        mixed = (mixed + column) * MIX
        mixed ^= mixed >> np.uint64(32)
    return mixed


def _send_suffixes(parts: int):
    def packed(names: list[tuple[str, bytes]], words: np.ndarray) -> pd.DataFrame:
        codes = np.array([0, *(word_code(*name) for name in names[1:])], np.uint64)
        rows, times = local_suffixes(words)
        part = (_mixed(codes[rows]) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")  # within a part, words stay sorted and so compress well
        edges = np.flatnonzero(np.diff(part[order])) + 1
        found = [
            (int(part[chosen[0]]), *(codes[rows[chosen, k]].tobytes() for k in range(MOST_WORDS)), times[chosen].astype("<i4").tobytes())
            for chosen in np.split(order, edges)
            if len(chosen)
        ]
        return pd.DataFrame(found, columns=["part", "first", "second", "third", "times"])

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (packed(*chunk) for chunk in _chunks(batches))

    return send


def frequent_phrases(words: np.ndarray, times: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of ``words`` that occur ``least`` times or more, and how often.

    Multikey quicksort: every open partition is split in three by one of its
    words at its depth. The equal part goes on with the next word. Rows that are
    rare even together with all others of the same short hash are not sorted at all.
    """
    slots = (_mixed(words) >> np.uint64(64 - max(len(words), 2).bit_length())).astype(np.int64)
    pointers = np.flatnonzero(np.bincount(slots, times)[slots] >= least) if len(words) else slots
    sizes, depth = np.array([len(pointers)]), np.array([0])
    random, found, counts = np.random.default_rng(3), [], []
    while len(pointers):
        owner = np.repeat(np.arange(len(sizes)), sizes)
        starts = np.cumsum(sizes) - sizes
        key = words[pointers, depth[owner]]
        pivot = key[starts + random.integers(0, sizes)][owner]
        side = (key >= pivot).astype(np.int64) + (key > pivot)
        part = 3 * owner + side
        sizes = np.bincount(part, minlength=3 * len(sizes))
        total = np.bincount(part, times[pointers], minlength=len(sizes)).astype(np.int64)
        deeper = np.repeat(depth, 3) + np.tile([0, 1, 0], len(depth))
        done, open_still = (deeper == words.shape[1]), total >= least
        sizes = np.where(open_still, sizes, 0)
        starts = np.cumsum(sizes) - sizes
        kept = np.empty(int(sizes.sum()), np.int64)
        for which in range(3):
            chosen = np.flatnonzero((side == which) & open_still[part])
            own = sizes[which::3]
            kept[np.arange(len(chosen)) + np.repeat(starts[which::3] - (np.cumsum(own) - own), own)] = pointers[chosen]
        complete = done & open_still
        found.append(kept[starts[complete]])
        counts.append(total[complete])
        pointers = kept[~np.repeat(complete, sizes)]
        rest = open_still & ~complete
        sizes, depth = sizes[rest], deeper[rest]
    return (words[np.concatenate(found)], np.concatenate(counts)) if found else (words[:0], times[:0])


def _count_group(least: int):
    def count(group: pd.DataFrame) -> pd.DataFrame:
        columns = [np.frombuffer(b"".join(group[name]), "<u8") for name in ("first", "second", "third")]
        words, times = frequent_phrases(np.column_stack(columns), np.frombuffer(b"".join(group["times"]), "<i4"), least)
        names = dict(zip(("w1", "w2", "w3"), words.view(np.int64).T))
        return pd.DataFrame({**names, "a": times})

    return count


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)), exactly."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), left * right)


def collocations(
    documents: DataFrame, least: int = LEAST_COUNT, covered_percent: int = COVERED_PERCENT, top: int = TOP
) -> DataFrame:
    """``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` of the best phrases of two or three words.

    A phrase occurs ``a`` times, ``least`` or more, within pieces of text that
    punctuation and line ends bound. It is cut where that gives the lowest score:
    1000000 * a * a over the product of the counts ``l`` and ``r`` of both parts,
    rounded down. A phrase that mostly occurs inside a longer one is left out.
    ``n`` is the number of all words of the language. Ties go by count, then by
    phrase. Texts without a language count as ``und``, null texts as empty, and
    repeated rows as often as they stand; other columns are not read.
    """
    prepare_workers(documents.sparkSession)
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), text_bytes().alias("text"))
    counted = texts.mapInPandas(_count_words, "lang string, word binary, code long, times long")
    summed = counted.groupBy("code", "lang", "word").agg(F.sum("times").alias("times"))
    words = written(summed.withColumn("word", F.col("word").cast("string")), "words")
    totals = words.groupBy("lang").agg(F.sum("times").alias("n"))
    size = words.agg(F.sum("times")).first()[0] or 0

    parts = 1 + size // GROUP_SUFFIXES
    grouped = texts.mapInPandas(_send_suffixes(parts), SUFFIXES).groupBy("part")
    phrases = written(grouped.applyInPandas(_count_group(least), "w1 long, w2 long, w3 long, a long"), "phrases")

    known = words.where(F.col("times") >= least)
    first = known.select(F.col("code").alias("w1"), "lang", F.col("word").alias("word1"), F.col("times").alias("l"))
    second = known.select(F.col("code").alias("w2"), F.col("word").alias("word2"), F.col("times").alias("r"))
    pairs = phrases.where("w3 = 0").join(first, "w1").join(second, "w2")
    pairs = written(pairs.select("w1", "w2", "lang", "word1", "word2", "a", "l", "r"), "pairs")
    triples = phrases.where("w3 <> 0")

    around = triples.select("w1", "w2", "a").union(triples.select("w2", "w3", "a")).groupBy("w1", "w2").agg(F.max("a").alias("longer"))
    apart = pairs.join(around, ["w1", "w2"], "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    short = apart.select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", "l", "r", _score(F.col("a"), F.col("l"), F.col("r")).alias("score"))

    start = pairs.select("w1", "w2", "lang", "word1", "word2", F.col("l").alias("f1"), F.col("a").alias("f12"))
    end = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("word2").alias("word3"), F.col("r").alias("f3"), F.col("a").alias("f23"))
    cuts = [F.struct(_score(F.col("a"), F.col(l), F.col(r)).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r")) for k, l, r in ((1, "f1", "f23"), (2, "f12", "f3"))]
    long = triples.join(start, ["w1", "w2"]).join(end, ["w2", "w3"])
    long = long.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", F.least(*cuts).alias("cut"))

    best = short.union(long.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
