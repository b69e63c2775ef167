"""Runs of words that repeat with a period, such as a line or paragraph pasted again and again.

A run of period q is at least twice as long, so it holds a whole block of about
q/2 words that stands again q words later. Periods are searched scale by scale,
each twice the last. At one scale, a number-theoretic transform gives the sum of
squared differences between a block and every place of the window behind it, in
whole numbers; where that sum is zero, the block stands again. Each such
distance is a seed, which is extended to both sides as far as the words repeat.
Blocks with a short piece that does not come again soon enough are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.tables import prepare_workers, text_bytes

#: A run has at least as many words, and at least two periods.
LEAST_WORDS = 12
#: Words of the smallest blocks; periods of the first scale are below twice as many, plus one.
LEAST_BLOCK = 3
#: A prime of the form 3 * 2**30 + 1, so that transforms of any needed length exist; 5 generates its units.
PRIME, GENERATOR = 3221225473, 5
#: Numbers that are transformed at a time.
TRANSFORMED = 1 << 18


@cache
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    return _powers(pow(root, -1, PRIME) if inverse else root, size // 2)


def _powers(base: int, count: int) -> np.ndarray:
    """1, base, base**2, ... modulo the prime."""
    found = np.ones(1, np.uint64)
    while len(found) < count:
        found = np.concatenate([found, found * np.uint64(pow(base, len(found), PRIME)) % np.uint64(PRIME)])
    return found[:count]


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row, or its inverse; rows are a power of two long."""
    count, size = rows.shape
    prime = np.uint64(PRIME)
    found = rows.astype(np.uint64)[:, None, :]
    while found.shape[2] > 1:  # split by even and odd places of the result
        half = found.shape[2] // 2
        low, high = found[:, :, :half], found[:, :, half:]
        odd = (low + prime - high) % prime * _roots(2 * half, inverse) % prime
        found = np.stack([(low + high) % prime, odd], 2).reshape(count, -1, half)
    places = np.zeros(1, np.int64)
    while len(places) < size:
        places = np.concatenate([2 * places, 2 * places + 1])
    found = found[:, places, 0]
    return found * np.uint64(pow(size, -1, PRIME)) % prime if inverse else found


def block_matches(codes: np.ndarray, starts: np.ndarray, block: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks, as places in ``starts``, and distances in ``low``..``high`` - 1 at which they stand again.

    The sum of squared differences is taken modulo a prime, so a chance zero is
    possible; the extension of a seed settles it.
    """
    prime = np.uint64(PRIME)
    length = high - low + block - 1
    size = 1 << (length - 1).bit_length()
    ahead = starts[:, None] + low + np.arange(length)
    inside = ahead < len(codes)
    window = np.where(inside, codes[np.minimum(ahead, len(codes) - 1)], np.uint64(0))
    own = codes[starts[:, None] + np.arange(block)]
    turned = np.zeros((len(starts), size), np.uint64)
    turned[:, -np.arange(block) % size] = own
    padded = np.zeros((len(starts), size), np.uint64)
    padded[:, :length] = window
    product = transform(transform(padded) * transform(turned) % prime, inverse=True)[:, : high - low]
    squares = np.cumsum(np.pad(window * window % prime, ((0, 0), (1, 0))), 1)
    both = squares[:, block:] - squares[:, :-block] + (own * own % prime).sum(1, keepdims=True)
    zero = (both % prime == np.uint64(2) * product % prime) & inside[:, block - 1 :]
    found, distance = np.nonzero(zero)
    return found, distance + low


class _Repeats:
    """How far two places of a text go on alike, by sums that stand for every stretch of words."""

    def __init__(self, codes: np.ndarray):
        self.n = len(codes)
        base = int(np.random.default_rng(7).integers(1 << 20, 1 << 31))
        self.powers = _powers(base, self.n + 1)
        self.sums = np.append(np.uint64(0), np.cumsum(codes * self.powers[: self.n] % np.uint64(PRIME))) % np.uint64(PRIME)

    def alike(self, first: np.ndarray, distance: np.ndarray, length: np.ndarray) -> np.ndarray:
        prime = np.uint64(PRIME)
        here = (self.sums[first + length] + prime - self.sums[first]) % prime * self.powers[distance] % prime
        return here == (self.sums[first + distance + length] + prime - self.sums[first + distance]) % prime

    def extended(self, places: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the longest stretch around each place whose words stand again at ``distance``."""
        after, before = np.zeros_like(places), np.zeros_like(places)
        for step in (1 << k for k in reversed(range(self.n.bit_length()))):
            fits = places + distance + after + step <= self.n
            at = np.where(fits, places + after, 0)
            after += step * (fits & self.alike(at, np.where(fits, distance, 0), np.where(fits, step, 0)))
            fits = places - before - step >= 0
            at = np.where(fits, places - before - step, 0)
            before += step * (fits & self.alike(at, distance, np.where(fits, step, 0)))
        return places - before, places + distance + after


def find_runs(words: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Start, length and smallest period of every run in ``words`` (numbers that tell words apart), in order.

    A run is a stretch of at least ``least`` words (10 or more) and two periods that
    no word beside it carries on.
    """
    if least < 4 * LEAST_BLOCK - 2:
        raise ValueError(f"runs of {least} words are too short to hold a block")
    if len(words) < least:
        return np.zeros((0, 3), np.int64)
    # spread numbers, so that different blocks hardly ever have a sum of zero
    codes = np.random.default_rng(11).integers(1, PRIME, int(words.max()) + 1).astype(np.uint64)[words]
    soon = _next_places(codes)
    repeats, runs = None, np.zeros((0, 3), np.int64)
    low, high, block = 1, 2 * LEAST_BLOCK + 2, LEAST_BLOCK
    while 2 * low <= len(words):
        starts = np.arange(0, len(words) - block - low + 1, block)
        far = np.append(0, np.cumsum(soon >= high))
        starts = starts[far[starts + block - LEAST_BLOCK + 1] == far[starts]]
        starts = starts[~_inside(runs[2 * runs[:, 2] <= low], starts, starts + high + block)]
        at_once = max(1, TRANSFORMED // (2 * (high - low + block)))
        for part in range(0, len(starts), at_once):
            chosen = starts[part : part + at_once]
            found, distance = block_matches(codes, chosen, block, low, high)
            if len(found):
                repeats = repeats or _Repeats(codes)
                runs = _with_new_runs(runs, words, repeats, chosen[found], distance, least)
        low, high, block = high, 2 * high, high // 2
    return runs


def _next_places(codes: np.ndarray) -> np.ndarray:
    """How far behind each place the same few words start again, or a distance past the end; never too far."""
    count = len(codes) - LEAST_BLOCK + 1
    pieces = codes[:count].copy()
    for place in range(1, LEAST_BLOCK):
        pieces = pieces * np.uint64(0x9E3779B97F4A7C15) + codes[place : place + count]
    order = np.argsort(pieces, kind="stable")
    same = pieces[order[1:]] == pieces[order[:-1]]
    found = np.full(count, 2 * len(codes))
    found[order[:-1][same]] = (order[1:] - order[:-1])[same]
    return found


def _inside(runs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each stretch lies in one of ``runs``, where no longer period can be new."""
    if not len(runs):
        return np.zeros(len(starts), bool)
    reach = np.append(0, np.maximum.accumulate(runs[:, 0] + runs[:, 1]))
    return reach[np.searchsorted(runs[:, 0], starts, side="right")] >= ends


def _settled(words: np.ndarray, place: int, start: int, end: int, period: int) -> tuple[int, int, int]:
    """Start, length and period of the stretch around ``place``; found anew if equal sums were a coincidence."""
    same = words[start : end - period] == words[start + period : end]
    ends = (start == 0 or words[start - 1] != words[start - 1 + period]) and (end == len(words) or words[end] != words[end - period])
    if not (ends and same.all()):
        breaks = np.concatenate([[-1], np.flatnonzero(words[:-period] != words[period:]), [len(words) - period]])
        after = np.searchsorted(breaks, place)
        start, end = min(int(breaks[after - 1]) + 1, place), int(breaks[after]) + period
    return start, end - start, period


def _with_new_runs(
    runs: np.ndarray, words: np.ndarray, repeats: _Repeats, places: np.ndarray, distance: np.ndarray, least: int
) -> np.ndarray:
    """``runs`` and those that seeds extend to; a run that is found with several periods keeps the smallest."""
    start, end = repeats.extended(places, distance)
    stretches, seeds = np.unique(np.column_stack([start, end, distance]), axis=0, return_index=True)
    long = stretches[:, 1] - stretches[:, 0] >= np.maximum(least, 2 * stretches[:, 2])
    new = [_settled(words, place, *stretch) for place, stretch in zip(places[seeds[long]].tolist(), stretches[long].tolist())]
    new = [run for run in new if run[1] >= max(least, 2 * run[2])]
    found = np.concatenate([runs, np.array(new, np.int64).reshape(-1, 3)])
    found = found[np.lexsort(found.T[::-1])]
    return found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(1))[: len(found)]]


def collapsed(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that are left if each run keeps only its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()] if len(runs) else words


def with_runs(documents: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``document`` (all columns but ``text``), ``runs`` and ``collapsed`` of each row.

    ``runs`` has start, length and period of every periodic run of words, and
    ``collapsed`` is the text with the first period of each run only, with one
    space between words. Words are separated by ASCII white space. A null or empty
    text has no runs and collapses to an empty one. Rows are judged by themselves,
    so repeated rows, missing ids and other columns change nothing.
    """
    prepare_workers(documents.sparkSession)

    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed binary")
    def periodic(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                words, numbers = text.split(), {}
                codes = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
                runs = find_runs(codes, least)
                spans = [dict(zip(("start", "length", "period"), run)) for run in runs.tolist()]
                rows.append((spans, b" ".join(collapsed(words, runs))))
            yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    document = F.struct(*(c for c in documents.columns if c != "text")).alias("document")
    found = documents.select(document, periodic(text_bytes()).alias("found"))
    return found.select("document", "found.runs", F.col("found.collapsed").cast("string").alias("collapsed"))
