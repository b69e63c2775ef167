"""Packing of documents into training sequences by large-item matching and best fit.

Only the number of pieces of each length matters for the packing, and there
are at most as many lengths as a sequence has tokens. The plan is made from
these counts; it says which ranks of each length go to which sequences. Every
piece then finds its own place from its rank, in parallel.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.llm.tables import prepare_workers, text_bytes, written
from riskfold.llm.tokens import WordTokenizer

SEQUENCE_TOKENS = 2048
#: Words whose ids a task remembers; fewer take less memory and more time.
REMEMBERED_WORDS = 600_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, task int, place long"


class Run(NamedTuple):
    """Pieces of one length, by rank, that go to consecutive sequences at one offset."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    offset: int


def plan_packing(counts: dict[int, int], capacity: int) -> list[Run]:
    """Places for ``counts[length]`` pieces of each length.

    Pieces above a third of the capacity share a sequence with at most one
    other of them: each, from the longest down, is matched with the longest
    that still fits. Smaller pieces, from the longest down, go where they leave
    the least room.
    """
    left = {n: c for n, c in counts.items() if c}
    ranks: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: runs of (first sequence, sequences)
    runs: list[Run] = []
    opened = 0

    def place(length: int, pieces: int, sequence: int, room: int) -> None:
        runs.append(Run(length, ranks[length], pieces, sequence, capacity - room))
        ranks[length] += pieces
        left[length] -= pieces
        if room > length:
            gaps[room - length].append((sequence, pieces))

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((n for n in large if n <= min(length, capacity - length) and left[n]), None)
            if partner is None:
                pieces = left[length]
                place(length, pieces, opened, capacity)
            else:
                pieces = min(left[length], left[partner]) if partner != length else max(left[length] // 2, 1)
                place(length, pieces, opened, capacity)
                if left[partner]:
                    gaps[capacity - length].pop()
                    place(partner, pieces, opened, capacity - length)
            opened += pieces
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            room = min((g for g, free in gaps.items() if g >= length and free), default=None)
            if room is None:
                fresh = -(-left[length] // (capacity // length))
                gaps[capacity].append((opened, fresh))
                opened += fresh
                continue
            sequence, free = gaps[room].pop()
            pieces = min(free, left[length])
            if pieces < free:
                gaps[room].append((sequence + pieces, free - pieces))
            place(length, pieces, sequence, room)
    return runs


def token_pieces(
    documents: DataFrame, definition: str, end_id: int = 0, capacity: int = SEQUENCE_TOKENS, words: int = REMEMBERED_WORDS
) -> DataFrame:
    """Each document's ids and an end id, cut into pieces of at most ``capacity`` tokens.

    A null text is empty and gives one piece with the end id alone. ``task`` and
    ``place`` number the pieces of each length within the task that made them.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        # not kept after the task, as workers go on to other jobs that need the memory
        tokenizer, task = WordTokenizer(definition, words), TaskContext.get().partitionId()
        places: dict[int, int] = defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
                ids = tokenizer.encode(text) + end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    part = ids[4 * start : 4 * (start + capacity)]
                    length = len(part) // 4
                    rows.append((doc_id, piece, start, length, zlib.crc32(part), part, task, places[length]))
                    places[length] += 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "task", "place"]
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    prepare_workers(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInPandas(cut, PIECES)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to written pieces (see ``token_pieces``).

    Sequences are filled from 0 without gaps. An empty table gives no rows.
    """
    spark = pieces.sparkSession
    made = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = made.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    counts = {row.length: row.pieces for row in made.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    runs = spark.createDataFrame(
        [run for run in plan_packing(counts, capacity)],
        "run_length long, first_rank long, run_pieces long, first_sequence long, run_offset long",
    )
    by_length = runs.groupBy("run_length").agg(
        F.array_sort(F.collect_list(F.struct("first_rank", "first_sequence", "run_offset"))).alias("runs")
    )
    rank = F.col("before") + F.col("place")
    run = F.element_at(F.filter("runs", lambda r: r["first_rank"] <= F.col("rank")), -1)
    return (
        pieces.join(before, ["length", "task"])
        .withColumn("rank", rank)
        .join(F.broadcast(by_length), F.col("length") == F.col("run_length"))
        .withColumn("run", run)
        .withColumn("sequence_id", F.col("run.first_sequence") + F.col("rank") - F.col("run.first_rank"))
        .withColumn("offset", F.col("run.run_offset"))
        .drop("before", "place", "task", "rank", "run_length", "runs", "run")
    )


def pack_documents(
    documents: DataFrame, definition: str, end_id: int = 0, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = True,
    words: int = REMEMBERED_WORDS,
) -> DataFrame:
    """One row per piece with its ids and its place in a sequence of at most ``capacity`` tokens.

    Columns: ``doc_id``, ``piece``, ``start`` (ids of the document before the
    piece), ``length``, ``ids_crc32``, ``ids`` (little-endian unsigned 32-bit,
    left out without ``keep_ids``), ``sequence_id`` and ``offset``. Repeated rows
    and null ids are packed like any other document. ``words`` bounds what a task remembers.
    """
    pieces = token_pieces(documents, definition, end_id, capacity, words)
    return pack(written(pieces if keep_ids else pieces.drop("ids"), "packing"), capacity)
