"""Near-duplicate texts by ProbMinHash sketches of their word shingles.

Every shingle sends arrivals of a Poisson process, at the rate of its weight,
to random registers; a register keeps the shingle that arrived first. Texts
agree in a register with the probability of their Jaccard similarity. A text is
done as soon as no later arrival can come first anywhere. Texts that agree in a
band of registers are compared exactly.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.components import connected_components
from riskfold.llm.marks import may_be_among
from riskfold.llm.tables import packed, prepare_workers, text_bytes, unpacked, written
from riskfold.llm.words import words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Texts of similarity 0.8 miss each other in all bands once in 20,000 times.
BANDS = 25
BAND_REGISTERS = 5
BATCH_TEXTS = 500
#: Texts of one family of copies that are compared at a time with as many others.
BLOCK_TEXTS = 500
#: Column that numbers the rows of a written table, as ids may be missing or stand in several rows.
ROW = "near_text_row"
SKETCHED = "row_id long, unnamed boolean, doc_id long, same binary, bands array<long>"
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers from any others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(text: bytes, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text and how often each occurs; a shorter text is one shingle, an empty one none."""
    found = words(text)
    codes = np.fromiter(map(zlib.crc32, found), np.uint64, len(found))
    if not len(codes):
        return codes, np.zeros(0, np.int64)
    size = min(size, len(codes))
    total = np.full(len(codes) - size + 1, size, np.uint64)
    for place in range(size):
        total = (total + codes[place : place + len(total)]) * MIX
        total ^= total >> np.uint64(32)
    return np.unique(total, return_counts=True)


def sketches(sets: list[np.ndarray], weights: list[np.ndarray], registers: int) -> np.ndarray:
    """One row of registers per set: in each the element whose first arrival came first, 0 for an empty set."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    rate = np.concatenate(weights).astype(float) if sets else np.zeros(0)
    first = np.full(len(sets) * registers, np.inf)
    winner = np.zeros(len(first), np.uint64)
    time, turn = np.zeros(len(element)), 0
    while len(element):
        turn += 1
        draw = _mixed(element + np.uint64(turn * int(MIX) % 2**64))
        time = time - np.log1p(-(draw >> np.uint64(11)).astype(float) * 2.0**-53) / rate
        place = owner * registers + (((_mixed(draw) >> np.uint64(32)) * np.uint64(registers)) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = first[place] == time
        winner[place[won]] = element[won]
        open_still = time < first.reshape(-1, registers).max(1)[owner]
        owner, element, rate, time = (part[open_still] for part in (owner, element, rate, time))
    return winner.reshape(-1, registers)


def _sketch_texts(bands: int, band_registers: int, size: int, by_count: bool):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scale = np.cumprod(np.full(band_registers, MIX))
        for batch in batches:
            for start in range(0, len(batch), BATCH_TEXTS):
                part = batch[start : start + BATCH_TEXTS]
                found = [shingles(text, size) for text in part["text"]]
                sets = [s for s, _ in found]
                weights = [counts if by_count else np.ones(len(counts)) for _, counts in found]
                rows = sketches(sets, weights, bands * band_registers).reshape(len(sets), bands, band_registers)
                hashed = _mixed((rows * scale).sum(2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
                same = [
                    hashlib.blake2b(s.tobytes() + w.astype("<f8").tobytes(), digest_size=16).digest() if len(s) else None
                    for s, w in zip(sets, weights)
                ]
                found_bands = [row if len(s) else row[:0] for s, row in zip(sets, hashed.view(np.int64))]
                yield part[["row_id", "unnamed", "doc_id"]].assign(same=same, bands=found_bands)

    return sketch


def _numbered(documents: DataFrame) -> DataFrame:
    """``documents`` with a number for each row, written so that every later scan sees the same numbers."""
    return written(documents.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def _texts(rows: DataFrame) -> DataFrame:
    doc_id = F.col("doc_id").cast("long")
    return rows.select(
        F.col(ROW).alias("row_id"), doc_id.isNull().alias("unnamed"), F.coalesce(doc_id, F.lit(0)).alias("doc_id"),
        text_bytes().alias("text"),
    )


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets have at least this Jaccard similarity."""
    left, right = (sets.select(F.col("row_id").alias(side), F.col("shingles").alias(f"of_{side}")) for side in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    either = F.size("of_a") + F.size("of_b") - common
    return pairs.join(left, "a").join(right, "b").where(common >= similarity * either).select("a", "b")


def near_duplicates(
    documents: DataFrame,
    similarity: float = SIMILARITY,
    size: int = SHINGLE_WORDS,
    bands: int = BANDS,
    band_registers: int = BAND_REGISTERS,
) -> DataFrame:
    """``doc_id``, ``class_id``, ``group_id`` and ``kept`` of each row.

    Documents with the same shingles form a class, named by its smallest id.
    Classes are linked if their Jaccard similarity is at least ``similarity``, and
    ``group_id`` is the smallest id reachable by links. Within a band only links to
    one member are tried at first; families that this leaves in different groups
    are then compared in blocks, so that no link between groups is missed.
    A text without words is like no other. One row of each group is ``kept``: one
    with the smallest id, also if that id stands in several rows. Rows with a null
    id take part, but name a class or group only with null, if no other row is in it.
    """
    rows = _numbered(documents.select("doc_id", "text"))
    return _grouped(rows, similarity, size, bands, band_registers).drop("row_id")


def without_near_copies(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that ``near_duplicates`` keeps, with all their columns."""
    rows = _numbered(packed(documents, "doc_id", "text"))
    kept = _grouped(rows).where("kept").select(F.col("row_id").alias(ROW))
    return unpacked(rows.join(kept, ROW, "left_semi"), documents.columns, "doc_id", "text")


def _grouped(
    rows: DataFrame,
    similarity: float = SIMILARITY,
    size: int = SHINGLE_WORDS,
    bands: int = BANDS,
    band_registers: int = BAND_REGISTERS,
) -> DataFrame:
    """The result of ``near_duplicates`` for numbered rows, with their ``row_id``."""
    prepare_workers(rows.sparkSession)
    texts = _texts(rows)
    sketch = _sketch_texts(bands, band_registers, size, by_count=False)
    own = F.struct("unnamed", "doc_id", "row_id")  # in the order in which rows are kept
    sketched = written(texts.mapInPandas(sketch, SKETCHED), "sketches").withColumn("own", own)
    worded, wordless = sketched.where("same is not null"), sketched.where("same is null")
    classes = worded.groupBy("same").agg(F.min("own").alias("class"))
    joined = worded.join(classes, "same").select("own", "class", "bands")
    members = written(joined.union(wordless.select("own", F.col("own").alias("class"), "bands")), "classes")
    leaders = members.where("own.row_id = class.row_id")

    bucketed = leaders.select("own.row_id", F.explode("bands").alias("band")).distinct()
    centres = bucketed.groupBy("band").agg(F.min("row_id").alias("centre"), F.count("*").alias("texts")).where("texts > 1")
    buckets = written(bucketed.join(centres, "band"), "buckets")

    @F.pandas_udf("array<long>")
    def shingle_set(values: pd.Series) -> pd.Series:
        return pd.Series([shingles(text, size)[0].view(np.int64) for text in values])

    compared = buckets.select("row_id").distinct()
    likely = texts.where(may_be_among(compared.select(F.xxhash64("row_id")))(F.xxhash64("row_id")))
    sets = written(likely.join(compared, "row_id").select("row_id", shingle_set("text").alias("shingles")), "shingles")
    tried = buckets.where("row_id <> centre").select(F.col("row_id").alias("a"), F.col("centre").alias("b")).distinct()
    links = written(_similar(tried, sets, similarity), "text_links")
    groups = connected_components(links)
    groups = connected_components(links.union(_untried_links(tried, groups, sets, similarity)))

    node = F.col("class.row_id")
    linked = leaders.select("class").join(groups, node == F.col("node"), "left")
    linked = written(linked.select("class", F.coalesce("component", node).alias("component")), "linked")
    firsts = linked.groupBy("component").agg(F.min("class").alias("group"))
    known = linked.join(firsts, "component").select(node.alias("node"), "group")
    ids = {"doc_id": "own", "class_id": "class", "group_id": "group"}
    return members.join(known, node == F.col("node")).select(
        "own.row_id",
        *(F.when(~F.col(f"{of}.unnamed"), F.col(f"{of}.doc_id")).alias(name) for name, of in ids.items()),
        (F.col("group.row_id") == F.col("own.row_id")).alias("kept"),
    )


def _untried_links(tried: DataFrame, groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (``a``, ``b``) between groups of texts that share bands but were not all compared so far.

    Texts joined by shared bands are dealt into blocks of bounded size, and the
    blocks are compared in pairs. Only one link per text is kept, so that the rows
    do not grow with the square of a family of copies.
    """
    families = connected_components(tried)
    group = F.coalesce("component", "row_id").alias("group")
    family = F.coalesce("family", "row_id").alias("family")
    named = (
        sets.select("row_id")
        .join(families.toDF("row_id", "family"), "row_id", "left")
        .join(groups.withColumnRenamed("node", "row_id"), "row_id", "left")
        .select("row_id", family, group)
    )
    sizes = named.groupBy("family").agg(F.count("*").alias("texts"), F.min("group").alias("low"), F.max("group").alias("high"))
    mixed = named.join(sizes.where("texts > 2 and low <> high").select("family", "texts"), "family")
    block = F.pmod(F.xxhash64("row_id"), F.ceil(F.col("texts") / BLOCK_TEXTS)).alias("block")
    dealt = mixed.select("row_id", "family", "group", block).join(sets, "row_id")
    blocks = written(
        dealt.groupBy("family", "block").agg(F.collect_list(F.struct("row_id", "group", "shingles")).alias("texts")), "blocks"
    )
    right = blocks.select("family", F.col("block").alias("other"), F.col("texts").alias("others"))
    pairs = blocks.join(right, "family").where("block <= other").select("texts", "others")
    return pairs.mapInPandas(_compare_blocks(similarity), "a long, b long")


def _compare_blocks(similarity: float):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for texts, others in batch[["texts", "others"]].itertuples(index=False):
                sizes = np.array([len(t["shingles"]) for t in others])
                ids, groups = (np.array([t[name] for t in others]) for name in ("row_id", "group"))
                every = np.concatenate([np.asarray(t["shingles"], np.int64) for t in others])
                order = np.argsort(every, kind="stable")
                every, owner = every[order], np.repeat(np.arange(len(others)), sizes)[order]
                for text in texts:
                    own = np.asarray(text["shingles"], np.int64)
                    first, end = np.searchsorted(every, own), np.searchsorted(every, own, side="right")
                    hits = np.repeat(first - np.append(0, np.cumsum(end - first)[:-1]), end - first)
                    common = np.bincount(owner[hits + np.arange(len(hits))], minlength=len(others))
                    near = (common >= similarity * (len(own) + sizes - common)) & (groups != text["group"])
                    _, one_each = np.unique(groups[near], return_index=True)
                    found += [(text["row_id"], other) for other in ids[near][one_each].tolist()]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return compare
