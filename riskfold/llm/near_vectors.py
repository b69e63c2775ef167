"""Pairs of similar vectors by an epsilon grid order join, and the groups they form.

Unit vectors within the similarity lie within a distance epsilon. They are
sorted by their grid cells of that size on the leading principal axes and cut
into blocks. Pairs of intervals of the sequence are then split into pairs of
shorter ones, and those that the grid shows to be too far apart are skipped.
What is left are pairs of blocks, compared by matrix products. Tasks get the
numbers of the pairs, and a bounded group of blocks at a time is held in memory
by every executor. So blocks aren't copied to disk for each pair they are in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.llm.components import connected_components
from riskfold.llm.tables import prepare_workers, written

SIMILARITY = 0.95
#: Leading principal axes that the grid uses.
AXES = 6
BLOCK_ROWS = 2_048
#: Intervals that an interval is split into.
SPLIT = 8
#: Vectors that the principal axes come from.
SAMPLE_ROWS = 10_000
#: Bytes of vectors in a group of blocks. Executors hold two groups at a time.
GROUP_BYTES = 32 << 20
#: Pairs of blocks that a task compares.
TASK_PAIRS = 4


def _unit(raw: np.ndarray) -> np.ndarray:
    found = raw.astype(float)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _principal_axes(vectors: DataFrame, axes: int) -> np.ndarray:
    """Leading axes of a bounded sample, for vectors of one length; they only decide what can be skipped."""
    rows = vectors.count()
    draw = F.pmod(F.xxhash64("vec_id", F.lit("axes")), F.lit(1_000_000))
    sample = vectors.where(draw < int(1_000_000 * min(1.0, SAMPLE_ROWS / max(rows, 1))) + 1).select("embedding")
    found = sample.toArrow()["embedding"].to_pylist()
    if not found:
        return np.zeros((vectors.select(F.size("embedding")).first()[0], axes))
    _, vectors_by_value = np.linalg.eigh(np.cov(_unit(np.array(found)), rowvar=False, bias=True).reshape(len(found[0]), -1))
    return vectors_by_value[:, ::-1][:, :axes]


def _blocks(vectors: DataFrame, epsilon: float, axes: np.ndarray, block_rows: int) -> DataFrame:
    """The vectors in grid order, as rows of up to ``block_rows`` vectors with their bounds on each axis."""
    width = axes.shape[1]
    places = ", ".join(f"p{k} double" for k in range(width))
    bounds = ", ".join(f"low{k} double, high{k} double" for k in range(width))

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = _unit(np.stack(batch["embedding"])) @ axes if len(batch) else np.zeros((0, width))
            yield batch.assign(**{f"p{k}": found[:, k] for k in range(width)})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch])
            while len(rest) >= block_rows:
                yield pack(rest[:block_rows], number)
                rest, number = rest[block_rows:], number + 1
        if rest is not None and len(rest):
            yield pack(rest, number)

    def pack(rows: pd.DataFrame, number: int) -> pd.DataFrame:
        found = {
            "place": number,
            "ids": rows["vec_id"].to_numpy(),
            "copies": rows["copies"].to_numpy(),
            "raw": np.stack(rows["embedding"]).astype("<f8").tobytes(),
        }
        for k in range(width):
            found |= {f"low{k}": rows[f"p{k}"].min(), f"high{k}": rows[f"p{k}"].max()}
        return pd.DataFrame([found])

    projected = vectors.mapInPandas(project, f"vec_id long, copies long, embedding array<double>, {places}")
    cells = [F.floor(F.col(f"p{k}") / epsilon) for k in range(width)]
    ordered = projected.repartitionByRange(*cells, "vec_id").sortWithinPartitions(*cells, "vec_id")
    return ordered.mapInPandas(cut, f"place long, ids array<long>, copies array<long>, raw binary, {bounds}")


def _near_blocks(bounds: DataFrame, epsilon: float, width: int) -> DataFrame:
    """Pairs of block numbers, the first not above the second, that may hold vectors within ``epsilon``."""
    levels = [bounds]
    while (top := levels[-1]).count() > 1:
        extremes = [f(f"{name}{k}").alias(f"{name}{k}") for k in range(width) for f, name in ((F.min, "low"), (F.max, "high"))]
        up = top.groupBy(F.floor(F.col("number") / SPLIT).alias("number")).agg(*extremes)
        levels.append(written(up, "intervals"))
    pairs = levels[-1].select(F.col("number").alias("i"), F.col("number").alias("j"))
    for level in reversed(levels[:-1]):
        parent = F.floor(F.col("number") / SPLIT)
        left, right = (
            level.select(parent.alias(side), *(F.col(c).alias(f"{side}_{c}") for c in level.columns)) for side in "ij"
        )
        apart = sum(
            F.pow(F.greatest(F.lit(0.0), F.col(f"i_low{k}") - F.col(f"j_high{k}"), F.col(f"j_low{k}") - F.col(f"i_high{k}")), 2)
            for k in range(width)
        )
        split = pairs.join(left, "i").join(right, "j").where("i_number <= j_number").where(apart <= epsilon**2)
        pairs = written(split.select(F.col("i_number").alias("i"), F.col("j_number").alias("j")), "intervals")
    return pairs


def _local_groups(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a link matrix the smallest id it reaches within the matrix."""
    low_left, low_right = left.copy(), right.copy()
    todo = links.any(1)
    while todo.any():
        rows, columns = np.zeros(len(left), bool), np.zeros(len(right), bool)
        fresh = np.flatnonzero(todo)[:1]
        while len(fresh):
            rows[fresh] = True
            new = links[fresh].any(0) & ~columns
            columns |= new
            fresh = np.flatnonzero(links[:, new].any(1) & ~rows)
        low = min(left[rows].min(), right[columns].min())
        low_left[rows], low_right[columns] = low, low
        todo &= ~rows
    return low_left, low_right


def _compare(similarity: float):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                a, b = (_unit(np.frombuffer(raw, "<f8").reshape(len(ids), -1)) for raw, ids in ((row.i_raw, row.i_ids), (row.j_raw, row.j_ids)))
                links = a @ b.T >= similarity
                same = row.i == row.j
                if same:
                    np.fill_diagonal(links, False)
                low_a, low_b = _local_groups(links, row.i_ids, row.j_ids)
                sides = [(row.i_ids, links @ row.j_copies, low_a)]
                if not same:
                    sides.append((row.j_ids, row.i_copies @ links, low_b))
                for ids, counts, low in sides:
                    hit = counts > 0
                    yield pd.DataFrame({"vec_id": ids[hit], "n_links": counts[hit], "low": low[hit]})

    return compare


def _compared(blocks: DataFrame, pairs: DataFrame, similarity: float, group_blocks: int) -> DataFrame:
    """Links between the vectors of each pair of blocks, one pair of groups of blocks after the other."""
    group = {side: F.floor(F.col(side) / group_blocks) for side in "ij"}
    found = None
    for row in pairs.groupBy(group["i"].alias("i"), group["j"].alias("j")).count().orderBy("i", "j").collect():
        listed = pairs.where((group["i"] == row.i) & (group["j"] == row.j))
        listed = listed.repartition(-(-row["count"] // TASK_PAIRS), "i", "j")
        for side in "ij":
            first = row[side] * group_blocks
            held = blocks.where(F.col("number").between(first, first + group_blocks - 1))
            held = held.select(F.col("number").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in ("ids", "copies", "raw")))
            listed = listed.join(F.broadcast(held), side)
        linked = written(listed.mapInPandas(_compare(similarity), "vec_id long, n_links long, low long"), "vector_links")
        found = linked if found is None else found.union(linked)
    return found


def link_vectors(vectors: DataFrame, similarity: float = SIMILARITY, block_rows: int = BLOCK_ROWS, group_blocks: int | None = None) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of each row of ``vectors`` (``vec_id``, ``embedding``).

    Two vectors link if their cosine is at least ``similarity``. Equal vectors
    are compared once and counted as often as they occur. A vector that is null,
    zero or has null or non-finite components links with nothing, nor do vectors
    of different lengths. ``component_id`` is the smallest id reachable by links;
    rows that share a ``vec_id`` count as vectors of their own.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    distinct = written(
        rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors"
    )
    epsilon = float(np.sqrt(2 - 2 * similarity)) * (1 + 1e-9)
    found = None
    for (length,) in distinct.select(F.size("embedding")).distinct().collect():
        part = distinct.where(F.size("embedding") == length).select("vec_id", "copies", "embedding")
        axes = _principal_axes(part, min(AXES, length))
        blocks = written(_blocks(part, epsilon, axes, block_rows), "vector_blocks")
        order = Window.orderBy("place")
        numbers = written(
            blocks.select("place", *(c for c in blocks.columns if c[:3] in ("low", "hig"))).withColumn("number", F.row_number().over(order) - 1),
            "intervals",
        )
        numbered = written(blocks.select("place", "ids", "copies", "raw").join(F.broadcast(numbers.select("place", "number")), "place"), "vector_blocks")
        pairs = _near_blocks(numbers.drop("place"), epsilon, axes.shape[1])
        linked = _compared(numbered, pairs, similarity, group_blocks or max(1, GROUP_BYTES // (8 * length * block_rows)))
        found = linked if found is None else found.union(linked)
    if found is None:
        found = spark.createDataFrame([], "vec_id long, n_links long, low long")
    components = connected_components(found.select("vec_id", "low"))
    totals = found.groupBy("vec_id").agg(F.sum("n_links").alias("others"))
    groups = (
        distinct.join(totals, "vec_id", "left")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "embedding",
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    joined = rows.withColumn("embedding", F.when(usable, F.col("embedding"))).join(groups, "embedding", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
