"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.tables import prepare_workers, written


def _trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the links of each batch by one link per node, to the smallest node it reaches there."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(node: int) -> int:
            while (above := parent.setdefault(node, node)) != node:
                parent[node] = parent[above]
                node = above
            return node

        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
        yield pd.DataFrame([(n, root(n)) for n in list(parent) if root(n) != n], columns=["a", "b"], dtype="int64")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node that is not itself the smallest.

    ``links`` has two columns of ids. In each round every node's neighbours are
    linked to its smallest neighbour, first the larger ones, then the others,
    until all nodes point straight at the smallest. Rounds grow with the
    logarithm of the graph's width, and each is written before the next.
    """
    prepare_workers(links.sparkSession)
    a, b = (F.col(name).cast("long") for name in links.columns[:2])
    found = written(links.select(a.alias("a"), b.alias("b")).where("a <> b").mapInPandas(_trees, "a long, b long"), "links")
    before = None
    while True:
        both = found.union(found.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        found = written(smaller.union(lowest).distinct(), "links")
        state = found.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before or not state[0]:
            return found.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
