"""Links and groups of vectors against all pairs compared one by one."""

from __future__ import annotations

import numpy as np
import pytest

from riskfold.llm.components import connected_components
from riskfold.llm.near_vectors import link_vectors


def by_hand(vectors: dict[int, list], similarity: float = 0.95) -> dict[int, tuple[int, int]]:
    """Number of links and smallest reachable id of each vector."""
    good = {}
    for i, v in vectors.items():
        if v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            good[i] = np.array(v, float) / np.linalg.norm(np.array(v, float))
    links = {
        i: {j for j in good if i != j and len(good[i]) == len(good[j]) and good[i] @ good[j] >= similarity} if i in good else set()
        for i in vectors
    }
    found = {}
    for i in vectors:
        seen, todo = {i}, [i]
        while todo:
            fresh = links[todo.pop()] - seen
            seen |= fresh
            todo += fresh
        found[i] = len(links[i]), min(seen)
    return found


@pytest.mark.parametrize("block_rows", [7, 2048])
def test_equals_all_pairs(spark, block_rows):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    vectors = {i: (centres[i % 12] + rng.normal(size=8) * 0.22).astype(np.float32).tolist() for i in range(140)}
    vectors |= {200 + i: vectors[3] for i in range(9)}
    vectors |= {300: None, 301: [0.0] * 8, 302: [None] + [1.0] * 7, 303: [float("nan")] * 8, 304: [float("inf")] * 8}
    vectors |= {305: [1.0, 2.0], 306: [2.0, 4.0], 307: [], 308: [2 * x for x in vectors[5]]}
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], "vec_id long, embedding array<float>, copies int")
    rows = link_vectors(table, block_rows=block_rows).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in rows} == by_hand(vectors)
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)
    assert len(rows) == len(vectors)


def test_groups_of_blocks_find_every_link(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(5, 6))
    vectors = {i: (centres[i % 5] + rng.normal(size=6) * 0.2).tolist() for i in range(90)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    rows = link_vectors(table, block_rows=6, group_blocks=4).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in rows} == by_hand(vectors)


def test_no_vectors(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_components_of_paths_stars_and_circles(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    links = links + links[:5]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long").repartition(7)).collect()}
    expected = {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 140)} | {201: 200, 202: 200}
    assert found == expected
