from __future__ import annotations

import numpy as np
import pytest

from documents import sorted_rows
from quarry.llm import vector_join


def expected(rows, min_cosine):
    """All pairs compared."""
    good = [v is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and np.any(v) for _, v in rows]
    links = {i: {i} for i in range(len(rows))}
    for i in range(len(rows)):
        for j in range(i):
            if good[i] and good[j] and len(rows[i][1]) == len(rows[j][1]):
                a, b = np.array(rows[i][1], dtype=float), np.array(rows[j][1], dtype=float)
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= min_cosine:
                    links[i].add(j)
                    links[j].add(i)
    out = []
    for i, (vec_id, _) in enumerate(rows):
        reached, new = {i}, {i}
        while new:
            new = set().union(*(links[k] for k in new)) - reached
            reached |= new
        smallest = min((rows[k][0] for k in reached if rows[k][0] is not None), default=None)
        out.append((vec_id, len(links[i]) - 1, smallest, vec_id == smallest))
    return sorted(out, key=repr)


@pytest.mark.parametrize("tile, kind", [(16_384, "float"), (9, "double")])
def test_against_comparing_all_pairs(spark, monkeypatch, tile, kind):
    monkeypatch.setattr(vector_join, "TILE_VECTORS", tile)
    rng = np.random.default_rng(tile)
    vectors = list(rng.standard_normal((60, 16)))
    for base in vectors[:6]:
        vectors += list(base + rng.standard_normal((12, 16)) * rng.uniform(0.05, 0.35))
    vectors += [vectors[3]] * 5 + [vectors[4] * 1000, -vectors[4], vectors[0][:3], vectors[0][:3] * 2]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, []), (902, [0.0] * 16), (903, [None] + [1.0] * 15), (904, [float("nan")] * 16), (905, [float("inf")] * 16)]
    rows += [(None, rows[3][1]), (7, rows[8][1]), (7, rows[7][1])]
    df = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>").selectExpr("*", "1 AS row", "2 AS copies", "3 AS links")
    assert sorted_rows(vector_join.similar_vectors(df, 0.95)) == expected(rows, 0.95)


def test_empty_table(spark):
    assert vector_join.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
