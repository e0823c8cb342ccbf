"""Finding embeddings that point in nearly the same direction.

Of unit vectors, a least cosine is a largest squared distance. The vectors are rotated,
so that no coordinate is special, and cut into blocks of coordinates. The distance is the
sum of the blocks' distances; if it is within the budget, at least one block keeps within
its proportional part. So for each block the vectors are joined by the range of its first
coordinate, pairs within the block's part are candidates, and candidates are verified
with the full vectors. A pair that several blocks find counts in the one where it is
closest.

Equal vectors are merged first. Ranges with many vectors are cut into tiles, and every
two tiles that may hold a pair meet in a task. Tasks return a row for each linked vector,
never the pairs.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.sources.tables import write_version

BLOCKS = 4
TILE_VECTORS = 16_384
PAIRS_AT_ONCE = 4_000_000
SLACK = 1.001
"""Widens ranges and block budgets a little, so that rounding loses no candidate."""


@functools.lru_cache(maxsize=8)
def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(dimensions).standard_normal((dimensions, dimensions)))[0]


def blocks_of(dimensions: int) -> list[slice]:
    """The coordinates of each block."""
    ends = np.linspace(0, dimensions, min(BLOCKS, dimensions) + 1).astype(int)
    return [slice(a, b) for a, b in zip(ends, ends[1:])]


def _budgets(dimensions: int, min_cosine: float) -> np.ndarray:
    sizes = np.array([b.stop - b.start for b in blocks_of(dimensions)])
    return (2 - 2 * min_cosine) * sizes / dimensions


def _units(vectors: list | np.ndarray) -> np.ndarray:
    found = np.asarray(vectors, dtype=np.float64)
    found = found / np.abs(found).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def range_cells(vector: list[float], min_cosine: float) -> list[int]:
    """For each block, the number of the range that the vector's first coordinate lies in."""
    turned = _units([vector])[0] @ rotation(len(vector))
    widths = np.sqrt(_budgets(len(vector), min_cosine)) * SLACK
    return [int(np.floor(turned[b.start] / max(w, 1e-3))) for b, w in zip(blocks_of(len(vector)), widths)]


def _pairs(left: np.ndarray, right: np.ndarray, budget: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of pairs whose rows are within the squared distance, in lists of bounded length."""
    step = max(1, PAIRS_AT_ONCE // max(1, len(right)))
    left, right = left.astype(np.float32), right.astype(np.float32)
    squares = (right**2).sum(axis=1)
    for start in range(0, len(left), step):
        part = left[start : start + step]
        distance = (part**2).sum(axis=1)[:, None] + squares - 2 * part @ right.T
        i, j = np.nonzero(distance <= budget * SLACK + 1e-5)
        i += start
        if same:
            i, j = i[i < j], j[i < j]
        for at in range(0, len(i), 100_000):
            yield i[at : at + 100_000], j[at : at + 100_000]


def _join(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Labels after joining i with j: the smallest place in each joined set."""
    while (labels[i] != labels[j]).any():
        low = np.minimum(labels[i], labels[j])
        np.minimum.at(labels, labels[i], low)
        np.minimum.at(labels, labels[j], low)
        labels = labels[labels]
    while (labels[labels] != labels).any():
        labels = labels[labels]
    return labels


def link_tiles(vectors: np.ndarray, side: np.ndarray, weights: np.ndarray, block: int, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that belong to ``block``, within the vectors if all have side 0, else between the sides.

    Returns for each vector the summed weights of those it links with, and the place of
    the first vector that it is joined with.
    """
    units = _units(vectors)
    turned = units @ rotation(units.shape[1])
    blocks, budgets = blocks_of(units.shape[1]), _budgets(units.shape[1], min_cosine)
    left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    same = not len(right)
    right = left if same else right
    counts, labels = np.zeros(len(units), dtype=np.int64), np.arange(len(units))
    for i, j in _pairs(turned[left, blocks[block]], turned[right, blocks[block]], budgets[block], same):
        i, j = left[i], right[j]
        linked = np.einsum("ij,ij->i", units[i], units[j]) >= min_cosine
        i, j = i[linked], j[linked]
        squares = (turned[i] - turned[j]) ** 2
        parts = np.column_stack([squares[:, b].sum(axis=1) for b in blocks]) / np.maximum(budgets, 1e-300)
        own = parts.argmin(axis=1) == block
        i, j = i[own], j[own]
        np.add.at(counts, i, weights[j])
        np.add.at(counts, j, weights[i])
        labels = _join(labels, i, j)
    return counts, labels


def similar_vectors(embeddings: DataFrame, min_cosine: float = 0.95) -> DataFrame:
    """Links between the rows of ``embeddings`` (vec_id, embedding) with a cosine of ``min_cosine`` or more.

    Returns for each row: vec_id, n_links (other rows linked directly), component_id (the
    smallest vec_id reachable by links, its own included) and kept (vec_id is that
    smallest). Vectors that are NULL, empty, all zero or hold a NULL or non-finite number
    link with nothing; nor do vectors of different lengths. Rows are vectors of their own
    also where a vec_id repeats or is NULL.
    """
    vector = F.col("embedding")
    numbers = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(numbers & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(usable, vector).alias("embedding"))
    rows = rows.withColumns({"h1": F.xxhash64("embedding"), "h2": F.xxhash64(F.lit(1), "embedding")})

    distinct = rows.where("embedding IS NOT NULL").groupBy("h1", "h2")
    distinct = distinct.agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("smallest"))

    @F.arrow_udf("array<int>")
    def cells(vectors: pa.Array) -> pa.Array:
        return pa.array([range_cells(v.as_py(), min_cosine) for v in vectors], pa.list_(pa.int32()))

    distinct = distinct.withColumns({"cells": cells("embedding"), "row": F.monotonically_increasing_id()})
    distinct = write_version(distinct, "distinct_vectors")

    # Unit vectors have few ranges: at most 2 / width + 1 for each block and length.
    placed = distinct.select(F.size("embedding").alias("length"), "row", F.posexplode("cells").alias("block", "cell"))
    full = placed.groupBy("length", "block", "cell").agg(F.ceil(F.count("*") / TILE_VECTORS).cast("int").alias("tiles"))
    here = placed.join(F.broadcast(full), ["length", "block", "cell"]).withColumn("tile", F.pmod(F.xxhash64("row"), "tiles").cast("int"))
    above = F.broadcast(full.select("length", "block", (F.col("cell") - 1).alias("cell"), F.col("tiles").alias("above")))
    below = F.broadcast(full.select("length", "block", (F.col("cell") + 1).alias("cell"), F.col("tiles").alias("below")))
    here = here.join(above, ["length", "block", "cell"], "left").join(below, ["length", "block", "cell"], "left")

    def meetings(tiles: str, low_cell: str, low: str, high: str, across: bool, side: str) -> DataFrame:
        others = here.where(F.col(tiles) > 0).withColumn("other", F.explode(F.sequence(F.lit(0), F.col(tiles) - 1)))
        names = {"low_cell": low_cell, "low": low, "high": high, "across": str(across), "side": side}
        return others.select("row", "length", "block", *[F.expr(e).alias(n) for n, e in names.items()])

    groups = (
        meetings("tiles", "cell", "least(tile, other)", "greatest(tile, other)", False, "int(tile > other)")
        .union(meetings("above", "cell", "tile", "other", True, "0"))
        .union(meetings("below", "cell - 1", "other", "tile", True, "1"))
    )

    def link(table: pa.Table) -> pa.Table:
        side = table.column("side").to_numpy()
        row = table.column("row").to_numpy()
        vectors = table.column("embedding").combine_chunks()
        vectors = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(row), -1)
        crossing = table.column("across")[0].as_py() or table.column("low")[0] != table.column("high")[0]
        counts, labels = np.zeros(len(row), dtype=np.int64), np.arange(len(row))
        if len(row) > 1 and (not crossing or 0 < side.sum() < len(side)):
            counts, labels = link_tiles(vectors, side, table.column("copies").to_numpy(), table.column("block")[0].as_py(), min_cosine)
        linked = counts > 0
        return pa.table({"row": row[linked], "links": counts[linked], "joined": row[labels[linked]]})

    keys = ["length", "block", "low_cell", "low", "high", "across"]
    found = groups.join(distinct.select("row", "copies", "embedding"), "row").groupBy(*keys)
    found = write_version(found.applyInArrow(link, "row long, links long, joined long"), "vector_links")

    joined = connected_components(found.select("row", "joined"))
    counts = found.groupBy("row").agg(F.sum("links").alias("links"))
    label = F.coalesce("component_id", "row").alias("label")
    labelled = distinct.drop("embedding", "cells").join(joined, distinct["row"] == joined["node"], "left").select("*", label).drop("component_id", "node")
    smallest = labelled.groupBy("label").agg(F.min("smallest").alias("component_id"))
    labelled = labelled.join(smallest, "label").join(counts, "row", "left")
    links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    labelled = labelled.select(F.col("h1").alias("_h1"), F.col("h2").alias("_h2"), links.alias("links"), "component_id")
    same = rows["embedding"].isNotNull() & (rows["h1"] == F.col("_h1")) & (rows["h2"] == F.col("_h2"))
    component = F.when(F.col("embedding").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    result = rows.join(labelled, same, "left").select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
