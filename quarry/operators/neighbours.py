"""The nearest rows to each row, by a few numbers that describe it.

Rows lie in a grid. Each looks for neighbours in its own cell and the cells around it. What
it finds is certain if enough neighbours are closer than a cell is wide. The other rows look
again in a wider grid, but no farther than the neighbours that they have found. Rows in dense
places are done at once, and only those far from all others ever look far.

Of rows at exactly the same place only a few can be among the nearest of any other, so the
rest are left out of the search, and a place with very many rows costs no more than others.

Both sides of every join grow with the rows, so all are merge joins: stored rows are far
smaller than the same rows in memory, and by their stored size they could be broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.tables import write_version

GROWTH = 2.5
"""How much wider each grid is than the one before."""


def nearest_rows(points: DataFrame, axes: list[str], count: int) -> DataFrame:
    """For each row of ``points`` its ``count`` nearest others, or all if there are fewer: id, n, values.

    ``points`` has id (unique), kind, owner, value and the numbers in ``axes`` (no NULL or
    NaN). Neighbours have the same kind and another owner. Distance is the root of the
    summed squares of the differences; equally near rows are taken by id. ``values`` holds
    the neighbours' values, nearest first.
    """
    points = write_version(points.select("id", "kind", "owner", "value", *axes), "neighbour_points")
    of_owner = F.row_number().over(Window.partitionBy("kind", *axes, "owner").orderBy("id"))
    at_place = F.row_number().over(Window.partitionBy("kind", *axes).orderBy("id"))
    # An owner's own rows are no neighbours of his; at most ``count`` of the first 2 * ``count`` are his.
    few = points.withColumn("rank", of_owner).filter(F.col("rank") <= count).withColumn("rank", at_place).filter(F.col("rank") <= 2 * count)
    few = write_version(few.drop("rank"), "neighbour_places")

    spread = few.agg(F.count("*"), *[F.stddev_pop(a) for a in axes], *[F.max(a) - F.min(a) for a in axes]).first()
    n, deviations, extent = spread[0], spread[1 : 1 + len(axes)], max((x for x in spread[1 + len(axes) :] if x), default=0.0)
    typical = [d for d in deviations if d]
    width = 4 * (reduce(lambda a, b: a * b, typical, 1.0) / max(n, 1)) ** (1 / max(len(typical), 1))

    waiting, done = points.drop("value").withColumn("within", F.lit(float("inf"))), []
    cells = [f"cell{i}" for i in range(len(axes))]
    while True:
        width = min(width, extent * 1.001 or 1.0)
        grid = {c: F.floor(F.col(a) / width) for c, a in zip(cells, axes)}
        others = few.select("kind", F.col("id").alias("other"), F.col("owner").alias("other_owner"), "value", *[F.col(a).alias(f"other_{a}") for a in axes], *[g.alias(c) for c, g in grid.items()])
        looking = waiting.withColumns(grid)
        for c in cells:
            looking = looking.withColumn(c, F.explode(F.array(F.col(c) - 1, F.col(c), F.col(c) + 1)))
        distance = reduce(lambda a, b: a + b, [(F.col(a) - F.col(f"other_{a}")) ** 2 for a in axes])
        pairs = looking.join(others.hint("merge"), ["kind", *cells]).filter("owner <> other_owner").withColumn("distance", distance)
        pairs = pairs.filter("distance <= within").select("id", "other", "value", "distance")
        rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "other"))
        nearest = pairs.withColumn("rank", rank).filter(F.col("rank") <= count)
        values = F.transform(F.array_sort(F.collect_list(F.struct("rank", "value"))), lambda v: v["value"])
        found = nearest.groupBy("id").agg(F.count("*").alias("n"), F.max("distance").alias("farthest"), values.alias("values"))
        found = write_version(waiting.join(found.hint("merge"), "id", "left"), "neighbours")
        if width >= extent:  # every row of its kind was within reach
            done.append(found)
            break
        certain = F.coalesce((F.col("n") == count) & (F.col("farthest") <= width**2), F.lit(False))
        done.append(found.filter(certain))
        within = F.when(F.col("n") == count, F.col("farthest")).otherwise(float("inf"))
        waiting = found.filter(~certain).withColumn("within", within).drop("n", "farthest", "values")
        if waiting.isEmpty():
            break
        width *= GROWTH
    return reduce(DataFrame.union, [found.select("id", F.coalesce("n", F.lit(0)).cast("int").alias("n"), "values") for found in done])
