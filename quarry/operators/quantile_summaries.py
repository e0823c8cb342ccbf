"""Small summaries of a column that are stored, merged later, and answer quantiles.

A summary of n values holds their number and the values at 200 evenly spaced ranks, each of
which stands for n / 200 values. Merging is putting summaries side by side: the errors add
up to half a percent of all values, however many summaries there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POINTS = 200
ACCURACY = 10_000
"""Ranks within a summary are right to one part in this many of its values."""


def summarise(df: DataFrame, keys: list[Column], value: Column) -> DataFrame:
    """A summary of ``value`` for each combination of ``keys``: the keys, n, and the array points. NULL values do not count."""
    ranks = [i / POINTS for i in range(1, POINTS + 1)]
    rows = df.select(*keys, value.alias("__value")).filter("__value IS NOT NULL")
    names = [c for c in rows.columns if c != "__value"]
    return rows.groupBy(*names).agg(F.count("*").alias("n"), F.percentile_approx("__value", ranks, ACCURACY).alias("points"))


def merged_quantiles(summaries: DataFrame, keys: list[str], quantiles: dict[str, float], count_name: str = "n") -> DataFrame:
    """Quantiles of all values in the ``summaries`` that share ``keys``: the keys, the number of values, one column each.

    ``quantiles`` maps column names to shares between 0 and 1. Every result is one of the
    values, and results never fall from a smaller share to a larger one.
    """
    # In units of 1 / POINTS, a point stands for n values.
    points = summaries.select(*keys, "n", F.explode("points").alias("__value")).groupBy(*keys, "__value").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys)
    reached = F.sum("n").over(group.orderBy("__value").rowsBetween(Window.unboundedPreceding, 0))
    ranked = points.select(*keys, "__value", reached.alias("__reached"), F.sum("n").over(group).alias("__all"))
    found = [F.min(F.when(F.col("__reached") >= share * F.col("__all"), F.col("__value"))).alias(name) for name, share in quantiles.items()]
    return ranked.groupBy(*keys).agg((F.max("__all") / POINTS).cast("long").alias(count_name), *found)
