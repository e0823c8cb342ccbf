"""Frequencies, top-k lists, scatter points and ordered peeks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import column as named


def value_counts(df: DataFrame, column: str, count_name: str = "count", keep_null: bool = False) -> DataFrame:
    """Rows per distinct value of ``column`` (exact comparison), most frequent first.

    NULL is left out unless ``keep_null``. Ties are ordered by value so the result
    has a total order.
    """
    source = df if keep_null else df.filter(named(column).isNotNull())
    counts = source.groupBy(named(column)).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(named(count_name).desc(), named(column).asc_nulls_first())


def top_k(df: DataFrame, k: int, order: Sequence) -> DataFrame:
    """The first ``k`` rows under ``order``; Spark plans this as a bounded top-k per task."""
    return df.orderBy(*order).limit(k)


def scatter_points(df: DataFrame, x: str, y: str, count_name: str = "points") -> DataFrame:
    """Distinct (x, y) points with how many rows fall on each."""
    return df.groupBy(named(x), named(y)).agg(F.count(F.lit(1)).alias(count_name))


def head(df: DataFrame, n: int, order: str) -> DataFrame:
    """The ``n`` rows with the smallest ``order`` value, in ascending order."""
    return df.orderBy(named(order).asc()).limit(n)


def tail(df: DataFrame, n: int, order: str) -> DataFrame:
    """The ``n`` rows with the largest ``order`` value, in ascending order."""
    return df.orderBy(named(order).desc()).limit(n).orderBy(named(order).asc())
