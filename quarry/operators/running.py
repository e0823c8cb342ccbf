"""Running totals per entity in time order.

The reports need ``SUM(x) OVER (PARTITION BY entity ORDER BY time)`` with the
default RANGE frame, so rows sharing a time share the total, the total is NULL
until the first non-NULL value, and it carries over later NULLs.

Windowing the detail rows directly sends every row of an entity to one task. Both
functions here first reduce the rows to one per (entity, time) with a map-side
combined aggregation, run the window over that much smaller table, and join the
totals back on (entity, time). A hot entity then costs one row per day in the
window, and a hot (entity, time) key is a skewed join partition that adaptive
execution can split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import column as named


def _per_time_window(entity: str, time: str) -> Window:
    # One row per (entity, time) in the reduced table, so a ROWS frame gives the
    # same totals as the RANGE frame over the detail rows.
    return Window.partitionBy(entity).orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_total(df: DataFrame, entity: str, time: str, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over rows of the same entity dated on or before this row."""
    keyed = df.withColumns({"__entity": named(entity), "__time": named(time)})
    per_time = keyed.groupBy("__entity", "__time").agg(F.sum(value).alias("__step"))
    totals = per_time.select(
        F.col("__entity").alias("__total_entity"),
        F.col("__time").alias("__total_time"),
        F.sum("__step").over(_per_time_window("__entity", "__time")).alias(name),
    )
    match = F.col("__entity").eqNullSafe(F.col("__total_entity")) & F.col("__time").eqNullSafe(F.col("__total_time"))
    return keyed.join(totals, match, "inner").select(*[named(c) for c in df.columns], named(name))


def joined_running_total(
    left: DataFrame,
    right: DataFrame,
    entity: str,
    time: str,
    value: Column,
    value_side: str,
    name: str,
) -> DataFrame:
    """Inner-join ``left`` and ``right`` on (entity, time) and add a running total of ``value``.

    ``value`` is an expression over the columns of ``value_side`` ("left" or
    "right"). The total at a row is the sum of ``value`` over all joined rows of
    the same entity dated on or before it; repeated keys multiply as in the join.
    The join keys appear once, first, as in a join on column names.

    The join is never windowed: at each (entity, time) the joined rows contribute
    (rows on the other side) x (sum of ``value`` on its side), computed from two
    pre-aggregated per-key tables. Only the per-key table is windowed.
    """
    keys = [entity, time]
    steps = joined_steps(left, right, keys, value, value_side)
    totals = steps.select(
        F.col("__k0").alias("__t0"),
        F.col("__k1").alias("__t1"),
        F.sum("step").over(_per_time_window("__k0", "__k1")).alias(name),
    )
    left_keyed = _keyed(left, keys, "__l")
    right_keyed = _keyed(right, keys, "__r")
    joined = left_keyed.join(
        right_keyed, (F.col("__l0") == F.col("__r0")) & (F.col("__l1") == F.col("__r1")), "inner"
    )
    with_totals = joined.join(totals, (F.col("__l0") == F.col("__t0")) & (F.col("__l1") == F.col("__t1")), "inner")
    rest_left = [c for c in left.columns if c not in keys]
    rest_right = [c for c in right.columns if c not in keys]
    return with_totals.select(
        F.col("__l0").alias(entity),
        F.col("__l1").alias(time),
        *[named(c) for c in rest_left],
        *[named(c) for c in rest_right],
        named(name),
    )


def _keyed(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """``df`` without its key columns, which are copied to ``<prefix>0``, ``<prefix>1``, ..."""
    rest = [named(c) for c in df.columns if c not in keys]
    return df.select(*[named(k).alias(f"{prefix}{i}") for i, k in enumerate(keys)], *rest)


def joined_steps(left: DataFrame, right: DataFrame, keys: list[str], value: Column, value_side: str) -> DataFrame:
    """Per join key, the sum of ``value`` over the rows the inner join would produce.

    One row per key present on both sides: the keys as ``__k0``, ``__k1``, ... and
    ``step`` = (rows on the other side) x (sum of ``value`` on its side), NULL when
    every value is NULL. Both sides are pre-aggregated before the shuffle, so the
    join is never materialised.
    """
    measured, other = (left, right) if value_side == "left" else (right, left)
    sums = measured.groupBy(*[named(k).alias(f"__k{i}") for i, k in enumerate(keys)]).agg(F.sum(value).alias("__sum"))
    counts = other.groupBy(*[named(k).alias(f"__c{i}") for i, k in enumerate(keys)]).agg(F.count(F.lit(1)).alias("__count"))
    match = reduce(lambda a, b: a & b, [F.col(f"__k{i}") == F.col(f"__c{i}") for i in range(len(keys))])
    joined = sums.join(counts, match, "inner")
    return joined.select(*[F.col(f"__k{i}") for i in range(len(keys))], (F.col("__sum") * F.col("__count")).alias("step"))
