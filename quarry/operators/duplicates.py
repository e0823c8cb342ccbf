"""Finding and removing repeated rows.

Keys may be column names or expressions; grouping, windows and the null-safe joins
below all treat NULL as equal to NULL, which is what a duplicate test needs.

Skew: a key may hold a large share of all rows. ``keep_first`` filters on
``row_number() == 1``, which Spark plans as a partial per-partition group limit
before the shuffle, so a hot key ships at most one row per map task.
``repeats_after_first`` pre-aggregates the keys and joins back, so the hot key
becomes a skewed join partition that adaptive execution can split.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from quarry.functions.numbers import nan_to_null
from quarry.functions.text import column as named

KeyLike = Column | str


def _key_columns(keys: Sequence[KeyLike]) -> list[Column]:
    return [named(k) if isinstance(k, str) else k for k in keys]


def _all(df: DataFrame) -> list[Column]:
    return [named(c) for c in df.columns]


def _named_keys(df: DataFrame, keys: Sequence[KeyLike]) -> tuple[DataFrame, list[str]]:
    """Attach each key as a hidden column so it can be grouped and joined on."""
    names = [f"__key{i}" for i in range(len(keys))]
    return df.withColumns(dict(zip(names, _key_columns(keys)))), names


def keep_first(df: DataFrame, keys: Sequence[KeyLike], order: str) -> DataFrame:
    """Keep, for each key, the row with the smallest ``order`` value; values unchanged."""
    window = Window.partitionBy(*_key_columns(keys)).orderBy(named(order).asc())
    return df.withColumn("__rank", F.row_number().over(window)).filter(F.col("__rank") == 1).drop("__rank")


def first_of_equal_rows(df: DataFrame, order: str) -> DataFrame:
    """Keep the first row (smallest ``order``) of each set of rows equal in every other column.

    NULL equals NULL and, in floating-point columns, NaN equals NULL; the kept
    row's values are returned unchanged. Every data column is a grouping key, so
    this is a plain hash aggregation with map-side combining: no sort, and a row
    repeated a million times is combined before it is shuffled. Floating-point
    columns are grouped by their NaN-folded value and take the kept row's
    original value with ``min_by``.
    """
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    data = [c for c in df.columns if c != order]
    keys = [nan_to_null(named(c)).alias(f"__key{i}") if c in floats else named(c) for i, c in enumerate(data)]
    firsts = df.groupBy(*keys).agg(
        F.min(named(order)).alias(order), *[F.min_by(named(c), named(order)).alias(c) for c in data if c in floats]
    )
    return firsts.select(*_all(df))


def _join_on_keys(left: DataFrame, right: DataFrame, names: Sequence[str], how: str) -> DataFrame:
    """Join on hidden key columns with NULL equal to NULL; the right side's key copies are dropped.

    The right side's keys are renamed first, so frames derived from the same
    source can be joined without ambiguous column references.
    """
    renamed = right.withColumnsRenamed({n: f"{n}__r" for n in names})
    match = reduce(lambda a, b: a & b, [F.col(n).eqNullSafe(F.col(f"{n}__r")) for n in names])
    joined = left.join(renamed, match, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(*[f"{n}__r" for n in names])


def repeats_after_first(df: DataFrame, keys: Sequence[KeyLike], order: str) -> DataFrame:
    """Rows that have another row with the same key and a smaller ``order`` value.

    Together with ``keep_first`` this returns every input row exactly once.
    """
    keyed, names = _named_keys(df, keys)
    firsts = (
        keyed.groupBy(*names)
        .agg(F.min(named(order)).alias("__first"), F.count(F.lit(1)).alias("__rows"))
        .filter(F.col("__rows") > 1)
    )
    joined = _join_on_keys(keyed, firsts, names, "inner")
    return joined.filter(named(order) > F.col("__first")).select(*_all(df))


HOT_KEY_ROWS = 1_000_000
HOT_KEY_SPLITS = 1024


def ranked_repeats(
    df: DataFrame,
    keys: Sequence[KeyLike],
    order: str,
    rank_name: str = "row_num",
    hot_rows: int = HOT_KEY_ROWS,
    splits: int = HOT_KEY_SPLITS,
) -> DataFrame:
    """Every row ranked 2 or later within its key by ``order`` (unique within a key), with its rank.

    Only keys that occur more than once are ranked: a pre-aggregated key count,
    joined back with a semi-join, keeps single rows out of the shuffle. A key with
    more than ``hot_rows`` rows is not ranked in one task: its ``order`` values
    are cut into ``splits`` ranges at approximate quantiles, each range is ranked
    in its own task, and each range's ranks are offset by the row counts of the
    ranges before it, so the ranks stay exact.
    """
    keyed, names = _named_keys(df, keys)
    counts = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("__rows")).filter(F.col("__rows") > 1)
    candidates = _join_on_keys(keyed, counts, names, "inner")

    cut_points = [i / splits for i in range(1, splits)]
    hot = (
        candidates.filter(F.col("__rows") > hot_rows)
        .groupBy(*names)
        .agg(F.percentile_approx(named(order), cut_points, 10000).alias("__cuts"))
    )
    with_cuts = _join_on_keys(candidates, hot, names, "left")
    sliced = with_cuts.withColumn(
        "__slice",
        F.when(F.col("__cuts").isNull(), F.lit(0)).otherwise(F.size(F.filter("__cuts", lambda c: c < named(order)))),
    ).drop("__cuts", "__rows")

    within = Window.partitionBy(*[F.col(n) for n in names], F.col("__slice")).orderBy(named(order).asc())
    local = sliced.withColumn("__local", F.row_number().over(within))
    sizes = sliced.groupBy(*names, "__slice").agg(F.count(F.lit(1)).alias("__size"))
    earlier = Window.partitionBy(*[F.col(n) for n in names]).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__size").over(earlier), F.lit(0))).drop("__size")
    ranked = _join_on_keys(local, offsets, [*names, "__slice"], "inner").select(
        *_all(df), (F.col("__local") + F.col("__offset")).cast("int").alias(rank_name)
    )
    return ranked.filter(F.col(rank_name) >= 2)


def key_repeat_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key seen more than once: how many rows, and how many distinct rows.

    ``distinct_rows == 1`` means the key only has exact repeats; more means the
    rows differ somewhere. Two aggregations with map-side combining, so a hot key
    is reduced before it is shuffled.
    """
    per_row = df.groupBy(*_all(df)).agg(F.count(F.lit(1)).alias("__copies"))
    return (
        per_row.groupBy(*[named(k) for k in keys])
        .agg(F.sum("__copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("row_count") > 1)
    )
