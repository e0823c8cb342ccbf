"""Quantiles, interquartile fences, outlier removal and box-plot figures.

Exact quantiles interpolate linearly: over the n sorted values x0..x(n-1) the
q-quantile at h = (n - 1) * q is x(floor h) + (h - floor h) * (x(floor h + 1) - x(floor h)).

``exact_quantiles`` counts rows per distinct value (map-side combined, so a value that
holds a third of all rows becomes one row with a large count) and stores the counts.
The distinct values are cut into ``buckets`` ranges at approximate quantiles (one small
broadcast row per column), cumulative counts are taken per bucket (one task per column
and bucket) and offset by the counts of earlier buckets, and the ranks each quantile
needs are looked up in the bucket that holds them. The plan is the same for every size.

``approx_quantiles`` is the one-pass alternative for inputs too large to rank;
its error is bounded in rank by ``1 / accuracy`` of the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import nan_to_null
from quarry.functions.text import column
from quarry.sources.literals import literal_rows
from quarry.sources.tables import write_version

WHISKER = 1.5


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Stack the named columns into (column_name, value double), skipping NULL and NaN."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), column(c).cast("double").alias("value")) for c in columns])
    stacked = df.select(F.inline(pairs))
    return stacked.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def _probability_grid(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]) -> DataFrame:
    """One literal row per (column_name, q), to keep columns that have no values."""
    rows = [(c, float(p)) for c in columns for p in probabilities]
    return literal_rows(df.sparkSession, rows, ["column_name", "q"], ["string", "double"])


def value_counts_by_column(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per distinct value of each column: column_name, value, c."""
    return long_values(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], buckets: int | None = None
) -> DataFrame:
    """Exact linear-interpolated quantiles: one row per (column_name, q) with ``value``.

    NULL and NaN are skipped; a column with no values gives NULL. ``buckets`` is the
    number of value ranges per column, the session's shuffle partitions by default.
    """
    columns, probabilities = list(columns), [float(p) for p in probabilities]
    buckets = max(2, buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return quantiles_of_counts(write_version(value_counts_by_column(df, columns), "value_counts"), columns, probabilities, buckets)


def quantiles_of_counts(counts: DataFrame, columns: Sequence[str], probabilities: Sequence[float], buckets: int | None = None) -> DataFrame:
    """``exact_quantiles`` from stored counts of each column's values (column_name, value, c)."""
    buckets = buckets or max(2, int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranked = _ranked_quantiles(counts, list(probabilities), buckets)
    return _probability_grid(counts, columns, probabilities).join(ranked, ["column_name", "q"], "left")


def grouped_medians(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of ``value`` in each group of the text column ``group``: group, median.

    NULL and NaN values are skipped; NULL is a group of its own. The values are ranked
    in buckets, as in ``exact_quantiles``, so a group of any size is spread over tasks.
    """
    present = df.filter(nan_to_null(value).isNotNull())
    name = F.to_json(F.struct(column(group).alias("name"))).alias("column_name")  # text for every group, NULL included
    counts = present.groupBy(name, column(value).cast("double").alias("value")).agg(F.count(F.lit(1)).alias("c"))
    buckets = max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranked = _ranked_quantiles(write_version(counts, "value_counts"), [0.5], buckets, small=lambda side: side)
    return ranked.select(F.from_json("column_name", "name string")["name"].alias(group), F.col("value").alias("median"))


def _ranked_quantiles(
    counts: DataFrame, probabilities: list[float], buckets: int, small: Callable[[DataFrame], DataFrame] = F.broadcast
) -> DataFrame:
    """Quantiles of stored value counts (column_name, value, c); ``small`` marks join sides of a few rows per column_name."""
    cut_points = [i / buckets for i in range(1, buckets)]
    cuts = counts.groupBy("column_name").agg(F.percentile_approx("value", cut_points, 10000).alias("cuts"))
    bucketed = counts.join(small(cuts), "column_name").select(
        "column_name", "value", "c", F.size(F.filter("cuts", lambda b: b < F.col("value"))).alias("bucket")
    )

    per_bucket = bucketed.groupBy("column_name", "bucket").agg(F.sum("c").alias("bucket_rows"))
    by_bucket = Window.partitionBy("column_name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bucket = per_bucket.select(
        "column_name",
        "bucket",
        "bucket_rows",
        (F.sum("bucket_rows").over(by_bucket) - F.col("bucket_rows")).alias("offset"),
        F.sum("bucket_rows").over(Window.partitionBy("column_name")).alias("n"),
    )

    # Ranks needed per (column, q): lo = floor(h) and hi = lo + 1 (capped), 0-based.
    totals = per_bucket.groupBy("column_name").agg(F.first("n").alias("n"))
    probs = F.array(*[F.lit(p) for p in probabilities])
    targets = totals.select("column_name", "n", F.explode(probs).alias("q")).withColumn(
        "h", (F.col("n") - 1) * F.col("q")
    )
    targets = targets.withColumn("lo", F.floor("h").cast("long")).withColumn(
        "hi", F.least(F.col("lo") + 1, F.col("n") - 1)
    )
    wanted = targets.select("column_name", F.explode(F.array("lo", "hi")).alias("rank")).distinct()
    located = wanted.join(small(per_bucket), "column_name").filter(
        (F.col("rank") >= F.col("offset")) & (F.col("rank") < F.col("offset") + F.col("bucket_rows"))
    ).select("column_name", "bucket", "rank", "offset")

    within = Window.partitionBy("column_name", "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = bucketed.select("column_name", "bucket", "value", "c", F.sum("c").over(within).alias("cum"))
    picked = ranked.join(small(located), ["column_name", "bucket"]).filter(
        (F.col("rank") - F.col("offset") >= F.col("cum") - F.col("c")) & (F.col("rank") - F.col("offset") < F.col("cum"))
    ).select("column_name", "rank", "value")

    lo = picked.select("column_name", F.col("rank").alias("lo"), F.col("value").alias("x_lo"))
    hi = picked.select("column_name", F.col("rank").alias("hi"), F.col("value").alias("x_hi"))
    return (
        targets.join(lo, ["column_name", "lo"]).join(hi, ["column_name", "hi"])
        .select("column_name", "q", (F.col("x_lo") + (F.col("h") - F.col("lo")) * (F.col("x_hi") - F.col("x_lo"))).alias("value"))
    )


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """One-pass approximate quantiles: one row per (column_name, q) with ``value``.

    Each value is one of the column's values, with rank error at most
    ``1 / accuracy`` of the number of values. NULL and NaN are skipped.
    """
    probabilities = [float(p) for p in probabilities]
    per_column = long_values(df, columns).groupBy("column_name").agg(
        F.percentile_approx("value", probabilities, accuracy).alias("values")
    )
    probs = F.array(*[F.lit(p) for p in probabilities])
    exploded = per_column.select("column_name", F.inline(F.arrays_zip(probs.alias("q"), F.col("values").alias("value"))))
    return _probability_grid(df, columns, probabilities).join(exploded, ["column_name", "q"], "left")


def quartiles(df: DataFrame, columns: Sequence[str], approximate: bool = False) -> DataFrame:
    """One row per column: ``column_name``, ``q1`` and ``q3`` (exact unless ``approximate``)."""
    if approximate:
        quantiles = approx_quantiles(df, columns, [0.25, 0.75])
    else:
        quantiles = exact_quantiles(df, columns, [0.25, 0.75])
    return _quartile_columns(quantiles)


def quartiles_of_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact ``quartiles`` from stored counts of each column's values (column_name, value, c)."""
    return _quartile_columns(quantiles_of_counts(counts, columns, [0.25, 0.75]))


def _quartile_columns(quantiles: DataFrame) -> DataFrame:
    return quantiles.groupBy("column_name").agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q3"),
    )


def fences(quartile_frame: DataFrame, whisker: float = WHISKER) -> DataFrame:
    """Add ``iqr``, ``lower_fence`` and ``upper_fence`` to a frame of q1 and q3."""
    iqr = F.col("q3") - F.col("q1")
    return quartile_frame.withColumns(
        {
            "iqr": iqr,
            "lower_fence": F.col("q1") - F.lit(whisker) * iqr,
            "upper_fence": F.col("q3") + F.lit(whisker) * iqr,
        }
    )


def _fence_row(fence_frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot per-column fences into one row, so it can be broadcast beside every row."""
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.max(F.when(F.col("column_name") == c, F.col("lower_fence"))).alias(f"__lo{i}"))
        aggs.append(F.max(F.when(F.col("column_name") == c, F.col("upper_fence"))).alias(f"__hi{i}"))
    return fence_frame.agg(*aggs)


def fence_values(fence_frame: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Collect per-column (lower, upper) fences: two numbers per column, bounded by the column count."""
    row = _fence_row(fence_frame, columns).first()
    return {c: (row[f"__lo{i}"], row[f"__hi{i}"]) for i, c in enumerate(columns)}


def outside_literal_fences(fence_map: dict[str, tuple[float | None, float | None]]) -> Column:
    """True where any value lies strictly outside fixed fences; NULL, NaN and missing fences never count."""
    tests = []
    for c, (lower, upper) in fence_map.items():
        value = column(c).cast("double")
        usable = value.isNotNull() & ~F.isnan(value)
        bounds = []
        if lower is not None:
            bounds.append(value < F.lit(float(lower)))
        if upper is not None:
            bounds.append(value > F.lit(float(upper)))
        if bounds:
            tests.append(F.coalesce(usable & reduce(lambda a, b: a | b, bounds), F.lit(False)))
    return reduce(lambda a, b: a | b, tests) if tests else F.lit(False)


def outside_fences(columns: Sequence[str]) -> Column:
    """True where any tested value lies strictly outside its fences (needs ``_fence_row`` columns).

    NULL and NaN values are never outliers, and a column without fences tests nothing.
    """
    tests = []
    for i, c in enumerate(columns):
        value = column(c).cast("double")
        usable = value.isNotNull() & ~F.isnan(value)
        test = usable & ((value < F.col(f"__lo{i}")) | (value > F.col(f"__hi{i}")))
        tests.append(F.coalesce(test, F.lit(False)))
    return reduce(lambda a, b: a | b, tests)


def drop_outliers(
    df: DataFrame,
    columns: Sequence[str],
    fence_frame: DataFrame | None = None,
    approximate: bool = False,
) -> DataFrame:
    """Remove rows with any tested value strictly outside 1.5 IQR of its quartiles.

    Fences are computed once over ``df`` (or taken from ``fence_frame``); values on a
    fence stay. The fences are a single row (two numbers per tested column), so the
    broadcast is bounded by the number of columns, not by the data.
    """
    columns = list(columns)
    if fence_frame is None:
        fence_frame = fences(quartiles(df, columns, approximate=approximate))
    row = _fence_row(fence_frame, columns)
    flagged = df.crossJoin(F.broadcast(row))
    return flagged.filter(~outside_fences(columns)).select(*[column(c) for c in df.columns])


def box_summary(df: DataFrame, columns: Sequence[str], whisker: float = WHISKER) -> DataFrame:
    """Box-plot figures per column.

    ``n``, ``q1``, ``median``, ``q3``, the fences, the whiskers (the most extreme
    values not beyond the fences) and the number of ``outliers`` strictly outside.
    With no values, everything but ``n`` and ``outliers`` is NULL.
    """
    columns = list(columns)
    quantiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    stats = quantiles.groupBy("column_name").agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q3"),
    )
    stats = fences(stats, whisker).drop("iqr")
    values = long_values(df, columns).join(F.broadcast(stats.select("column_name", "lower_fence", "upper_fence")), "column_name")
    value = F.col("value")
    inside = (value >= F.col("lower_fence")) & (value <= F.col("upper_fence"))
    figures = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(value >= F.col("lower_fence"), value)).alias("lower_whisker"),
        F.max(F.when(value <= F.col("upper_fence"), value)).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"),
    )
    result = stats.join(figures, "column_name", "left")
    return result.select(
        "column_name",
        F.coalesce("n", F.lit(0).cast("long")).alias("n"),
        "q1",
        "median",
        "q3",
        "lower_fence",
        "upper_fence",
        "lower_whisker",
        "upper_whisker",
        F.coalesce("outliers", F.lit(0).cast("long")).alias("outliers"),
    )


def grouped_approx_quantiles(
    df: DataFrame,
    groups: Sequence[Column],
    column_name: str,
    probabilities: Sequence[float],
    names: Sequence[str],
    count_name: str = "rows",
    accuracy: int = 10000,
) -> DataFrame:
    """Per group: the number of non-missing values and approximate quantiles named ``names``.

    Each group keeps a fixed-size sketch (map-side combined), so a group holding a
    third of all rows costs the same memory as a small one. Each quantile is one
    of the group's values, with rank error at most ``1 / accuracy`` of the group's
    count.
    """
    value = nan_to_null(column(column_name).cast("double")) if _is_floating(df, column_name) else column(column_name)
    present = df.filter(value.isNotNull())
    stats = present.groupBy(*groups).agg(
        F.count(F.lit(1)).alias(count_name),
        F.percentile_approx(value, [float(p) for p in probabilities], accuracy).alias("__q"),
    )
    return stats.select(
        *[c for c in stats.columns if c not in ("__q",)],
        *[F.col("__q")[i].alias(n) for i, n in enumerate(names)],
    )


def _is_floating(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.typeName() in ("double", "float")
