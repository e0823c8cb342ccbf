"""Pearson correlations and least-squares lines.

``correlation_matrix`` stacks every row into one entry per column pair where both
values are present, and aggregates per pair with Spark's numerically stable
co-moment aggregates (``covar_pop``, ``var_pop``). Map-side combining leaves one
small group per pair per task, so the shuffle is a few rows per task whatever the
data size, and the code generated per pair stays small (a single wide aggregate
with every pair's moments grows past what code generation handles well).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import nan_to_null
from quarry.functions.text import column
from quarry.sources.literals import literal_rows


MAX_PAIRS_PER_PASS = 2000


def correlation_matrix(df: DataFrame, columns: Sequence[str], max_pairs_per_pass: int = MAX_PAIRS_PER_PASS) -> DataFrame:
    """Long-form correlation matrix: one row per ordered pair (column_a, column_b, r).

    r uses the rows where both values are present (NaN counts as missing); it is
    NULL with fewer than two such rows or when either column is constant on them.
    The diagonal is 1 or NULL, and r(a, b) = r(b, a) by construction. Only one
    triangle is computed; on wide tables the pairs are split into passes of at
    most ``max_pairs_per_pass``, so no row is stacked into more entries than that.
    """
    columns = list(columns)
    clean = df.select(*[nan_to_null(column(c).cast("double")).alias(f"c{i}") for i, c in enumerate(columns)])
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    chunks = [pairs[i : i + max_pairs_per_pass] for i in range(0, len(pairs), max_pairs_per_pass)]
    per_pair = None
    for chunk in chunks:
        part = _pair_correlations(clean, chunk)
        per_pair = part if per_pair is None else per_pair.unionByName(part)
    # every pair appears even when no row has both values
    grid = literal_rows(df.sparkSession, pairs, ["a", "b"], ["int", "int"])
    full = grid.join(per_pair, ["a", "b"], "left")
    names = F.array(*[F.lit(c) for c in columns])
    mirrored = full.select(
        F.explode(
            F.when(
                F.col("a") == F.col("b"),
                F.array(F.struct(F.col("a").alias("i"), F.col("b").alias("j"), F.col("r"))),
            ).otherwise(
                F.array(
                    F.struct(F.col("a").alias("i"), F.col("b").alias("j"), F.col("r")),
                    F.struct(F.col("b").alias("i"), F.col("a").alias("j"), F.col("r")),
                )
            )
        ).alias("e")
    )
    return mirrored.select(
        names[F.col("e.i")].alias("column_a"), names[F.col("e.j")].alias("column_b"), F.col("e.r").alias("r")
    )


def _pair_correlations(clean: DataFrame, pairs: list[tuple[int, int]]) -> DataFrame:
    """(a, b, r) for the given column pairs, from one aggregation over the stacked rows."""
    entries = F.array(
        *[
            F.struct(F.lit(i).alias("a"), F.lit(j).alias("b"), F.col(f"c{i}").alias("x"), F.col(f"c{j}").alias("y"))
            for i, j in pairs
        ]
    )
    stacked = clean.select(F.inline(entries)).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    moments = stacked.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        (F.min("x") < F.max("x")).alias("x_varies"),
        (F.min("y") < F.max("y")).alias("y_varies"),
    )
    # Merged partial variances of a constant column can round to slightly more than 0.
    defined = F.col("x_varies") & F.col("y_varies") & (F.col("vx") > 0) & (F.col("vy") > 0)
    r = F.when(F.col("a") == F.col("b"), F.when(F.col("x_varies"), F.lit(1.0))).otherwise(
        F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy")))))
    )
    return moments.select("a", "b", r.alias("r"))


def pearson(x: str, y: str) -> Column:
    """Aggregate: Pearson correlation of two columns that are present together, or both NULL.

    NULL with fewer than two present rows, or if either column is constant.
    """
    spread = F.sqrt(F.var_pop(x) * F.var_pop(y))
    r = F.try_divide(F.covar_pop(x, y), spread)
    return F.when(_varies(F.col(x)) & _varies(F.col(y)) & r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def _varies(value: Column) -> Column:
    return F.coalesce(F.min(value) < F.max(value), F.lit(False))


def trend_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line of ``y`` on ``x``: one row of n, slope, intercept and r_squared.

    ``n`` counts all rows; the fit uses the rows where both values are present.
    Slope, intercept and r_squared are NULL when ``x`` is constant or fewer than
    two points remain; r_squared is also NULL when ``y`` is constant.
    """
    xv, yv = nan_to_null(column(x).cast("double")), nan_to_null(column(y).cast("double"))
    sums = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_count(yv, xv).alias("pairs"),
        F.regr_sxx(yv, xv).alias("sxx"),
        F.regr_syy(yv, xv).alias("syy"),
        F.regr_sxy(yv, xv).alias("sxy"),
        F.regr_avgx(yv, xv).alias("mean_x"),
        F.regr_avgy(yv, xv).alias("mean_y"),
        _varies(F.when(yv.isNotNull(), xv)).alias("x_varies"),
        _varies(F.when(xv.isNotNull(), yv)).alias("y_varies"),
    )
    fit = F.col("x_varies") & (F.col("sxx") > 0)
    slope = F.when(fit, F.col("sxy") / F.col("sxx"))
    return sums.select(
        "n",
        slope.alias("slope"),
        F.when(fit, F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        F.when(fit & F.col("y_varies") & (F.col("syy") > 0), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias("r_squared"),
    )
