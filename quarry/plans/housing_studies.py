"""Studies of recorded property sales: how fair assessments are, and how prices moved.

Prices of 100 dollars and less are nominal (gifts, transfers) and left out of all.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import nan_to_null
from quarry.operators.neighbours import nearest_rows
from quarry.operators.quantile_summaries import merged_quantiles, summarise
from quarry.operators.quantiles import grouped_medians
from quarry.operators.unique_columns import unique_column_sets
from quarry.plans.housing import SALES
from quarry.sources.literals import literal_rows
from quarry.sources.tables import read_table, write_version

NOMINAL_PRICE = 100
COMPARABLES = 5


def assessment_ratio_rows(sales: DataFrame) -> DataFrame:
    """Level, uniformity and fairness of assessed values against sale prices, per tax district.

    ``median_ratio`` is the usual assessed share of the price, ``dispersion`` the mean
    distance from it in percent, and ``price_related_differential`` is above 1 where dear
    properties are assessed lower than cheap ones. NULL is a district of its own.
    """
    counted = sales.filter((F.col("sale_price") > NOMINAL_PRICE) & (F.col("total_value") > 0)).select(
        "tax_district", "sale_price", "total_value", (F.col("total_value").cast("double") / F.col("sale_price")).alias("ratio")
    )
    medians = grouped_medians(counted, "tax_district", "ratio").withColumnsRenamed({"tax_district": "__district", "median": "median_ratio"})
    joined = counted.join(medians, F.col("tax_district").eqNullSafe(F.col("__district")))
    level = F.sum("total_value").cast("double") / F.sum("sale_price")
    return joined.groupBy("tax_district").agg(
        F.count("*").alias("sales"),
        F.first("median_ratio").alias("median_ratio"),
        (100 * F.avg(F.abs(F.col("ratio") - F.col("median_ratio"))) / F.first("median_ratio")).alias("dispersion"),
        (F.avg("ratio") / level).alias("price_related_differential"),
    )


def assessment_ratio_study(spark: SparkSession, folder: str) -> DataFrame:
    """Assessed values compared with sale prices in each tax district."""
    return assessment_ratio_rows(read_table(spark, folder, SALES))


def year_levels(years: list[int], steps: list[tuple[int, int, int, float]]) -> dict[int, float]:
    """Least-squares level of each year linked to the first one, whose level is 0.

    ``steps`` has (earlier year, later year, pairs, summed log price changes).
    """
    place = {year: i for i, year in enumerate(years)}
    normal, change = np.zeros((len(years), len(years))), np.zeros(len(years))
    for earlier, later, pairs, total in steps:
        a, b = place[earlier], place[later]
        normal[[a, b], [a, b]] += pairs
        normal[[a, b], [b, a]] -= pairs
        change[[a, b]] += [-total, total]
    linked = {0} if years else set()
    while more := {int(j) for i in linked for j in np.flatnonzero(normal[i])} - linked:
        linked |= more
    free = sorted(linked - {0})
    levels = np.linalg.solve(normal[np.ix_(free, free)], change[free]) if free else []
    return {years[0]: 0.0} | {years[i]: float(level) for i, level in zip(free, levels)} if years else {}


def price_index_rows(sales: DataFrame) -> DataFrame:
    """Yearly price index from parcels sold more than once: sale_year, pairs, price_index (100 in the first year).

    Each sale is compared with the parcel's next one. The pairs are summed for each pair
    of years in Spark; only these sums, one for each two calendar years, are fitted on
    the driver. A year that no chain of pairs links to the first has a NULL index.
    """
    counted = sales.filter((F.col("sale_price") > NOMINAL_PRICE) & F.col("sale_date").isNotNull())
    in_order = Window.partitionBy("parcel_id").orderBy("sale_date", "unique_id")
    year, price = F.year("sale_date"), F.log(F.col("sale_price").cast("double"))
    pairs = counted.select(year.alias("later"), F.lag(year).over(in_order).alias("earlier"), (price - F.lag(price).over(in_order)).alias("change"))
    sums = pairs.groupBy("earlier", "later").agg(F.count("*").alias("pairs"), F.sum("change").alias("change")).collect()
    years = sorted({row["later"] for row in sums})
    steps = [tuple(row) for row in sums if row["earlier"] not in (None, row["later"])]
    levels = year_levels(years, steps)
    touching = {y: sum(n for earlier, later, n, _ in steps if y in (earlier, later)) for y in years}
    rows = [(y, touching[y], 100 * float(np.exp(levels[y])) if y in levels else None) for y in years]
    return literal_rows(sales.sparkSession, rows, ["sale_year", "pairs", "price_index"], ["int", "bigint", "double"])


def repeat_sales_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """House price index that a changing mix of properties does not distort."""
    return price_index_rows(read_table(spark, folder, SALES))


def monthly_price_summaries(sales: DataFrame) -> DataFrame:
    """Summaries of the prices of each calendar month (its first day), to be stored: month, n, points."""
    counted = sales.filter((F.col("sale_price") > NOMINAL_PRICE) & F.col("sale_date").isNotNull())
    return summarise(counted, [F.trunc("sale_date", "month").alias("month")], F.col("sale_price"))


def rolling_quartile_rows(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Price quartiles over the ``months`` that end with each month, from stored summaries alone.

    A month may have several summaries, one from each delivery of sales, so later
    deliveries add theirs and no sale is read twice. There is a row for every month from the
    first with sales to the last, those without sales included.
    """
    ends = summaries.agg(F.min("month").alias("first"), F.max("month").alias("last")).filter("first IS NOT NULL")
    every = ends.select(F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("month"))
    reaches = F.sequence(F.lit(0), F.lit(months - 1))
    counted_in = summaries.select("n", "points", F.explode(F.transform(reaches, lambda i: F.add_months("month", i))).alias("month"))
    quartiles = merged_quantiles(counted_in, ["month"], {"lower_quartile": 0.25, "median_price": 0.5, "upper_quartile": 0.75}, "sales")
    return every.join(quartiles, "month", "left").withColumn("sales", F.coalesce("sales", F.lit(0).cast("long")))


def rolling_price_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve-month sale price quartiles for every month; the monthly summaries behind them are stored."""
    summaries = write_version(monthly_price_summaries(read_table(spark, folder, SALES)), "sale_price_summaries")
    return rolling_quartile_rows(summaries)


def find_sale_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every smallest set of columns that identifies a sale without its recording number: key_columns, column_count."""
    keys = unique_column_sets(read_table(spark, folder, SALES).drop("unique_id"))
    rows = sorted((", ".join(sorted(key)), len(key)) for key in keys)
    return literal_rows(spark, rows, ["key_columns", "column_count"], ["string", "int"])


def comparable_sale_rows(sales: DataFrame, count: int = COMPARABLES) -> DataFrame:
    """Each sale's value as the median price of the ``count`` most similar sales of other parcels: unique_id, comparables, estimated_price.

    Similar sales have the same land use, and nearly the same acreage, assessed value and
    day. Sales without these, or with a nominal price, have no estimate and support none.
    """
    counted = sales.filter((F.col("sale_price") > NOMINAL_PRICE) & (nan_to_null("acreage") > 0) & (nan_to_null("total_value") > 0))
    days = F.datediff("sale_date", F.lit("1970-01-01").cast("date"))
    axes = {"size": F.log("acreage"), "worth": F.log(F.col("total_value").cast("double")), "years": days / 365}
    points = counted.select(
        F.col("unique_id").alias("id"), F.col("land_use").alias("kind"), F.col("parcel_id").alias("owner"), F.col("sale_price").alias("value"), *[c.alias(a) for a, c in axes.items()]
    )
    found = nearest_rows(points, list(axes), count).withColumn("sorted", F.array_sort("values"))
    middle = [F.get("sorted", F.floor((F.col("n") - i) / 2).cast("int")).cast("double") for i in (0, 1)]
    estimate = F.when(F.col("n") > 0, (middle[0] + middle[1]) / 2)
    return found.select(F.col("id").alias("unique_id"), F.col("n").alias("comparables"), estimate.alias("estimated_price"))


def value_from_comparable_sales(spark: SparkSession, folder: str) -> DataFrame:
    """What each sold property is worth by the prices of the five most similar sales."""
    return comparable_sale_rows(read_table(spark, folder, SALES))
