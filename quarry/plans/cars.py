"""Exploration of car specification listings.

``car_models`` has one row per line of a spec file; ``line_no`` is unique and
rises in file order, and stands in for the row order of the file. The exploration
prepares the table for charts in five steps:

1. drop six columns the analysis never uses;
2. rename the rest to short names;
3. keep the first (smallest ``line_no``) of each set of rows equal in all ten
   data columns, where NULL and NaN count as the same missing value;
4. drop rows with a missing value (NULL or NaN) in any data column;
5. drop rows with any measure more than 1.5 IQR outside its quartiles, with
   fences computed once over the rows left after step 4.

``explore_cars`` builds the stages lazily; the jobs read
``<folder>/car_models.parquet``.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from quarry.functions import is_missing, nan_to_null
from quarry.operators.columns import drop_columns, rename_columns
from quarry.operators.correlation import correlation_matrix, trend_line
from quarry.operators.duplicates import first_of_equal_rows, repeats_after_first
from quarry.operators.frequency import head, scatter_points, tail, top_k
from quarry.operators.joint_outliers import joint_outliers
from quarry.operators.profile import column_types, missing_counts
from quarry.operators.quantiles import (
    box_summary,
    grouped_approx_quantiles,
    drop_outliers,
    fence_values,
    fences,
    outside_literal_fences,
    quartiles,
    quartiles_of_counts,
    value_counts_by_column,
)
from quarry.sources.literals import literal_rows
from quarry.sources.tables import read_table, write_version

log = logging.getLogger(__name__)

CARS = "car_models"
ORDER = "line_no"
# Columns the exploration never uses.
UNUSED_COLUMNS = ["engine_fuel_type", "market_category", "vehicle_style", "popularity", "number_of_doors", "vehicle_size"]
# Short names for the remaining columns.
SHORT_NAMES = {
    "engine_hp": "hp",
    "engine_cylinders": "cylinders",
    "transmission_type": "transmission",
    "driven_wheels": "drive_mode",
    "highway_mpg": "mpg_h",
    "city_mpg": "mpg_c",
    "msrp": "price",
}
# Numeric measures tested for outliers after renaming.
MEASURES = ["year", "hp", "cylinders", "mpg_h", "mpg_c", "price"]
# Numeric columns of the raw table (line_no excluded).
RAW_MEASURES = ["year", "engine_hp", "engine_cylinders", "number_of_doors", "highway_mpg", "city_mpg", "popularity", "msrp"]
# Columns drawn as box plots.
BOX_COLUMNS = ["price", "hp", "cylinders"]


def _cars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CARS)


def data_columns(df: DataFrame) -> list[str]:
    """Every column but the row-order column."""
    return [c for c in df.columns if c != ORDER]


def _duplicate_keys(df: DataFrame) -> list:
    """Data columns as duplicate-test keys, with NaN folded into NULL."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return [nan_to_null(F.col(c)) if isinstance(types[c], (DoubleType, FloatType)) else F.col(c) for c in data_columns(df)]


def renamed(cars: DataFrame) -> DataFrame:
    """Steps 1 and 2: drop the unused columns and rename the rest."""
    return rename_columns(drop_columns(cars, UNUSED_COLUMNS), SHORT_NAMES)


def deduplicated(frame: DataFrame) -> DataFrame:
    """Step 3: keep the first row of each set of rows equal in every data column."""
    return first_of_equal_rows(frame, ORDER)


def repeated_rows(frame: DataFrame) -> DataFrame:
    """Rows that repeat an earlier row in every data column."""
    return repeats_after_first(frame, _duplicate_keys(frame), ORDER)


def complete_rows(frame: DataFrame) -> DataFrame:
    """Step 4: rows with no NULL or NaN in any data column (empty text is a value)."""
    types = {f.name: f.dataType for f in frame.schema.fields}
    missing = [is_missing(F.col(c), types[c]) for c in data_columns(frame)]
    any_missing = missing[0]
    for test in missing[1:]:
        any_missing = any_missing | test
    return frame.filter(~any_missing)


@dataclass
class CarExploration:
    """The frames after each exploration step."""

    renamed: DataFrame
    deduplicated: DataFrame
    complete: DataFrame
    cleaned: DataFrame

    def shape(self) -> DataFrame:
        """Row and data-column counts per stage (line_no not counted)."""
        stages = [
            ("renamed", self.renamed),
            ("deduplicated", self.deduplicated),
            ("complete", self.complete),
            ("cleaned", self.cleaned),
        ]
        parts = [
            frame.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("stage"), "rows", F.lit(len(data_columns(frame))).cast("int").alias("columns")
            )
            for name, frame in stages
        ]
        shape = parts[0]
        for part in parts[1:]:
            shape = shape.unionByName(part)
        return shape


def explore_cars(cars: DataFrame, approximate: bool = False) -> CarExploration:
    """Build every exploration stage lazily; ``approximate`` takes fences from one-pass quartiles."""
    frame = renamed(cars)
    unique = deduplicated(frame)
    complete = complete_rows(unique)
    cleaned = drop_outliers(complete, MEASURES, approximate=approximate)
    return CarExploration(frame, unique, complete, cleaned)


def cleaned_cars(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned rows of the exploration (lazy)."""
    return explore_cars(_cars(spark, folder)).cleaned


# ---------------------------------------------------------------- first look


def car_head(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """First listings of the file in file order."""
    return head(_cars(spark, folder), n, ORDER)


def car_tail(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Last listings of the file, in file order."""
    return tail(_cars(spark, folder), n, ORDER)


def car_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """The stored type of each column, to spot numbers kept as text."""
    return column_types(spark, _cars(spark, folder))


def drop_car_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The listings without the six unused columns."""
    return drop_columns(_cars(spark, folder), UNUSED_COLUMNS)


def rename_car_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The listings without the unused columns, with short names."""
    return renamed(_cars(spark, folder))


# ---------------------------------------------------------------- duplicates and gaps


def car_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that repeat an earlier row once the unused columns are gone."""
    return repeated_rows(renamed(_cars(spark, folder)))


def car_drop_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The first of each set of repeated rows, in file order."""
    return deduplicated(renamed(_cars(spark, folder)))


def car_count_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per data column of the de-duplicated frame."""
    unique = deduplicated(renamed(_cars(spark, folder)))
    return missing_counts(unique, data_columns(unique)).select("column_name", "missing")


def car_count_present(spark: SparkSession, folder: str) -> DataFrame:
    """Present values per data column of the de-duplicated frame."""
    unique = deduplicated(renamed(_cars(spark, folder)))
    counts = missing_counts(unique, data_columns(unique))
    return counts.select("column_name", (F.col("rows") - F.col("missing")).alias("present"))


def car_drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """De-duplicated rows without a missing value in any data column."""
    return complete_rows(deduplicated(renamed(_cars(spark, folder))))


def impute_missing_with_mean(spark: SparkSession, folder: str, columns: tuple[str, ...] = ("hp", "cylinders")) -> DataFrame:
    """Fill missing horsepower and cylinders with their means instead of dropping rows.

    The means are taken once over the present values of the de-duplicated frame;
    they are one row, broadcast beside every row.
    """
    unique = deduplicated(renamed(_cars(spark, folder)))
    means = unique.agg(*[F.avg(nan_to_null(F.col(c))).alias(f"__mean_{c}") for c in columns])
    filled = unique.crossJoin(F.broadcast(means))
    return filled.select(
        *[F.coalesce(nan_to_null(F.col(c)), F.col(f"__mean_{c}")).alias(c) if c in columns else F.col(c) for c in unique.columns]
    )


# ---------------------------------------------------------------- quartiles and outliers


def car_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Lower and upper quartiles of each measure over the complete rows."""
    stages = explore_cars(_cars(spark, folder))
    return quartiles(stages.complete, MEASURES)


def car_iqr(spark: SparkSession, folder: str) -> DataFrame:
    """Interquartile range of each measure over the complete rows."""
    stages = explore_cars(_cars(spark, folder))
    return fences(quartiles(stages.complete, MEASURES)).select("column_name", "iqr")


def car_box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot figures for price, horsepower and cylinders of the complete rows."""
    stages = explore_cars(_cars(spark, folder))
    return box_summary(stages.complete, BOX_COLUMNS)


def car_drop_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw listings without any numeric value more than 1.5 IQR outside its quartiles."""
    return drop_outliers(_cars(spark, folder), RAW_MEASURES)


def approx_car_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """One-pass approximate quartiles of each measure over the complete rows."""
    complete = explore_cars(_cars(spark, folder)).complete
    return quartiles(complete, MEASURES, approximate=True)


def approx_car_drop_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Outlier removal over the complete rows with fences from approximate quartiles."""
    return explore_cars(_cars(spark, folder), approximate=True).cleaned


def remove_outliers_to_fixpoint(complete: DataFrame, columns: list[str]) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Repeat interquartile outlier removal until a pass removes nothing.

    The starting rows are stored once as a Parquet version in the shared work folder (a
    columnar copy that also cuts the lineage), and their values are counted once. Each
    pass takes exact quartiles from the counts, finds the rows outside the fences in one
    scan, and takes their values off the counts. The fences of all passes are kept as the
    narrowest two per column, so the plan stays one scan and one filter. Every pass but
    the last removes a row at least, so the loop ends. Returns the final rows and (pass,
    rows left) per pass.
    """
    stored = write_version(complete, "car_models_complete")
    counts = write_version(value_counts_by_column(stored, columns), "value_counts")
    left, passes = stored.count(), []
    narrowest: dict[str, tuple[float | None, float | None]] = {c: (None, None) for c in columns}
    while True:
        bounds = fence_values(fences(quartiles_of_counts(counts, columns)), columns)
        current = stored.filter(~outside_literal_fences(narrowest))
        removed = write_version(current.filter(outside_literal_fences(bounds)).select(*columns), "car_models_outliers")
        gone = removed.count()
        left -= gone
        passes.append((len(passes) + 1, left))
        log.info("outlier pass %d: %d rows left", len(passes), left)
        if not gone:
            return current, passes
        for c, (lower, upper) in bounds.items():
            low, high = narrowest[c]
            narrowest[c] = max((x for x in (low, lower) if x is not None), default=None), min((x for x in (high, upper) if x is not None), default=None)
        changes = counts.unionByName(value_counts_by_column(removed, columns).withColumn("c", -F.col("c")))
        counts = write_version(changes.groupBy("column_name", "value").agg(F.sum("c").alias("c")).filter("c > 0"), "value_counts")


def outlier_removal_to_fixpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Complete rows left when repeated outlier removal stops removing anything.

    The number of passes and the rows left after each are stored as a small table
    and logged.
    """
    complete = complete_rows(deduplicated(renamed(_cars(spark, folder))))
    rows, passes = remove_outliers_to_fixpoint(complete, MEASURES)
    report = literal_rows(spark, passes, ["pass", "rows_left"], ["int", "bigint"])
    write_version(report, "car_models_outlier_passes")
    return rows


# ---------------------------------------------------------------- the exploration and its charts


def car_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts after each exploration step."""
    return explore_cars(_cars(spark, folder)).shape()


def car_exploration(spark: SparkSession, folder: str) -> DataFrame:
    """Run the exploration, report each stage's shape, and store the cleaned table.

    The de-duplicated frame is stored first, so the quartile pass and the filter
    read it instead of repeating the duplicate shuffle. The stage shapes are
    stored as a small table beside the cleaned rows and logged.
    """
    cars = _cars(spark, folder)
    frame = renamed(cars)
    unique = write_version(deduplicated(frame), "car_models_deduplicated")
    complete = complete_rows(unique)
    cleaned = write_version(drop_outliers(complete, MEASURES), "car_models_cleaned")
    shape = write_version(CarExploration(frame, unique, complete, cleaned).shape(), "car_models_exploration_shape")
    for row in shape.collect():
        log.info("stage %s: %d rows, %d columns", row["stage"], row["rows"], row["columns"])
    return cleaned


def make_counts_top40(spark: SparkSession, folder: str, k: int = 40) -> DataFrame:
    """The makes with the most cleaned rows: the bar chart of cars per make."""
    counts = cleaned_cars(spark, folder).filter(F.col("make").isNotNull()).groupBy("make").agg(
        F.count(F.lit(1)).alias("cars")
    )
    return top_k(counts, k, [F.desc("cars"), F.asc("make")])


def car_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation between every pair of measures of the cleaned rows: the heat map's data."""
    return correlation_matrix(cleaned_cars(spark, folder), MEASURES)


def hp_price_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """Horsepower against price of the cleaned rows, as points with their multiplicity."""
    return scatter_points(cleaned_cars(spark, folder), "hp", "price")


def hp_price_trend_line(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of price on horsepower over the cleaned rows."""
    return trend_line(cleaned_cars(spark, folder), "hp", "price")


def car_price_by_make_year(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned listings and approximate list-price quartiles per make and model year.

    Each quartile is within 1% of the group's listings in rank.
    """
    cleaned = cleaned_cars(spark, folder)
    summary = grouped_approx_quantiles(
        cleaned,
        [F.col("make"), F.col("year")],
        "price",
        [0.25, 0.5, 0.75],
        ["q1_price", "median_price", "q3_price"],
        count_name="cars",
    )
    return summary.orderBy("make", "year")


def joint_car_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned cars whose year, power, consumption and price do not fit together, though each is within its own fences.

    The scale is that of normal data in five columns: the median of their squared
    distances is 4.3515, and 2.5 % of them exceed 12.8325.
    """
    complete = write_version(complete_rows(deduplicated(renamed(_cars(spark, folder)))), "car_models_complete")
    return joint_outliers(drop_outliers(complete, MEASURES), ORDER, ["year", "hp", "mpg_h", "mpg_c", "price"], median=4.3515, limit=12.8325)
